"""Apply a function on lists of whole texts to a DataFrame, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Text bytes handed to one call; a longer text gets a call of its own.
CALL_BYTES = 4 << 20


def slices(sizes: list[int], limit: int = CALL_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges whose sizes add up to at most ``limit`` each, or hold one item."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(
    df: DataFrame,
    text_col: str,
    keep: list[str],
    schema: StructType,
    make: Callable[[], Callable[[list], list]],
    call_bytes: int = CALL_BYTES,
) -> DataFrame:
    """The columns ``keep`` of every row, then ``schema``'s columns computed from the row's text.

    ``make`` runs once per task and returns a function from a list of texts (None for
    null) to one list per column of ``schema``. Rows stay in the tasks that read them:
    nothing is shuffled. A kept column and a computed one must not share a name.
    """
    kept = df.select(*[F.col(c) for c in keep], F.col(text_col).alias("__text"))
    fields = [StructField(f.name, f.dataType, True) for f in kept.schema.fields[:-1]]
    out = StructType(fields + schema.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            column = batch.column(len(keep))
            lengths = pc.fill_null(pc.binary_length(column), 0).to_pylist()
            for start, end in slices(lengths, call_bytes):
                found = compute(column.slice(start, end - start).to_pylist())
                arrays = [pa.array(v, type=f.type) for v, f in zip(found, arrow, strict=True)]
                passed = [batch.column(i).slice(start, end - start) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(passed + arrays, names=[*keep, *arrow.names])

    return kept.mapInArrow(run, out)


def text_key(text_col: str) -> Column:
    """128 bits that tell texts apart; rows with equal texts share them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
