"""Scan CSV files held as bytes into records, resolving columns by header name.

Each file is one row carrying its bytes; parsing, header resolution and the
explode into records all happen in one narrow stage, so a file's records stay in
the task that read it and no shuffle is needed to scan.

Parsed-file columns added by ``parse_files``:

- ``header``: the header fields as written (quotes removed, untrimmed), NULL for an empty file
- ``names``: header names trimmed and lower-cased (for staged files, ``clientid`` read as ``childid``)
- ``body``: the records after the header, each an array of field texts
- ``records``: number of records (0 for empty and header-only files)
- ``rejected``: a record is longer than the header (or, for staged files, two names collide)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.functions.text import FIRST_RECORDS, decode_latin1, decode_utf8, normalize_name, split_fields, split_records
from billflow.schemas import FACT_COLUMNS, GATE_COLUMNS, SOURCE_COLUMNS

STAGED_COLUMNS = GATE_COLUMNS + SOURCE_COLUMNS
INDEXED_COLUMNS = list(dict.fromkeys(FACT_COLUMNS + GATE_COLUMNS + SOURCE_COLUMNS))


def parse_files(
    df: DataFrame, encoding: str, staged: bool, content: str = "content",
    index: list[str] | None = None,
) -> DataFrame:
    """Add header, names, body, records, rejected and ``_i_<column>`` for each file row.

    ``_i_<column>`` is the 1-based header position of each column in ``index``
    (default: every fact, gate and source column), 0 when absent.
    """
    text = decode_latin1(F.col(content)) if encoding == "latin1" else decode_utf8(F.col(content))
    parsed = df.withColumn("_all", split_records(text))
    header = F.get(F.col("_all"), 0)
    names = header_names(header, staged)
    body = F.filter(F.col("_all"), lambda r, i: i > 0)
    parsed = parsed.withColumns({"header": header, "names": names, "body": body}).drop("_all")
    widest = F.coalesce(F.array_max(F.transform("body", lambda r: F.size(r))), F.lit(0))
    rejected = widest > F.size("header")
    if staged:
        rejected = rejected | (F.size(F.array_distinct("names")) < F.size("names"))
    places = {f"_i_{c}": column_index(F.col("names"), c) for c in (index if index is not None else INDEXED_COLUMNS)}
    return barrier(parsed.withColumns({
        "records": F.size("body").cast("bigint"), "rejected": F.coalesce(rejected, F.lit(False)), **places,
    }))


def parse_staged_heads(staged: DataFrame) -> DataFrame:
    """Staged blobs with ``header``, ``names``, ``_i_<column>`` and a ``body`` of the first record at most.

    The rest of each file is not split, so this can't tell ``records`` or ``rejected``.
    """
    text = decode_utf8(F.col("content"))
    lines = staged.withColumns({f"_line{i}": F.regexp_extract(text, FIRST_RECORDS, i) for i in (1, 2)})
    lines = barrier(lines.withColumns({
        "header": F.when(F.col("_line1") != "", split_fields(F.col("_line1"))),
        "body": F.when(F.col("_line2") != "", F.array(split_fields(F.col("_line2")))).otherwise(F.array().cast("array<array<string>>")),
    }).drop("_line1", "_line2"))
    named = lines.withColumn("names", header_names(F.col("header"), staged=True))
    return barrier(named.withColumns({f"_i_{c}": column_index(F.col("names"), c) for c in INDEXED_COLUMNS}))


def barrier(df: DataFrame) -> DataFrame:
    """Pass every row through a one-element generator.

    The optimizer substitutes a column's defining expression where the column is
    used, also inside array lambdas and pushed-down filters, where it would then run
    once per record instead of once per file. It does not look through a generator,
    so the parsed arrays are computed once per file and read as plain columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def header_names(header: Column, staged: bool) -> Column:
    """Header names trimmed and lower-cased; staged files call the fact table's childid clientid."""
    names = F.transform(header, normalize_name)
    if staged:
        names = F.transform(names, lambda n: F.when(n == "clientid", F.lit("childid")).otherwise(n))
    return names


def column_index(names: Column, column: str) -> Column:
    """1-based position of the first header name equal to ``column``; 0 when absent."""
    return F.coalesce(F.array_position(names, F.lit(column)), F.lit(0))


def explode_records(parsed: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per record: the key columns, record_no (1-based) and the named columns.

    A column absent from a file's header is NULL; a short record gives NULL for the
    fields it lacks. Rejected files give no rows.
    """
    idx = [F.col(f"_i_{c}") for c in columns]
    exploded = parsed.where(~F.col("rejected")).select(
        *keys, *idx, F.posexplode("body").alias("_pos", "_rec")
    )
    return exploded.select(
        *keys,
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        *[F.get(F.col("_rec"), F.col(f"_i_{c}") - 1).alias(c) for c in columns],
    )


def is_transformed_name(file_name: Column) -> Column:
    """Names starting with 'transformed' (case-sensitive, untrimmed) were staged by the ingest."""
    return file_name.startswith("transformed")


def is_csv_name(blob_name: Column) -> Column:
    """Blob names ending in the lower-case '.csv' extension."""
    return blob_name.endswith(".csv")


def parse_source_files(files: DataFrame) -> DataFrame:
    """Parse landing files (ISO-8859-1)."""
    return parse_files(files, "latin1", staged=False)


def source_records(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Records of parsed landing files with the 32 source columns."""
    return explode_records(parsed, keys or ["path"], SOURCE_COLUMNS)


def spread_blobs(staged: DataFrame) -> DataFrame:
    """Deal blobs out by name to as many tasks as the session shuffles to.

    Parsing costs far more than moving the bytes, and many blobs can share a row group.
    The number is given, so that adaptive execution doesn't merge the tasks again.
    """
    tasks = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return staged.repartition(tasks, "blob_name")


def parse_staged_blobs(staged: DataFrame) -> DataFrame:
    """Parse staged blobs whose name ends with '.csv' (UTF-8)."""
    return parse_files(spread_blobs(staged.where(is_csv_name(F.col("blob_name")))), "utf8", staged=True)


def staged_records(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Records of parsed staged blobs: keys, carrier and the 32 source columns."""
    return explode_records(parsed, keys or ["blob_name"], STAGED_COLUMNS)


def scan_staged_csv(staged: DataFrame) -> DataFrame:
    """Records of every staged '.csv' blob, columns resolved by normalised header name."""
    return staged_records(parse_staged_blobs(staged.select("blob_name", "content")))
