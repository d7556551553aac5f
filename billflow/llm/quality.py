"""Quality rules for documents, with the lines that a host repeats across its documents.

Menus, notices and footers stand in many documents of a host. Lines are normalised and
hashed, and the documents of each host that hold a line are counted. Lines above the
limit are removed; a document that keeps too little is rejected. Copies of one document
also share their lines, but say nothing about the host's layout. So each group of
near-duplicate texts counts as one document.

Menus have a few words to a line. Such short lines count where they stand next to each
other; a single one between longer lines is more often part of the text, and stays.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from billflow.llm.keymarks import mark_keys
from billflow.llm.near_duplicates import near_duplicate_groups
from billflow.llm.textbatch import map_texts, text_key
from billflow.session import written_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
RUN = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Documents of a host that may hold the same line; words that a line needs to be counted without a short neighbour.
MAX_DOCUMENTS = 20
MIN_LINE_WORDS = 5
#: Similarity of texts that count as one document; copies with a few lines added or changed have it.
COPY_PERCENT = 70
DIGITS = re.compile(rb"[0-9]+")
LETTER = re.compile(rb"[0-9A-Za-z\x80-\xff]")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of eight words found twice or more in the text, its first place included."""
    count = len(words) - RUN + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = np.zeros(count, dtype=np.uint64)
    for k in range(RUN):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + count]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    again = np.zeros(count, dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    np.add.at(starts, np.flatnonzero(again), 1)
    np.add.at(starts, np.flatnonzero(again) + RUN, -1)
    return int((np.cumsum(starts) > 0).sum())


def line_hash(line: bytes) -> int:
    """64-bit hash of a line in lower case, with single spaces and 0 for every number."""
    return xxhash.xxh3_64_intdigest(DIGITS.sub(b"0", b" ".join(line.lower().split()))) - (1 << 63)


def counted_words(lines: list[bytes]) -> list[int]:
    """Words of each line that counts for the host, 0 for the others; blank lines don't part neighbours."""
    sizes = [len(line.split()) for line in lines]
    filled = [i for i, size in enumerate(sizes) if size]
    short = [sizes[i] < MIN_LINE_WORDS and LETTER.search(lines[i]) is not None for i in filled]
    beside = [a or b for a, b in zip([False, *short], [*short[1:], False])]
    for i, is_short, near in zip(filled, short, beside):
        if sizes[i] < MIN_LINE_WORDS and not (is_short and near):
            sizes[i] = 0
    return sizes


def measures(text: str | None) -> tuple[int, int, int, int, int, list[dict]]:
    """Words, their characters, symbols, repeated lines, words in repeated runs; the lines that count for the host."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    chars = len(text) - sum(map(text.count, SPACES))
    codes = list(map(line_hash, lines))
    counted: dict[int, int] = {}
    for size, code in zip(counted_words(lines), codes):
        if size:
            counted[code] = counted.get(code, 0) + size
    found = [{"line": code, "words": size} for code, size in counted.items()]
    repeated = len(lines) - len(set(lines))
    return len(words), chars, sum(map(text.count, SYMBOLS)), repeated, repeated_words(words), found


def measure_documents(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, the five counts of every whole text and ``lines`` (line, words)."""

    def make() -> Callable[[list], list]:
        return lambda texts: list(map(list, zip(*map(measures, texts))))

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    line = StructType([StructField(n, LongType()) for n in ("line", "words")])
    arrays = [StructField("lines", ArrayType(line))]
    schema = StructType([StructField(n, LongType()) for n in names] + arrays)
    return map_texts(df, text_col, list(keep), schema, make)


def frequent_lines(df: DataFrame, held: DataFrame, text_col: str, max_documents: int) -> DataFrame:
    """Lines (``__host``, ``line``) of more than ``max_documents`` documents, near duplicates counted once.

    ``held`` has the lines that more than so many distinct texts hold, by text. Only those
    texts are searched for near duplicates.
    """
    ids = held.select(F.col("__key.a").alias("id")).distinct()
    ids = written_table(ids)
    texts = df.select(text_key(text_col)["a"].alias("id"), F.col(text_col).alias("text"))
    groups = near_duplicate_groups(texts, "id", "text", percent=COPY_PERCENT, among=ids).select("id", "component_id").distinct()
    counted = held.select("__host", "line", F.col("__key.a").alias("id")).join(groups, "id")
    documents = counted.groupBy("__host", "line", "component_id").agg(F.lit(1).alias("one")).groupBy("__host", "line").agg(F.count("*").alias("documents"))
    return documents.where(F.col("documents") > max_documents).select("__host", "line")


def judge_documents(
    df: DataFrame, text_col: str = "text", host_col: str = "source", keep: tuple[str, ...] = ("doc_id",), max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """The quality verdict on every row.

    Columns ``keep``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``; then ``host`` and ``key`` (host and text
    of the row), ``removed_words`` and ``removed_lines`` (hashes of lines above the limit).

    A text fails the base rules with fewer than 20 words or over 30 % of them in repeated
    runs. It is depleted if removing frequent lines leaves less than half of its words. Null texts count as empty; a null host is a host of its own.
    """
    rows = df.withColumns({"__host": F.coalesce(F.col(host_col).cast("string"), F.lit("")), "__key": text_key(text_col)})
    rows = written_table(measure_documents(rows, text_col, (*keep, "__host", "__key")))
    texts = rows.groupBy("__host", "__key").agg(F.first("lines").alias("lines"))
    lines = texts.select("__host", "__key", F.inline("lines"))
    common = lines.groupBy("__host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > max_documents)
    held = written_table(lines.join(common.select("__host", "line"), ["__host", "line"]))
    removed = held.join(frequent_lines(df, held, text_col, max_documents), ["__host", "line"]).groupBy("__host", "__key").agg(
        F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines")
    )
    left = F.col("n_words") - F.col("removed_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        rows.drop("lines").join(removed, ["__host", "__key"], "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (2 * left >= F.col("n_words")))
        .select(
            *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            F.col("__host").alias("host"), F.col("__key").alias("key"), "removed_words", "removed_lines",
        )
    )


def drop_lines(text: str, hashes: set[int]) -> str:
    """The text without the lines of these hashes."""
    lines = text.split("\n")
    coded = [line.encode() for line in lines]
    return "\n".join(
        line for line, code, size in zip(lines, coded, counted_words(coded)) if not size or line_hash(code) not in hashes
    )


def apply_quality_rules(df: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The kept rows with all their columns; frequent lines are gone from their texts.

    Only the rows whose texts change or go are joined with the verdicts; the others stay where they are read.
    """
    verdicts = judge_documents(df, text_col, host_col, keep=())
    changes = written_table(verdicts.where(~F.col("kept") | F.col("removed_lines").isNotNull()).groupBy(
        F.col("host").alias("__changed_host"), F.col("key").alias("__changed_key")
    ).agg(F.first("kept").alias("__kept"), F.first("removed_lines").alias("__lines")))
    keyed = df.withColumns({"__host": F.coalesce(F.col(host_col).cast("string"), F.lit("")), "__key": text_key(text_col)})
    marked = mark_keys(keyed, "__key", changes.select("__changed_key"))
    joined = marked.where("__marked").join(changes, (F.col("__host") == F.col("__changed_host")) & (F.col("__key") == F.col("__changed_key")), "left")
    kept = joined.where(F.coalesce("__kept", F.lit(True)))

    @F.pandas_udf("string")
    def without(texts, lines):
        return texts.combine(lines, lambda t, h: t if t is None or h is None else drop_lines(t, set(h)))

    changed = F.when(F.col("__lines").isNotNull(), without(F.col(text_col), F.col("__lines"))).otherwise(F.col(text_col))
    return marked.where("not __marked").select(*df.columns).unionByName(kept.withColumn(text_col, changed).select(*df.columns))
