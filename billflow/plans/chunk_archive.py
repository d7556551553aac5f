"""Keep every version of every landing file, and store the parts that files share only once.

A file is cut into chunks after lines that its own content chooses. Where one line of a
re-uploaded file changes, the chunks around it are new and all others are stored already.

The archive is two tables: ``chunks`` (hash and bytes, each chunk once) and ``chunk_lists``
(the chunks of each content, in order). Chunks are written first; a run that stops before the
lists leaves chunks that the next run finds and uses.
"""

from __future__ import annotations

import hashlib
import math
from collections import deque
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.functions.naming import file_sha256
from billflow.plans.zones import Zones
from billflow.session import written_table

#: Least bytes of a chunk, but for a file's last one.
LEAST = 1024

CHUNK_SCHEMA = T.StructType().add("chunk", "string").add("content", "binary")
LIST_SCHEMA = (
    T.StructType().add("filehash", "string").add("length", "long").add("first_modified_at", "timestamp")
    .add("place", "integer").add("chunk", "string").add("size", "long")
)


def least_before(ends: list[int], codes: list[int]) -> list[float]:
    """For each line, the smallest hash among those that end less than ``LEAST`` bytes before it."""
    found, rising = [], deque()
    for end, code in zip(ends, codes):
        while rising and abs(end - rising[0][0]) >= LEAST:
            rising.popleft()
        found.append(rising[0][1] if rising else math.inf)
        while rising and rising[-1][1] >= code:
            rising.pop()
        rising.append((end, code))
    return found


def cut(content: bytes) -> list[bytes]:
    """The chunks of a file: one ends with each line whose hash is the smallest around it.

    Only lines that end less than ``LEAST`` bytes away matter, so an edit moves no cut beyond.
    """
    lines = content.splitlines(keepends=True)
    ends, codes = list(accumulate(map(len, lines))), list(map(crc32, lines))
    before, after = least_before(ends, codes), least_before(ends[::-1], codes[::-1])[::-1]
    cuts = [e for e, code, b, a in zip(ends, codes, before, after) if LEAST <= e < len(content) and code < b and code <= a]
    return [content[start:end] for start, end in zip([0, *cuts], [*cuts, len(content)])]


def cut_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a chunk: filehash, place, chunk (its hash), size and content."""
    for batch in batches:
        for filehash, content in zip(batch.column("filehash").to_pylist(), batch.column("content").to_pylist()):
            chunks = cut(content)
            yield pa.RecordBatch.from_pydict({
                "filehash": [filehash] * len(chunks), "place": pa.array(range(len(chunks)), pa.int32()),
                "chunk": [hashlib.sha256(c).hexdigest() for c in chunks], "size": [len(c) for c in chunks],
                "content": pa.array(chunks, pa.binary()),
            })


def run_chunk_archive(spark: SparkSession, landing: DataFrame, zones: Zones) -> None:
    """Store all contents of the listing log that the archive doesn't hold yet. Empty files have no content to store."""
    known = zones.read(spark, "chunk_lists", LIST_SCHEMA).select("filehash").distinct()
    filled = landing.where(F.length("content") > 0).select("modified_at", "content", file_sha256(F.col("content")).alias("filehash"))
    new = filled.join(known, "filehash", "left_anti")
    times = written_table(new.groupBy("filehash").agg(F.min("modified_at").alias("first_modified_at"), F.first(F.length("content")).cast("long").alias("length")))
    if times.isEmpty():
        return
    files = new.select("filehash", "content").dropDuplicates(["filehash"])
    chunks = written_table(files.mapInArrow(cut_files, "filehash string, place int, chunk string, size long, content binary"))
    stored = zones.read(spark, "chunks", CHUNK_SCHEMA).select("chunk")
    zones.append(chunks.select("chunk", "content").join(stored, "chunk", "left_anti").dropDuplicates(["chunk"]), "chunks")
    zones.append(chunks.drop("content").join(times, "filehash").select(*LIST_SCHEMA.names), "chunk_lists")


def read_archive(spark: SparkSession, zones: Zones) -> DataFrame:
    """``filehash`` and ``content`` of every archived file, put together from its chunks."""
    lists, chunks = zones.read(spark, "chunk_lists", LIST_SCHEMA), zones.read(spark, "chunks", CHUNK_SCHEMA)
    # ISO-8859-1 gives every byte a character of its own, so text functions can join the chunks
    part = F.struct("place", F.decode("content", "ISO-8859-1").alias("text"))
    files = lists.join(chunks, "chunk").groupBy("filehash").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: p["text"]), "")
    return files.select("filehash", F.encode(text, "ISO-8859-1").alias("content"))


def archive_report(spark: SparkSession, zones: Zones) -> DataFrame:
    """Per archived content: its chunks, the bytes that no earlier content had, and the hash of the file read back."""
    lists = zones.read(spark, "chunk_lists", LIST_SCHEMA)
    file = ["filehash", "length", "first_modified_at"]
    first = lists.groupBy("chunk", "size").agg(F.min(F.struct("first_modified_at", "filehash")).alias("first"))
    new = first.groupBy(F.col("first.filehash").alias("filehash")).agg(F.sum("size").alias("new_bytes"))
    rebuilt = read_archive(spark, zones).select("filehash", file_sha256(F.col("content")).alias("rebuilt_hash"))
    counted = lists.groupBy(*file).agg(F.count(F.lit(1)).alias("chunks"))
    return counted.join(new, "filehash", "left").join(rebuilt, "filehash", "left").select(
        "filehash", "length", "chunks", F.coalesce("new_bytes", F.lit(0)).alias("new_bytes"), "rebuilt_hash"
    )
