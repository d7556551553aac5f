"""Files scanned in blocks give the records of files scanned whole. All files are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from billflow.sources.csvscan import parse_files, source_records, staged_records
from billflow.sources.splitscan import read_lines, scan_files
from rows import spark_rows


@pytest.fixture()
def small_blocks(spark):
    """Blocks of a few bytes, so that cuts fall into quoted fields."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def written(folder: str, contents: list[bytes]) -> str:
    for i, content in enumerate(contents):
        with open(os.path.join(folder, f"{i}.csv"), "wb") as f:
            f.write(content)
    return folder


def whole_files(spark, folder: str, staged: bool):
    files = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_path").alias("path"), "content")
    parsed = parse_files(files, "utf8" if staged else "latin1", staged)
    return staged_records(parsed, ["path"]) if staged else source_records(parsed)


@pytest.mark.parametrize("staged", [False, True])
def test_blocks_give_the_records_of_whole_files(spark, scratch_dir, small_blocks, staged):
    draw = random.Random(8)
    pieces = ['"', '""', ",", ",", "\n", "\n", "\r\n", "\r", '"a\nb"', ',"x, ""y""\n\nz"', "é", "7", "12 in\" pipe", " "]
    header = b"controlno,Zone ,clientid,pieces,currency,a,b,c,d,e,f,g,h\n"
    closed = [header + "".join(draw.choices(pieces, k=draw.randrange(120))).encode() + b"end" for _ in range(30)]
    odd = [b"", b"\n\n", header, b"\xef\xbb\xbfzone,pieces\r\n\r\n1,2\r\n3", b"zone\n1,2\n", b"zone,ZONE\n1,2\n", b"zone,childid,clientid\n1,2,3\n"]
    folder = written(scratch_dir, [*odd, *closed])
    found = scan_files(spark, folder, "utf8" if staged else "latin1", staged)
    expected = spark_rows(whole_files(spark, folder, staged))
    assert len(expected) > 50 and spark_rows(found) == expected


def test_one_file_is_read_by_many_tasks(spark, scratch_dir, small_blocks):
    folder = written(scratch_dir, [b"zone,pieces\n" + b'1,"2\n3"\n' * 100 + b'4,"' + b"long\n" * 60 + b'"\n5,6\n'])
    lines = read_lines(spark, folder)
    assert lines.select(F.spark_partition_id()).distinct().count() > 4 and lines.select("block").distinct().count() > 10
    rows = {r.record_no: (r.zone, r.pieces) for r in scan_files(spark, folder, "latin1", staged=False).collect()}
    assert rows == {**{i: ("1", "2\n3") for i in range(1, 101)}, 101: ("4", "long\n" * 60), 102: ("5", "6")}
