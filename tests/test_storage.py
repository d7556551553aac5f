"""Staged CSV files and the chunk archive, on small files made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F

from billflow.plans.chunk_archive import archive_report, cut, read_archive, run_chunk_archive
from billflow.plans.zones import Zones
from billflow.schemas import LANDING_SCHEMA
from billflow.sources.csvscan import scan_staged_csv
from test_corrections import upload
from test_edges import csv, table


def test_an_edited_line_adds_few_bytes():
    draw = random.Random(4)
    for most in (40, 200, 900, 4000):
        made = lambda: bytes(draw.choices(b"abcdefghij,0123456789", k=draw.randrange(most // 2, most))) + b"\n"
        for _ in range(20):
            lines = [made() for _ in range(2 * 70_000 // most)]
            at = draw.randrange(len(lines))
            old = cut(b"".join(lines))
            for edited in ([*lines[:at], made(), *lines[at:]], [*lines[:at], *lines[at + 1:]], [*lines[:at], made(), *lines[at + 1:]]):
                content = b"".join(edited)
                chunks = cut(content)
                assert b"".join(chunks) == content and len(chunks) <= 1 + len(content) / 1024
                assert 2 * sum(map(len, set(chunks) - set(old))) <= len(content)


def test_archive_stores_each_chunk_once(spark, scratch_dir):
    draw = random.Random(5)
    lines = [f"{draw.random()},{i}\r\n".encode() for i in range(4_000)]
    contents = [b"".join(lines), b"".join([*lines[:900], b"new\n", *lines[900:]]), b"short \xff\x00", b""]
    rows = [{**upload(f"{i}.csv", day=i), "content": bytearray(c)} for i, c in enumerate(contents)]
    rows.append({**upload("copy.csv", day=7), "content": bytearray(contents[0])})
    landing, zones = table(spark, LANDING_SCHEMA, *rows), Zones(scratch_dir)
    run_chunk_archive(spark, landing.where("file_name = '0.csv'"), zones)
    run_chunk_archive(spark, landing, zones)
    found = {r.filehash: r for r in archive_report(spark, zones).collect()}
    assert set(found) == {hashlib.sha256(c).hexdigest() for c in contents[:3]} == {r.rebuilt_hash for r in found.values()}
    assert {bytes(r.content) for r in read_archive(spark, zones).collect()} == set(contents[:3])
    first, second, short = (found[hashlib.sha256(c).hexdigest()] for c in contents[:3])
    assert (first.length, first.new_bytes, short.chunks, short.new_bytes) == (len(contents[0]), len(contents[0]), 1, 8)
    assert second.new_bytes < second.length / 10
    stored = spark.read.parquet(zones.path("chunks"))
    assert stored.agg(F.sum(F.length("content"))).first()[0] == sum(r.new_bytes for r in found.values())
    files = sorted(os.listdir(zones.path("chunks")))
    run_chunk_archive(spark, landing, zones)
    assert sorted(os.listdir(zones.path("chunks"))) == files
