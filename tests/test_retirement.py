"""Retired staged files: which they are, and that later jobs don't miss them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import model
from billflow.plans.load_job import run_load
from billflow.plans.retirement import run_retirement
from billflow.plans.zones import Zones, state
from billflow.sources.tables import read_tables
from rows import spark_rows


def expected(folder: str) -> dict[str, tuple]:
    """Finished blobs, judged one by one."""
    t = model.load_tables(folder)
    loaded = Counter(r["controlno"] for r in t["ebill_facts"])
    issued = {r["controlno"]: r["recordcount"] or 0 for r in t["control_master"]}
    numbers: dict[str, list] = {}
    for name, _, record in model.staged_records(t["staged_blobs"]):
        numbers.setdefault(name, []).append(model.cast_key(record["controlno"]))
    outcomes = model.classify_load(t)
    found = {}
    for blob in t["staged_blobs"]:
        own = numbers.get(blob["blob_name"], [])
        if outcomes[blob["blob_name"]]["outcome"] == "already_loaded" and len(set(own)) == 1 and own[0] in issued:
            if loaded[own[0]] >= max(len(own), issued[own[0]]):
                found[blob["blob_name"]] = (own[0], len(own), loaded[own[0]], blob["length"])
    return found


def test_finished_files_leave_and_loads_stay_the_same(spark, tables_dir, scratch_dir):
    base, zones = read_tables(spark, tables_dir), Zones(scratch_dir)
    gone = {r.blob_name: (r.controlno, r.records, r.loaded_lines, r.length) for r in run_retirement(spark, base, zones).collect()}
    assert gone and gone == expected(tables_dir)
    kept = spark.read.parquet(zones.path("retired"))
    left = state(spark, base, zones).staged
    assert spark_rows(kept.select(*base.staged.columns).unionByName(left)) == spark_rows(base.staged)
    assert run_retirement(spark, base, zones).isEmpty()
    assert spark_rows(run_load(spark, base, zones).rows) == spark_rows(run_load(spark, base, Zones(scratch_dir + "-plain")).rows)
    # the same name staged anew is a new file
    again = base.staged.where(F.col("blob_name") == min(gone)).withColumn("last_modified", F.lit("2031-01-01").cast("timestamp"))
    assert state(spark, base.with_(staged=again), zones).staged.where(F.col("blob_name") == min(gone)).count() == 1
