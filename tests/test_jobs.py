"""The jobs' guarantees: reruns add nothing, stops are recovered, repairs replace whole numbers,
and the one-plan backfill equals running the days one by one."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

import model
from billflow.plans.load_history import load_run_summary
from billflow.plans.load_job import run_double_load_removal, run_load, run_repair
from billflow.plans.quarantine_history import stuck_blobs
from billflow.plans.recovery import run_ledger_recovery
from billflow.plans.zones import Zones, state
from billflow.schemas import FACT_COLUMNS
from billflow.sources.tables import read_tables
from rows import spark_rows


@pytest.fixture(scope="module")
def base(spark, tables_dir):
    return read_tables(spark, tables_dir)


def test_repair_replaces_partly_loaded_numbers(spark, base, scratch_dir):
    loaded = run_load(spark, base, Zones(os.path.join(scratch_dir, "load"))).rows.cache()
    counts = {r["controlno"]: r["n"] for r in loaded.groupBy("controlno").agg(F.count("*").alias("n")).collect()}
    no, n = max(counts.items(), key=lambda kv: kv[1])
    assert n >= 2
    # made-up history: the number was registered with its full count but only one line was loaded
    partial = loaded.where(F.col("controlno") == no).limit(1)
    ledger_row = spark.createDataFrame(
        [(no, 11816, "made_up_source.csv", n, dt.datetime(2025, 1, 1), "pipeline transfer", None, "FDX")],
        base.ledger.schema,
    )
    damaged = base.with_(facts=base.facts.unionByName(partial), ledger=base.ledger.unionByName(ledger_row))
    zones = Zones(os.path.join(scratch_dir, "repair"))
    repaired = run_repair(spark, damaged, zones)
    assert repaired.rows.where(F.col("controlno") == no).count() == n
    after = state(spark, damaged, zones).facts.where(F.col("controlno") == no)
    assert spark_rows(after) == spark_rows(loaded.where(F.col("controlno") == no).select(*FACT_COLUMNS))


def replay_days(t):
    """Brute force: one ingest run per UTC day, each on the state the previous runs left.

    Returns the ledger rows added, and (day, path) of every quarantined file.
    """
    landing = t["landing_files"]
    days = sorted({r["listed_at"].astimezone(dt.timezone.utc).date() for r in landing})
    day, last = days[0], days[-1]
    ledger, raw = list(t["control_master"]), list(t["raw_blobs"])
    out, stuck = [], set()
    while day <= last:
        run_ts = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        view = model.current_files([r for r in landing if r["listed_at"] < run_ts])
        state_now = {**t, "control_master": ledger, "raw_blobs": raw}
        judged = model.classify_ingest(state_now, run_ts, current=view)
        stuck |= {(day, path) for path, d in judged.items() if d["outcome"] == "quarantined"}
        for d in sorted(judged.values(), key=lambda d: d.get("controlno") or 0):
            if d["outcome"] in ("registered", "restaged"):
                raw = raw + [{"blob_name": d["raw_name"]}]
            if d["outcome"] == "registered":
                row = {"controlno": d["controlno"], "clientid": d["client"]["clientid"],
                       "filename": d["file"]["file_name"], "filehash": d["filehash"]}
                ledger = ledger + [row]
                out.append((day, d["controlno"], d["client"]["clientid"], d["file"]["file_name"],
                            len(d["records"]), d["filehash"], model.eastern(run_ts), d["staged_name"]))
        day += dt.timedelta(days=1)
    return out, stuck


def test_double_loads_leave_the_fact_table_for_good(spark, base, scratch_dir):
    line = base.facts.limit(1)
    numbers = {900001: 2, 900002: 3, 900003: 3, 900004: 1}
    facts = line.limit(0)
    for no, lines in numbers.items():
        for _ in range(lines):
            facts = facts.unionByName(line.withColumns({"controlno": F.lit(no).cast("long"), "chargeamount": F.lit(1.5)}))
    # made-up registrations: the first three numbers hold one file, the fourth another client's
    ledger = spark.createDataFrame(
        [(no, 1 if no < 900004 else 2, f"made_up_{no}.csv", lines, dt.datetime(2025, 1, 1), "pipeline transfer", "aa", "FDX")
         for no, lines in numbers.items()], base.ledger.schema,
    )
    t, zones = base.with_(facts=facts, ledger=ledger), Zones(scratch_dir)
    got = {r["controlno"]: tuple(r)[1:] for r in run_double_load_removal(spark, t, zones).collect()}
    assert {no: (r[0], r[2], float(r[3])) for no, r in got.items()} == {900001: (900002, 2, 3.0), 900003: (900002, 3, 4.5)}
    left = state(spark, t, zones).facts.groupBy("controlno").count().collect()
    assert {r[0]: r[1] for r in left} == {900002: 3, 900004: 1}
    assert spark.read.parquet(zones.path("removed")).count() == 5
    assert run_double_load_removal(spark, t, zones).count() == 0


def test_removed_numbers_are_not_loaded_again(spark, base, scratch_dir):
    loaded = run_load(spark, base, Zones(os.path.join(scratch_dir, "first"))).rows
    no = loaded.agg(F.min("controlno")).first()[0]
    zones = Zones(os.path.join(scratch_dir, "second"))
    zones.commit_load(spark, "removal-made-up", "removal", replaces=spark.createDataFrame([(no,)], "controlno long"))
    again = {r[0] for r in run_load(spark, base, zones).rows.select("controlno").distinct().collect()}
    assert again == {r[0] for r in loaded.select("controlno").distinct().collect()} - {no}


def test_load_history_equals_day_by_day_runs(spark, base, tables_dir):
    t = model.load_tables(tables_dir)
    day_of = lambda b: b["last_modified"].astimezone(dt.timezone.utc).date()
    arrivals = sorted({day_of(b) for b in t["staged_blobs"]})
    facts, expected, stuck_names, day = list(t["ebill_facts"]), {}, set(), arrivals[0]
    while day <= arrivals[-1]:
        blobs = [b for b in t["staged_blobs"] if day_of(b) <= day]
        if day in arrivals:
            judged = model.classify_load({**t, "staged_blobs": blobs, "ebill_facts": facts})
            rows = [r for d in judged.values() for r in d.get("rows", [])]
            facts += [{"controlno": r[0]} for r in rows]
            outcomes = [d["outcome"] for d in judged.values()]
            loaded, stuck = outcomes.count("loaded"), outcomes.count("quarantined")
            names = {name for name, d in judged.items() if d["outcome"] == "quarantined"}
        else:
            rows, loaded = [], 0
        expected[day] = (len(blobs), loaded, stuck, len(blobs) - loaded - stuck, len(rows))
        stuck_names |= {(day, name) for name in names}
        day += dt.timedelta(days=1)
    got = load_run_summary(base).collect()
    assert {r["run_date"]: tuple(r)[1:6] for r in got} == expected
    assert all((r["charge_total"] != 0) <= (r["lines_appended"] > 0) for r in got)
    stuck_rows = stuck_blobs(base).collect()
    assert {(r["run_date"], r["name"]) for r in stuck_rows} == stuck_names and len(stuck_rows) == len(stuck_names)
    assert {r["reason"] for r in stuck_rows} <= {"several_controlnos", "missing_column", "invalid_value"}
