"""Hand-written edge cases: large charges, tiny fractions, missing numbers, listing ties, shared lines.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from billflow.functions.values import cast_int_text, cast_key
from billflow.operators import analytics, audit, load
from billflow.plans.zones import Zones
from billflow.schemas import BLOB_SCHEMA, CLIENT_SCHEMA, FACT_SCHEMA, LANDING_SCHEMA, LEDGER_SCHEMA, RAW_LISTING_SCHEMA, SOURCE_COLUMNS
from billflow.sources.landing import current_versions, list_landing_files
from billflow.sources.tables import InvoiceTables

DAY = dt.datetime(2025, 3, 1)


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def csv(names, *records):
    return bytearray("\n".join([",".join(names), *(",".join(r) for r in records)]).encode())


def staged(name, number, lines=2, client="11816"):
    values = {"invoicedate": "2025-01-02", "shipdate": "2025-01-01", "pieces": "1", "loadtimestamp": "2025-01-03 10:00"}
    names = ["controlno", "clientid", *SOURCE_COLUMNS, "carrier"]
    record = [number, client, *[values.get(c, "5") for c in SOURCE_COLUMNS], "FDX"]
    return {"blob_name": name, "length": 1, "last_modified": DAY, "content": csv(names, *[record] * lines)}


def invoices(spark, staged_rows=(), landing_rows=()):
    return InvoiceTables(
        clients=table(spark, CLIENT_SCHEMA, {"client_name": "clientG", "clientid": 11816, "carrier": "FDX", "client_order": 0}),
        landing=table(spark, LANDING_SCHEMA, *landing_rows), staged=table(spark, BLOB_SCHEMA, *staged_rows),
        raw=table(spark, RAW_LISTING_SCHEMA), ledger=table(spark, LEDGER_SCHEMA), facts=table(spark, FACT_SCHEMA),
    )


def test_keys_are_whole_however_small_the_fraction(spark):
    texts = ["7", "7.0", "1e-30", "1.0000000000000000000000001", "1.1816e4", "7.5", "-3.", "1e2", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(cast_key(F.col("t"))).collect()] == [7, 7, None, None, 11816, None, -3, 100, None]
    assert [r[0] for r in df.select(cast_int_text(F.col("t"))).collect()] == [7, 7, None, None, None, None, -3, None, None]


def test_reports_hold_a_very_large_charge(spark):
    facts = table(spark, FACT_SCHEMA, {"controlno": 1, "childid": 11816, "accountnumber": "1", "chargeamount": 1e16, "invoicedate": dt.date(2025, 1, 1)})
    t = invoices(spark)
    assert audit.reconcile_loads(t.ledger, facts).count() == 1
    assert analytics.monthly_charges_by_client(facts).count() == 1


def test_blobs_without_a_number_are_no_duplicates(spark):
    t = invoices(spark, [staged("a.csv", "abc"), staged("b.csv", "abc"), staged("c.csv", "5"), staged("d.csv", "5")])
    found = {r.blob_name: r.outcome for r in load.load_manifest(t.staged, t.ledger, t.facts).collect()}
    assert found == {"a.csv": "quarantined", "b.csv": "quarantined", "c.csv": "loaded", "d.csv": "duplicate_controlno"}


def test_listing_needs_bytes_only_for_ties(spark):
    rows = [
        {"path": p, "client_folder": "c", "file_name": p, "length": len(b), "modified_at": DAY + dt.timedelta(m), "listed_at": DAY, "content": bytearray(b)}
        for p, m, b in [("one", 0, b"old"), ("one", 1, b"newer"), ("tie", 0, b"b"), ("tie", 0, b"aaaa"), ("same", 0, b"x"), ("same", 0, b"x")]
    ]
    landing = table(spark, LANDING_SCHEMA, *rows)
    want = {(r.path, r.length) for r in current_versions(landing).collect()}
    assert {(r.path, r.length) for r in list_landing_files(landing).collect()} == want == {("one", 5), ("tie", 1), ("same", 1)}
    clear = list_landing_files(landing.where("path != 'tie'"))
    assert "content" not in clear._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]


def test_a_line_shared_by_thousands_of_numbers(spark):
    facts = spark.range(1500).select(*[
        (F.col("id") if f.name == "controlno" else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields
    ])
    pairs = audit.double_loaded_lines(facts)
    assert pairs.count() == 1500 * 1499 // 2
    assert pairs.where("controlno_a >= controlno_b or shared_lines != 1").isEmpty()


class Stopped(Exception):
    """Stands for a process that ends between two writes."""


def stopping(monkeypatch, at):
    """Let the zones fail at write number ``at``."""
    append, done = Zones.append, [0]

    def failing(self, df, name, partition_by=None):
        done[0] += 1
        if done[0] == at:
            raise Stopped(name)
        append(self, df, name, partition_by)

    monkeypatch.setattr(Zones, "append", failing)
