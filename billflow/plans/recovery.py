"""Ledger recovery: register staged files whose ledger insert was lost.

A staged blob names its client, its run time and its source file, and its first record
holds the control number. If the ledger lacks that number, the next ingest would give it
out again. The job adds the missing ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.naming import eastern_wall_clock
from billflow.operators import load
from billflow.plans.zones import Zones, new_run_id, state
from billflow.schemas import DEFAULT_CARRIER, LEDGER_COLUMNS, SOURCE_SYSTEM
from billflow.session import written_table
from billflow.sources.tables import InvoiceTables, path_exists

STAGED_NAME = r"(?s)^(.+?)_transformed_([0-9]{8}_[0-9]{6})_(.+)$"


def lost_registrations(t: InvoiceTables, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """One row per control number that a staged '.csv' file carries and the ledger lacks.

    The ledger columns, then ``staged_name`` and ``registered``: false where the ledger has
    the client's file under another number, or a smaller lost number takes it.
    """
    tz = t.staged.sparkSession.conf.get("spark.sql.session.timeZone")
    part = lambda i: F.regexp_extract("blob_name", STAGED_NAME, i)
    blobs = load.blob_summary(load.parse_staged(t.staged)).where(
        (F.col("records") > 0) & ~F.col("rejected") & F.col("first_controlno").isNotNull() & (F.col("first_carrier") == carrier)
    ).withColumns({
        "_client": part(1), "filename": part(3), "_time": F.try_to_timestamp(F.concat(part(2), F.lit("+0000")), F.lit("yyyyMMdd_HHmmssZ")),
    }).where(F.col("_time").isNotNull() & (F.col("filename") != ""))
    clients = t.clients.select(F.lower("client_name").alias("_client"), F.col("clientid").alias("first_childid")).distinct()
    lost = blobs.join(clients, ["_client", "first_childid"]).join(
        t.ledger.select(F.col("controlno").alias("first_controlno")), "first_controlno", "left_anti"
    )
    lost = lost.groupBy(F.col("first_controlno").alias("controlno")).agg(
        F.min(F.struct("blob_name", "first_childid", "filename", "records", "_time")).alias("b")
    ).select("controlno", F.col("b.first_childid").alias("clientid"), "b.filename", "b.records", "b._time", "b.blob_name")
    first = lost.groupBy("clientid", "filename").agg(F.min("controlno").alias("_first"))
    known = t.ledger.select("clientid", "filename", F.lit(True).alias("_known")).distinct()
    found = lost.join(first, ["clientid", "filename"]).join(known, ["clientid", "filename"], "left")
    return found.select(
        "controlno", F.col("clientid").cast("int"), "filename", F.col("records").alias("recordcount"),
        eastern_wall_clock(F.col("_time"), tz).alias("loadtimestamp"), F.lit(SOURCE_SYSTEM).alias("sourcesystem"),
        F.lit(None).cast("string").alias("filehash"), F.lit(carrier).alias("carrier"), F.col("blob_name").alias("staged_name"),
        (F.col("_known").isNull() & (F.col("controlno") == F.col("_first"))).alias("registered"),
    )


def run_ledger_recovery(spark: SparkSession, base: InvoiceTables, zones: Zones) -> DataFrame:
    """Append the lost registrations to the ledger and return the rows added.

    Lost numbers that can't be registered go to the ``lost_numbers`` report. A rerun finds
    the added rows in the ledger and adds nothing.
    """
    run_id = new_run_id("recovery")
    lost = written_table(lost_registrations(state(spark, base, zones)))
    added = lost.where("registered")
    zones.append(added.select(*LEDGER_COLUMNS, "staged_name", F.lit(run_id).alias("run_id")), "ledger")
    rest = lost.where("not registered").select("controlno", "clientid", "filename", "staged_name")
    if path_exists(spark, zones.path("lost_numbers")):
        rest = written_table(rest.join(spark.read.parquet(zones.path("lost_numbers")), ["controlno", "staged_name"], "left_anti").select(*rest.columns))
    zones.append(rest.withColumn("run_id", F.lit(run_id)), "lost_numbers")
    return added.select(*LEDGER_COLUMNS)
