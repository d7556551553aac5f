"""Which files every daily run would have quarantined, and why.

Ingest and load runs are two series, each on the state that its own earlier runs left. As
in the backfill and the load history, no run is replayed. A file's state only changes on
days on which something arrives, so each state becomes one row with its first and last
day, and those rows are then spread over their days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.operators import ingest
from billflow.plans.backfill import versions_by_day
from billflow.plans.load_history import best_by_day, judged_blobs
from billflow.session import written_table
from billflow.sources.tables import InvoiceTables

LOAD_REASONS = {
    "several control numbers": "several_controlnos",
    "missing fact columns": "missing_column",
    "invalid values": "invalid_value",
}


def load_reason(reason: Column) -> Column:
    return F.create_map(*[F.lit(text) for pair in LOAD_REASONS.items() for text in pair])[reason]


def over_days(states: DataFrame, all_days: DataFrame) -> DataFrame:
    """One row per run from ``day`` to ``until``; null means to the last run of ``all_days``."""
    last = all_days.agg(F.max("day").alias("_last"))  # one row
    spread = states.join(F.broadcast(last), F.lit(True)).withColumn("until", F.coalesce("until", "_last"))
    spread = spread.where(F.col("day") <= F.col("until"))
    return spread.select(F.explode(F.sequence("day", "until")).alias("run_date"), "stage", "name", "reason")


def stuck_landing_files(t: InvoiceTables) -> DataFrame:
    """Quarantined landing files per ingest run.

    A version is judged from the day it is listed until the path's next listing day, or
    until a file is archived under the same raw name.
    """
    found = ingest.content_rules(ingest.name_rules(versions_by_day(t.landing), t))
    judged = written_table(found.select("path", "day", "raw_name", "outcome", "rejected"))
    archived = judged.where(ingest.is_handled()).groupBy("raw_name").agg(F.min("day").alias("_archived"))
    following = F.lead("day").over(Window.partitionBy("path").orderBy("day"))
    stuck = judged.withColumn("_until", F.date_sub(following, 1)).where(F.col("outcome") == "quarantined")
    states = stuck.join(archived, "raw_name", "left").select(
        "day", F.least("_until", "_archived").alias("until"), F.lit("ingest").alias("stage"), F.col("path").alias("name"),
        F.when(F.col("rejected"), "record_too_long").otherwise("key_column").alias("reason"),
    )
    return over_days(states, judged)


def stuck_blobs(t: InvoiceTables) -> DataFrame:
    """Quarantined staged blobs per load run.

    Of the blobs that share a control number, the smallest-named one so far is judged, until
    a clean one loads. Blobs without a number are judged in every run.
    """
    blobs = judged_blobs(t)
    by_number = Window.partitionBy("first_controlno")
    best = best_by_day(blobs).withColumns({
        "until": F.date_sub(F.lead("day").over(by_number.orderBy("day")), 1),
        "_loaded": F.min(F.when(F.col("best.clean"), F.col("day"))).over(by_number),
    })
    competing = best.where(F.col("_loaded").isNull() | (F.col("day") < F.col("_loaded"))).select(
        "day", "until", F.col("best.blob_name").alias("name"), F.col("best.reason").alias("reason")
    )
    stuck = F.col("passes_gate") & F.col("first_controlno").isNull() & F.col("quarantine_reason").isNotNull()
    others = blobs.where(stuck).select(
        "day", F.lit(None).cast("date").alias("until"), F.col("blob_name").alias("name"), F.col("quarantine_reason").alias("reason")
    )
    states = competing.unionByName(others).withColumns({"stage": F.lit("load"), "reason": load_reason(F.col("reason"))})
    return over_days(states, blobs)


def quarantine_history(t: InvoiceTables) -> DataFrame:
    """One row per daily run and quarantined file: run_date, stage ('ingest' or 'load'), name, reason."""
    return stuck_landing_files(t).unionByName(stuck_blobs(t))
