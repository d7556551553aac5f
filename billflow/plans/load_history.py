"""What a load run on each day would have done with the staged zone as it grew.

A run on UTC day D judges the blobs modified by the end of D, on the fact table that
the run before left. Years of runs need no job each, since only three things change
from day to day:

- a control number loads on the first day on which the smallest-named of its blobs
  seen so far is clean; later runs find it loaded;
- from its first blob until that day, one blob of the number is quarantined in every
  run, and the others are duplicates;
- blobs without a number are quarantined in every run.

All other blobs are skipped for reasons that don't depend on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.operators import load
from billflow.operators.analytics import exact_total
from billflow.plans.backfill import utc_day
from billflow.session import reliable_checkpoint
from billflow.sources.tables import InvoiceTables


def judged_blobs(t: InvoiceTables) -> DataFrame:
    """Every staged blob with the day it arrived and what the load rules find in it."""
    manifest = load.load_manifest(t.staged, t.ledger, t.facts)
    return reliable_checkpoint(manifest.select(
        "blob_name", utc_day(F.col("last_modified")).alias("day"), "passes_gate", "already_loaded", "first_controlno",
        "quarantine_reason",
    ))


def best_by_day(blobs: DataFrame) -> DataFrame:
    """Per control number and day on which a blob of it arrives: ``best``, the smallest-named blob seen so far.

    A struct of blob_name, clean and reason.
    """
    blob = F.struct("blob_name", F.col("quarantine_reason").isNull().alias("clean"), F.col("quarantine_reason").alias("reason"))
    by_day = blobs.where(F.col("passes_gate") & ~F.col("already_loaded") & F.col("first_controlno").isNotNull()).groupBy(
        "first_controlno", "day"
    ).agg(F.min(blob).alias("best"))
    return by_day.withColumn("best", F.min("best").over(Window.partitionBy("first_controlno").orderBy("day")))


def competing_numbers(blobs: DataFrame) -> DataFrame:
    """Per control number that blobs compete for: first_day, load_day and blob_name (both null if none loads)."""
    loads = F.when(F.col("best.clean"), F.struct("day", "best.blob_name"))
    return best_by_day(blobs).groupBy("first_controlno").agg(F.min("day").alias("first_day"), F.min(loads).alias("load")).select(
        "first_day", F.col("load.day").alias("load_day"), F.col("load.blob_name").alias("blob_name")
    )


def load_run_summary(t: InvoiceTables) -> DataFrame:
    """One row per daily run: run_date, judged, loaded, quarantined, skipped, lines_appended, charge_total."""
    blobs = judged_blobs(t)
    numbers = reliable_checkpoint(competing_numbers(blobs))
    loaded = numbers.where(F.col("load_day").isNotNull()).select("blob_name", F.col("load_day").alias("day"))
    lines = load.conformed_records(load.parse_staged(t.staged.join(loaded, "blob_name", "left_semi")))
    appended = lines.join(loaded, "blob_name").groupBy("day").agg(
        F.count_distinct("blob_name").alias("loaded"), F.count(F.lit(1)).alias("lines"),
        exact_total("chargeamount").alias("charge_total"),
    )

    without_number = F.col("passes_gate") & F.col("first_controlno").isNull()
    changes = (
        blobs.select("day", F.lit(1).alias("judged"), without_number.cast("int").alias("stuck"))
        .unionByName(numbers.select(F.col("first_day").alias("day"), F.lit(0).alias("judged"), F.lit(1).alias("stuck")))
        .unionByName(loaded.select("day", F.lit(0).alias("judged"), F.lit(-1).alias("stuck")))
        .groupBy("day").agg(F.sum("judged").alias("judged"), F.sum("stuck").alias("stuck"))
    )
    days = blobs.agg(F.min("day").alias("a"), F.max("day").alias("b")).where(F.col("a").isNotNull())
    days = days.select(F.explode(F.sequence("a", "b")).alias("day"))
    until = Window.orderBy("day")  # one row per day of the history
    runs = days.join(changes, "day", "left").join(appended, "day", "left").select(
        F.col("day").alias("run_date"),
        F.coalesce(F.sum("judged").over(until), F.lit(0)).alias("judged"),
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
        F.coalesce(F.sum("stuck").over(until), F.lit(0)).alias("quarantined"),
        F.coalesce("lines", F.lit(0)).alias("lines_appended"),
        F.when(F.col("lines").isNull(), F.lit(0).cast("decimal(38,4)")).otherwise(F.col("charge_total")).alias("charge_total"),
    )
    return runs.select(
        "run_date", "judged", "loaded", "quarantined",
        (F.col("judged") - F.col("loaded") - F.col("quarantined")).alias("skipped"), "lines_appended", "charge_total",
    )
