"""Retirement of staged files whose lines are all loaded, so that later loads stop reading them.

A retired file's bytes are copied to the ``retired`` zone first. It leaves the staged
container when the list of retired names is written, so a stop in between loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.values import cast_key
from billflow.operators import load
from billflow.operators.conform import field
from billflow.plans.zones import Zones, new_run_id, state
from billflow.schemas import BLOB_SCHEMA
from billflow.session import written_table
from billflow.sources.tables import InvoiceTables


def finished_blobs(t: InvoiceTables) -> DataFrame:
    """Staged blobs that the load skips as loaded and whose number has all its lines.

    blob_name, last_modified, controlno, records (of the blob), loaded_lines (of the number), length.
    Every record of the blob must carry the number, the ledger must have it, and the fact table
    must hold at least as many lines of it as the blob has records and as the ledger counts.
    """
    # distinct numbers of all records; null if one has none
    numbers = F.array_distinct(F.transform("body", lambda r: cast_key(field(r, load.index_columns()["controlno"]))))
    parsed = load.parse_staged(t.staged, load.DEFAULT_EXCLUDED_TOKENS).withColumn("numbers", numbers)
    single = parsed.where((F.size("numbers") == 1) & F.get("numbers", 0).isNotNull()).select("blob_name").distinct()
    judged = load.gate_blobs(t.staged, t.ledger, t.facts, parsed=parsed)
    skipped = judged.where(F.col("passes_gate") & F.col("already_loaded")).join(single, "blob_name", "left_semi")
    loaded = t.facts.groupBy("controlno").agg(F.count(F.lit(1)).alias("loaded_lines"))
    issued = t.ledger.groupBy("controlno").agg(F.max("recordcount").alias("recordcount"))
    whole = F.col("loaded_lines") >= F.greatest("records", F.coalesce("recordcount", F.lit(0)))
    found = skipped.withColumn("controlno", F.col("first_controlno").cast("bigint")).join(loaded, "controlno").join(issued, "controlno")
    lengths = t.staged.select("blob_name", F.col("last_modified").alias("_modified"), "length")
    same = (found["blob_name"] == lengths["blob_name"]) & found["last_modified"].eqNullSafe(lengths["_modified"])
    return found.where(whole).join(lengths, same).select(
        found["blob_name"], "last_modified", "controlno", "records", "loaded_lines", "length"
    ).dropDuplicates(["blob_name", "last_modified"])


def run_retirement(spark: SparkSession, base: InvoiceTables, zones: Zones) -> DataFrame:
    """Move finished blobs out of the staged container and return them; a rerun finds none of them."""
    run_id = new_run_id("retirement")
    t = state(spark, base, zones)
    found = written_table(finished_blobs(t))
    names = found.select(F.col("blob_name").alias("_name"), F.col("last_modified").alias("_modified"))
    same = (F.col("blob_name") == F.col("_name")) & F.col("last_modified").eqNullSafe(F.col("_modified"))
    copies = t.staged.join(names, same, "left_semi").select(*BLOB_SCHEMA.fieldNames())
    zones.append(copies.withColumn("run_id", F.lit(run_id)), "retired")
    # one file, so that all names of a run take effect together
    zones.append(found.select("blob_name", "last_modified", F.lit(run_id).alias("run_id")).coalesce(1), "retired_names")
    return found.drop("last_modified")
