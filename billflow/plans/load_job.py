"""The load job: validate staged blobs, clean their measures, append their lines.

Blob decisions are made on the staged manifest and checkpointed; the lines of the
blobs that load are then typed and appended to the fact zone under a new load id.
They become visible to readers only when the load's row is appended to the load
log, so every control number's lines appear together, and a failed write leaves
nothing visible. A rerun finds every loaded control number in the fact table and
appends nothing.

The repair job replaces the lines of partly loaded control numbers in the same
way: the new lines are written first, then one log row makes them visible and
hides the old lines of those numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.operators import load
from billflow.operators.audit import double_loads
from billflow.operators.dispositions import load_dispositions
from billflow.plans.zones import Zones, new_run_id, state
from billflow.schemas import DEFAULT_CARRIER, DEFAULT_CLIENT_IDS, DEFAULT_EXCLUDED_TOKENS, FACT_COLUMNS
from billflow.session import reliable_checkpoint, written_table
from billflow.sources.tables import InvoiceTables

DECISION_COLUMNS = ["blob_name", "outcome", "detail", "controlno", "quarantine_reason"]

#: Kind of the load-log rows that hide control numbers without replacing their lines.
REMOVAL = "removal"

CLAIM_SCHEMA = T.StructType([
    T.StructField("controlno", T.LongType(), True),
    T.StructField("blob_name", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("batch", T.StringType(), True),
    T.StructField("last_modified", T.TimestampType(), True),
    T.StructField("outcome", T.StringType(), True),
])


@dataclass
class LoadRun:
    load_id: str
    decisions: DataFrame   # one row per staged blob
    rows: DataFrame        # the committed lines of this load


def run_load(
    spark: SparkSession, base: InvoiceTables, zones: Zones, carrier: str = DEFAULT_CARRIER,
    client_ids: Iterable[int] = DEFAULT_CLIENT_IDS, tokens: Iterable[str] = DEFAULT_EXCLUDED_TOKENS,
    staged: DataFrame | None = None, arrival_order: bool = False, batch: str | None = None,
) -> LoadRun:
    """Load the staged zone (or the given staged blobs) into the fact table.

    With given blobs (a streaming batch), control numbers claimed by blobs of earlier
    batches count as loaded, and a number goes to its earliest-arriving blob. ``batch`` names
    the streaming batch: its own claims, left by an attempt that stopped, don't count.
    """
    load_id = new_run_id("load")
    tokens = tuple(tokens)
    t = state(spark, base, zones)
    blobs = t.staged if staged is None else staged
    # numbers taken out of the fact table as double loads don't come back
    claimed = zones.load_log(spark).where(F.col("kind") == REMOVAL).select(F.col("replaces").alias("controlno"))
    if staged is not None:
        # a run that stopped before its commit has loaded nothing, whatever it claimed
        committed = zones.load_log(spark).select(F.col("load_id").alias("run_id"), F.lit(True).alias("_committed")).distinct()
        claims = zones.read(spark, "claims", CLAIM_SCHEMA).join(committed, "run_id", "left")
        claims = claims.where(F.col("_committed") | (F.col("outcome") != "loaded"))
        earlier = claims.where(~F.col("batch").eqNullSafe(F.lit(batch)) | F.col("batch").isNull())
        claimed = claimed.unionByName(earlier.select("controlno"))
    done = written_table(loaded_before(spark, zones, blobs, t.ledger))
    blobs = blobs.join(done, "blob_name", "left_anti")
    # The blobs are parsed once for the run: the decisions and the loaded lines both use it.
    parsed = load.parse_staged(blobs, skip_tokens=tokens).persist()
    manifest = load.load_manifest(blobs, t.ledger, t.facts, carrier, client_ids, tokens,
                                  arrival_order=arrival_order, claimed=claimed, parsed=parsed)
    decisions = reliable_checkpoint(manifest.select(*DECISION_COLUMNS, "last_modified").unionByName(
        done.withColumn("outcome", F.lit("already_loaded")), allowMissingColumns=True
    ))
    zones.append(
        decisions.where(F.col("outcome").isin("loaded", "quarantined")).select(
            "controlno", "blob_name", F.lit(load_id).alias("run_id"), F.lit(batch).cast("string").alias("batch"),
            "last_modified", "outcome",
        ),
        "claims",
    )

    to_load = decisions.where(F.col("outcome") == "loaded").select("blob_name")
    if to_load.count() > 0:
        rows = load.conformed_records(parsed.join(to_load, "blob_name", "left_semi")).select(*FACT_COLUMNS)
        zones.append(rows.withColumn("load_id", F.lit(load_id)), "facts", partition_by="load_id")
        zones.commit_load(spark, load_id, "load")
    parsed.unpersist()

    zones.append(
        decisions.where(F.col("outcome") == "quarantined").select(
            F.lit("load").alias("stage"), F.col("blob_name").alias("name"), "controlno",
            F.col("quarantine_reason").alias("reason"), F.lit(load_id).alias("run_id"),
        ),
        "quarantine",
    )
    zones.append(load_dispositions(decisions).withColumn("run_id", F.lit(load_id)), "dispositions",
                 partition_by="run_id")
    return LoadRun(load_id, decisions, committed_rows(spark, zones, load_id))


def loaded_before(spark: SparkSession, zones: Zones, blobs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Blobs that a committed load took and that are unchanged since: blob_name, controlno.

    Runs report them as already loaded, whatever their parameters, and don't parse them
    again, so a run costs what is new and not the whole history. Names that the ledger has
    meanwhile are left out: another rule decides those.
    """
    taken = zones.read(spark, "claims", CLAIM_SCHEMA).where(F.col("outcome") == "loaded")
    committed = zones.load_log(spark).select(F.col("load_id").alias("run_id")).distinct()
    taken = taken.join(committed, "run_id", "left_semi").select("blob_name", "last_modified", "controlno").distinct()
    known = blobs.select("blob_name", "last_modified").join(taken, ["blob_name", "last_modified"])
    names = ledger.select(F.col("filename").alias("blob_name"))
    return known.join(names, "blob_name", "left_anti").select("blob_name", "controlno")


def committed_rows(spark: SparkSession, zones: Zones, load_id: str) -> DataFrame:
    return zones.committed_facts(spark).where(F.col("load_id") == load_id).select(*FACT_COLUMNS)


def partial_loads(t: InvoiceTables) -> DataFrame:
    """Control numbers whose fact rows are fewer than their ledger record count."""
    facts = t.facts.where(F.col("controlno").isNotNull()).groupBy("controlno").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    led = t.ledger.where(F.col("recordcount").isNotNull()).groupBy("controlno").agg(
        F.min("recordcount").alias("recordcount")
    )
    return facts.join(led, "controlno").where(F.col("recordcount") > F.col("fact_rows"))


def plan_repair(t: InvoiceTables, carrier: str = DEFAULT_CARRIER,
                client_ids: Iterable[int] = DEFAULT_CLIENT_IDS,
                tokens: Iterable[str] = DEFAULT_EXCLUDED_TOKENS) -> DataFrame:
    """Per partly loaded control number: its source blob (if any) and whether it is usable."""
    m = load.load_manifest(t.staged, t.ledger, t.facts, carrier, client_ids, tokens,
                           require_unloaded=False, one_per_number=False)
    sources = m.where(F.col("passes_gate") & F.col("first_controlno").isNotNull()).groupBy(
        F.col("first_controlno").alias("controlno")
    ).agg(F.min_by(F.struct("blob_name", "outcome", "quarantine_reason"), "blob_name").alias("s"))
    partial = partial_loads(t)
    return partial.join(sources, "controlno", "left").select(
        "controlno", "fact_rows", "recordcount", F.col("s.blob_name").alias("source"),
        (F.col("s.outcome") == "loaded").alias("usable"), F.col("s.quarantine_reason").alias("reason"),
    )


def run_repair(spark: SparkSession, base: InvoiceTables, zones: Zones, **params) -> LoadRun:
    """Replace the lines of partly loaded control numbers with their source blob's lines."""
    load_id = new_run_id("repair")
    t = state(spark, base, zones)
    plan = reliable_checkpoint(plan_repair(t, **params))
    usable = plan.where(F.coalesce(F.col("usable"), F.lit(False)))
    sources = t.staged.join(usable.select(F.col("source").alias("blob_name")), "blob_name", "left_semi")
    rows = load.conform_blobs(sources)
    zones.append(rows.withColumn("load_id", F.lit(load_id)), "facts", partition_by="load_id")
    zones.commit_load(spark, load_id, "repair", replaces=usable.select("controlno"))
    zones.append(
        plan.where(~F.coalesce(F.col("usable"), F.lit(False))).withColumn("run_id", F.lit(load_id)),
        "repair_report",
    )
    return LoadRun(load_id, plan, committed_rows(spark, zones, load_id))


def run_double_load_removal(spark: SparkSession, base: InvoiceTables, zones: Zones) -> DataFrame:
    """Hide the lines of files that another control number holds too; returns one row per number removed.

    The lines are copied to the ``removed`` zone first; one log write then hides all of them
    at once. Later loads treat the numbers as loaded, and a second run finds none.
    """
    removal_id = new_run_id(REMOVAL)
    t = state(spark, base, zones)
    found = reliable_checkpoint(double_loads(t.ledger, t.facts))
    if not found.isEmpty():
        lines = t.facts.join(found.select("controlno"), "controlno", "left_semi").select(*FACT_COLUMNS)
        zones.append(lines.withColumn("load_id", F.lit(removal_id)), "removed", partition_by="load_id")
        zones.commit_load(spark, removal_id, REMOVAL, replaces=found)
    return found
