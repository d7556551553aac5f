"""Where the jobs write: append-only Parquet tables under one root folder.

A deployment starts from existing tables (the ledger, archive listing, staged
container and fact table of an earlier system) and appends to its own zones:

- ``ledger``: ledger rows of registered files (plus staged_name and run_id)
- ``staged``: staged CSV blobs (blob_name, length, last_modified, content, ...)
- ``raw``: archived original bytes (blob_name, length, last_modified, content, ...)
- ``facts``: loaded invoice lines, partitioned by ``load_id``
- ``load_log``: one row per committed load; fact partitions of loads absent from
  it are invisible, so a load (or a repair replacing control numbers) becomes
  visible at once, when its single log row is written
- ``removed``: copies of the lines that a removal of double loads hid
- ``corrections``, ``corrected_staged``, ``corrected_raw`` and ``superseded``: what re-uploaded
  files changed (``billflow.plans.corrections``), visible once the load log names it
- ``retired`` and ``retired_names``: staged files taken out after their lines were loaded
- ``dispositions`` and ``quarantine``: per-run outcomes

``state`` reads the starting tables together with the zones, giving the jobs the
tables as the previous run left them.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.schemas import BLOB_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA
from billflow.sources.tables import InvoiceTables, conform, path_exists

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType(), True),
    T.StructField("committed_at", T.TimestampType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("replaces", T.LongType(), True),
])

#: Kind of the load-log rows that make the correction of re-uploaded files visible.
CORRECTION = "correction"

CORRECTION_SCHEMA = T.StructType([
    T.StructField("controlno", T.LongType(), True),
    T.StructField("filehash", T.StringType(), True),
    T.StructField("recordcount", T.LongType(), True),
    T.StructField("load_id", T.StringType(), True),
])

STAGED_ZONE_SCHEMA = T.StructType(BLOB_SCHEMA.fields + [
    T.StructField("controlno", T.LongType(), True),
    T.StructField("clientid", T.IntegerType(), True),
    T.StructField("columns", T.ArrayType(T.StringType()), True),
    T.StructField("records", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
])

RAW_ZONE_SCHEMA = T.StructType(BLOB_SCHEMA.fields + [
    T.StructField("clientid", T.IntegerType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("filehash", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
])

LEDGER_ZONE_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [
    T.StructField("staged_name", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
])

FACT_ZONE_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("load_id", T.StringType(), True)])


def new_run_id(prefix: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Zones:
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """A zone table read with its declared schema (empty when nothing was written yet)."""
        path = self.path(name)
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def append(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.path(name))

    # -- views of the zones

    def ledger(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "ledger", LEDGER_ZONE_SCHEMA)

    def staged(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "staged", STAGED_ZONE_SCHEMA)

    def raw(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "raw", RAW_ZONE_SCHEMA)

    def load_log(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "load_log", LOAD_LOG_SCHEMA)

    def committed_facts(self, spark: SparkSession) -> DataFrame:
        """Fact rows of committed loads, with their load_id."""
        facts = self.read(spark, "facts", FACT_ZONE_SCHEMA)
        committed = self.load_log(spark).select("load_id").distinct()
        return facts.join(committed, "load_id", "left_semi")

    def commit_load(self, spark: SparkSession, load_id: str, kind: str,
                    replaces: DataFrame | None = None) -> None:
        """Make a load's fact partition visible, and hide the rows it replaces, with one append.

        The log rows of one load (one per replaced control number, or a single row)
        go to a single file, so they appear together.
        """
        if replaces is None:
            log = spark.range(1).select(F.lit(None).cast("bigint").alias("replaces"))
        else:
            log = replaces.select(F.col("controlno").cast("bigint").alias("replaces"))
        log = log.select(
            F.lit(load_id).alias("load_id"), F.current_timestamp().alias("committed_at"),
            F.lit(kind).alias("kind"), "replaces",
        )
        self.append(log.coalesce(1), "load_log")


def facts_view(spark: SparkSession, base_facts: DataFrame, zones: Zones) -> DataFrame:
    """The fact table as readers see it: starting rows and committed loads, where a
    control number replaced by a repair shows only the repairing load's rows."""
    base = base_facts.withColumn("load_id", F.lit(None).cast("string"))
    rows = base.unionByName(zones.committed_facts(spark))
    log = zones.load_log(spark)
    replaced = log.where(F.col("replaces").isNotNull()).groupBy(F.col("replaces").alias("controlno")).agg(
        F.max_by("load_id", "committed_at").alias("_by_load")
    )
    j = rows.join(replaced, "controlno", "left")
    keep = F.col("_by_load").isNull() | (F.col("load_id") == F.col("_by_load"))
    return j.where(keep).select(*FACT_COLUMNS)


def corrected(spark: SparkSession, zones: Zones, ledger: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger and the staged container as committed corrections leave them."""
    log = zones.load_log(spark).where(F.col("kind") == CORRECTION).select("load_id", "committed_at").distinct()
    latest = zones.read(spark, "corrections", CORRECTION_SCHEMA).join(log, "load_id").groupBy("controlno").agg(
        F.max_by(F.struct("filehash", "recordcount"), "committed_at").alias("_now")
    )
    now = lambda c: F.when(F.col("_now").isNotNull(), F.col(f"_now.{c}")).otherwise(F.col(c)).alias(c)
    ledger = ledger.join(latest, "controlno", "left").select(*[now(c) if c in ("filehash", "recordcount") else c for c in LEDGER_COLUMNS])

    names = T.StructType().add("blob_name", "string").add("load_id", "string")
    older = zones.read(spark, "superseded", names).join(log, "load_id", "left_semi").select("blob_name").distinct()
    copies = zones.read(spark, "corrected_staged", T.StructType([*BLOB_SCHEMA.fields, names["load_id"]])).join(log, "load_id", "left_semi")
    return ledger, staged.unionByName(conform(copies, BLOB_SCHEMA)).join(older, "blob_name", "left_anti")


def without_retired(spark: SparkSession, zones: Zones, staged: DataFrame) -> DataFrame:
    """The staged container without retired files; a file staged again under such a name counts."""
    names = spark.read.parquet(zones.path("retired_names")).select(
        F.col("blob_name").alias("_name"), F.col("last_modified").alias("_modified")
    )
    same = (F.col("blob_name") == F.col("_name")) & F.col("last_modified").eqNullSafe(F.col("_modified"))
    return staged.join(names, same, "left_anti")


def state(spark: SparkSession, base: InvoiceTables, zones: Zones) -> InvoiceTables:
    """The tables as the last run left them: the starting tables plus the zones."""
    ledger = base.ledger.unionByName(conform(zones.ledger(spark), LEDGER_SCHEMA))
    raw_zone = zones.raw(spark).select("blob_name", "length", "last_modified")
    raw = base.raw.unionByName(raw_zone)
    staged = base.staged.unionByName(conform(zones.staged(spark), BLOB_SCHEMA))
    if path_exists(spark, zones.path("corrections")):
        ledger, staged = corrected(spark, zones, ledger, staged)
    if path_exists(spark, zones.path("retired_names")):
        staged = without_retired(spark, zones, staged)
    return base.with_(ledger=ledger.select(*LEDGER_COLUMNS), raw=raw, staged=staged,
                      facts=facts_view(spark, base.facts, zones))


def fresh_zones(spark: SparkSession, name: str) -> Zones:
    """A new, empty zone folder for one deployment under the session's warehouse directory."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return Zones(os.path.join(warehouse, "billflow", new_run_id(name)))
