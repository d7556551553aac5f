"""Take corrected files: re-uploads under a known name that name-based dedup ignores.

A correction keeps its file's control number. It replaces the loaded lines, puts a new staged
copy in the place of the older ones, archives the new bytes next to the old, and updates the
ledger's hash and record count. All of it is written under one correction id, which readers
pass over until the load log names it. That one write makes everything visible together; a run
that stops before it has changed nothing, and the next run starts again.

Files that are empty, or that the load would quarantine, are reported and change nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billflow.functions.naming import file_sha256
from billflow.operators import load
from billflow.operators.analytics import exact_total
from billflow.operators.ingest import content_rules, name_rules
from billflow.operators.staging import staged_csv
from billflow.plans.zones import CORRECTION, Zones, new_run_id, state
from billflow.schemas import DEFAULT_CARRIER, FACT_COLUMNS
from billflow.session import written_table
from billflow.sources.csvscan import is_csv_name, is_transformed_name, parse_staged_heads
from billflow.sources.landing import current_versions, list_landing_files
from billflow.sources.tables import InvoiceTables

COLUMNS = [
    "path", "clientid", "filename", "controlno", "old_hash", "new_hash", "old_records", "new_records",
    "old_lines", "new_charge_total", "outcome",
]


def corrected_files(t: InvoiceTables, run_ts: datetime | str) -> DataFrame:
    """Parsed current files that are archived and registered with another hash than their bytes have.

    Hashes are taken where the listing is read; only the bytes of corrected files move.
    """
    named = name_rules(list_landing_files(t.landing), t, run_ts)
    named = named.where(F.col("clientid").isNotNull() & ~is_transformed_name(F.col("file_name")))
    first = F.min("path").over(Window.partitionBy("clientid", "file_name"))
    known = named.withColumn("_first", first).where(F.col("path") == F.col("_first")).drop("_first")
    known = written_table(known.where(F.col("archived") & F.col("ledger_hash").isNotNull()))

    hashed = t.landing.select("path", "modified_at", file_sha256(F.col("content")).alias("_hash"))
    changed = hashed.join(known.select("path", "modified_at", "ledger_hash"), ["path", "modified_at"])
    changed = written_table(changed.where(F.col("_hash") != F.col("ledger_hash")).select("path").distinct())
    bytes_now = current_versions(t.landing.join(changed, "path", "left_semi")).select("path", "content")
    # the archive holds the older bytes, so these files are judged as new ones
    files = known.join(bytes_now, "path").withColumns({"archived": F.lit(False), "new": F.lit(True)})
    return content_rules(files).where(F.col("filehash") != F.col("ledger_hash"))


def plan_corrections(t: InvoiceTables, run_ts: datetime | str, carrier: str = DEFAULT_CARRIER) -> tuple[DataFrame, DataFrame]:
    """The corrections with their outcomes, and the staged copies of those that pass the ingest rules."""
    files = corrected_files(t, run_ts).withColumn("controlno", F.col("ledger_controlno")).persist()
    staged = written_table(staged_csv(files.where(F.col("outcome") == "restaged"), carrier))

    copies = load.parse_staged(staged.select(F.col("staged_name").alias("blob_name"), "content"))
    whole = copies.where(~F.col("rejected") & load.has_all(F.col("names"), FACT_COLUMNS))
    valid = load.conformed_records(whole).groupBy(F.col("blob_name").alias("staged_name")).agg(
        F.max("invalid").alias("_invalid"), exact_total("chargeamount").alias("new_charge_total")
    ).where(~F.col("_invalid")).drop("_invalid").withColumn("_valid", F.lit(True))

    numbers = files.select("controlno")
    lines = t.facts.join(numbers, "controlno", "left_semi").groupBy("controlno").agg(F.count(F.lit(1)).alias("old_lines"))
    rows = t.ledger.join(numbers, "controlno", "left_semi").select("controlno", F.col("recordcount").alias("old_records"))
    found = files.join(valid, "staged_name", "left").join(lines, "controlno", "left").join(rows, "controlno", "left")
    old_lines = F.coalesce("old_lines", F.lit(0))
    outcome = (
        F.when(F.col("outcome") != "restaged", F.col("outcome")).when(F.col("_valid").isNull(), "quarantined")
        .when(old_lines > 0, "replaced").otherwise("restaged")
    )
    found = written_table(found.select(
        "path", F.col("clientid").cast("int"), F.col("file_name").alias("filename"), "controlno", F.col("ledger_hash").alias("old_hash"),
        F.col("filehash").alias("new_hash"), "old_records", F.when(~F.col("rejected"), F.col("records")).alias("new_records"),
        old_lines.alias("old_lines"), "new_charge_total", outcome.alias("outcome"), "staged_name", "raw_name",
    ))
    files.unpersist()
    return found, staged


def run_corrections(
    spark: SparkSession, base: InvoiceTables, zones: Zones, run_ts: datetime | str | None = None, carrier: str = DEFAULT_CARRIER
) -> DataFrame:
    """Apply all corrections at once and return one row for each, with its outcome.

    ``run_ts`` stamps the names of the new staged copies (default: now).
    """
    correction_id = new_run_id(CORRECTION)
    t = state(spark, base, zones)
    found, staged = plan_corrections(t, run_ts or datetime.now(timezone.utc), carrier)
    usable = found.where(F.col("outcome").isin("replaced", "restaged"))
    if not usable.isEmpty():
        write_corrections(spark, t, zones, usable, staged, correction_id)
    return found.select(*COLUMNS)


def write_corrections(
    spark: SparkSession, t: InvoiceTables, zones: Zones, usable: DataFrame, staged: DataFrame, correction_id: str
) -> None:
    mark = F.lit(correction_id).alias("load_id")
    replaced = usable.where(F.col("outcome") == "replaced")
    copies = staged.join(usable.select("staged_name"), "staged_name", "left_semi").select(
        F.col("staged_name").alias("blob_name"), F.length("content").cast("bigint").alias("length"),
        F.current_timestamp().alias("last_modified"), "content",
    )
    lines = load.conform_blobs(copies.join(replaced.select(F.col("staged_name").alias("blob_name")), "blob_name", "left_semi"))
    zones.append(lines.withColumn("load_id", F.lit(correction_id)), "facts", partition_by="load_id")
    zones.append(copies.select("*", mark), "corrected_staged")

    # any staged file that would bring older lines under these numbers
    heads = load.first_record_keys(parse_staged_heads(t.staged.where(is_csv_name(F.col("blob_name")))))
    older = heads.select("blob_name", F.col("first_controlno").alias("controlno")).join(usable.select("controlno"), "controlno", "left_semi")
    zones.append(older.select("blob_name", mark), "superseded")

    bytes_now = current_versions(t.landing.join(usable.select("path"), "path", "left_semi")).select("path", "content")
    raw = usable.join(bytes_now, "path").select(
        F.col("raw_name").alias("blob_name"), F.length("content").cast("bigint").alias("length"), F.current_timestamp().alias("last_modified"),
        "content", "clientid", F.col("filename").alias("file_name"), F.col("new_hash").alias("filehash"), mark,
    )
    zones.append(raw, "corrected_raw")
    zones.append(usable.select("controlno", F.col("new_hash").alias("filehash"), F.col("new_records").alias("recordcount"), mark), "corrections")

    # the one write that counts; the row without a number stands for restaged files
    none = spark.createDataFrame([(None,)], "controlno long")
    zones.commit_load(spark, correction_id, CORRECTION, replaces=replaced.select("controlno").unionByName(none))
