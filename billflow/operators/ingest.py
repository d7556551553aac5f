"""Ingest rules: which landing files a run registers, restages or skips, and why.

The unit of work is a file. Every decision is made on a manifest with one row per
current landing file, joined to the registry, the raw archive listing and the
ledger; the file's records are only touched to count them and check the header.

Outcomes, first that applies: unregistered_client, skipped_transformed,
already_archived, empty_file, quarantined, restaged, registered.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions.naming import file_sha256, ledger_timestamp, raw_name, staged_name
from billflow.operators.numbering import number_consecutively
from billflow.schemas import DEFAULT_CARRIER, DEFAULT_RUN_TS, FIRST_CONTROLNO, SOURCE_SYSTEM
from billflow.session import written_table
from billflow.sources.csvscan import is_transformed_name, parse_files
from billflow.sources.landing import current_versions, list_landing_files
from billflow.sources.tables import InvoiceTables

INGEST_OUTCOMES = [
    "unregistered_client", "skipped_transformed", "already_archived",
    "empty_file", "quarantined", "restaged", "registered",
]

#: Columns of classified files that hold neither bytes nor records.
SUMMARY_COLUMNS = [
    "path", "client_folder", "file_name", "length", "client_name", "clientid", "client_order", "raw_name",
    "staged_name", "archived", "ledger_controlno", "ledger_hash", "filehash", "records", "rejected", "outcome", "detail",
]


def session_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def next_controlno(ledger: DataFrame) -> DataFrame:
    """One row: the largest ledger control number plus one, or 1000 for an empty ledger."""
    return ledger.agg(
        (F.coalesce(F.max("controlno"), F.lit(FIRST_CONTROLNO - 1)) + 1).cast("bigint").alias("next_controlno")
    )


def with_clients(files: DataFrame, clients: DataFrame) -> DataFrame:
    """Attach the registry row whose client_name equals the folder exactly (left join)."""
    reg = clients.select("client_name", "clientid", "client_order")
    return files.join(reg, files.client_folder == reg.client_name, "left")


def lookup_client(files: DataFrame, clients: DataFrame) -> DataFrame:
    """Files of registered folders only, with client_name, clientid and client_order."""
    reg = clients.select("client_name", "clientid", "client_order")
    return files.join(reg, files.client_folder == reg.client_name, "inner")


def flag_archived(files: DataFrame, raw: DataFrame, name_col: str = "raw_name") -> DataFrame:
    """Add ``archived``: the file's raw name is a blob name of the raw archive (exact).

    Files without a raw name (unregistered folders) join on '/' and their path, which
    no archive name equals, so they spread over the join instead of sharing one key.
    """
    names = raw.select(F.col("blob_name").alias("_archived_name")).distinct()
    key = F.col(name_col)
    if "path" in files.columns:
        key = F.coalesce(key, F.concat(F.lit("/"), F.col("path")))
    keyed = files.withColumn("_archive_key", key)
    return keyed.join(names, keyed._archive_key == names._archived_name, "left").select(
        *[keyed[c] for c in files.columns], F.col("_archived_name").isNotNull().alias("archived")
    )


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """(filename, clientid) keys of the ledger with their smallest control number and its hash."""
    return ledger.groupBy("filename", "clientid").agg(
        F.min("controlno").alias("ledger_controlno"),
        F.min_by("filehash", "controlno").alias("ledger_hash"),
    )


def has_key_column(names: Column) -> Column:
    """A source header naming a column the ingest stamps itself (controlno or clientid)."""
    return F.coalesce(
        F.array_contains(names, "controlno") | F.array_contains(names, "clientid"), F.lit(False)
    )


def ingest_outcome() -> Column:
    return (
        F.when(F.col("clientid").isNull(), "unregistered_client")
        .when(is_transformed_name(F.col("file_name")), "skipped_transformed")
        .when(F.col("archived"), "already_archived")
        .when(F.coalesce(F.col("records"), F.lit(0)) == 0, "empty_file")
        .when(F.col("rejected") | has_key_column(F.col("names")), "quarantined")
        .when(F.col("ledger_controlno").isNotNull(), "restaged")
        .otherwise("registered")
    )


def ingest_detail() -> Column:
    return (
        F.when(F.col("outcome") == "unregistered_client", F.concat(F.lit("folder "), F.col("client_folder")))
        .when(F.col("outcome") == "already_archived", F.concat(F.lit("raw blob "), F.col("raw_name"), F.lit(" exists")))
        .when((F.col("outcome") == "empty_file") & (F.col("length") == 0), "zero bytes")
        .when(F.col("outcome") == "empty_file", "header only")
        .when((F.col("outcome") == "quarantined") & F.col("rejected"), "record longer than header")
        .when(F.col("outcome") == "quarantined", "header names controlno or clientid")
        .when(F.col("outcome") == "restaged", "already in ledger")
    )


def name_rules(files: DataFrame, tables: InvoiceTables, run_ts: datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """What names alone tell about landing files (path, client_folder, file_name).

    Adds client columns, raw_name, staged_name, archived, ledger_controlno, ledger_hash and
    ``new``: a registered folder's file, not named 'transformed' and not archived. Only
    new files are decided by their bytes.
    """
    f = with_clients(files, tables.clients)
    f = f.withColumn("raw_name", raw_name(F.col("client_name"), F.col("file_name")))
    f = f.withColumn("staged_name", staged_name(F.col("client_name"), F.col("file_name"), run_ts))
    f = flag_archived(f, tables.raw)
    keys = ledger_keys(tables.ledger)
    f = f.join(keys, (f.file_name == keys.filename) & (f.clientid == keys.clientid), "left").select(
        f["*"], keys.ledger_controlno, keys.ledger_hash
    )
    return f.withColumn(
        "new", F.col("clientid").isNotNull() & ~is_transformed_name(F.col("file_name")) & ~F.col("archived")
    )


def content_rules(f: DataFrame) -> DataFrame:
    """Parse and hash the new files among those of ``name_rules``, and decide every file's outcome."""
    f = f.withColumn("content", F.when(F.col("new"), F.col("content")))
    f = f.withColumn("_parse_content", F.coalesce(F.col("content"), F.lit(b"")))
    f = parse_files(f, "latin1", staged=False, content="_parse_content").drop("_parse_content")
    return f.withColumn("filehash", F.when(F.col("new"), file_sha256(F.col("content")))).withColumn(
        "outcome", ingest_outcome()
    )


def is_handled() -> Column:
    return F.col("outcome").isin("registered", "restaged")


def with_first_path(f: DataFrame, first_path: Column) -> DataFrame:
    """Of several files a run would handle under one raw name, keep the first by path.

    Files processed one after another would archive the first under that name, and
    the next would then find it archived; so the others become 'already_archived'.
    """
    f = f.withColumn("_taken", F.coalesce(is_handled() & (F.col("path") != first_path), F.lit(False)))
    f = f.withColumns({
        "outcome": F.when(F.col("_taken"), F.lit("already_archived")).otherwise(F.col("outcome")),
        "archived": F.col("archived") | F.col("_taken"),
    }).drop("_taken")
    return f.withColumn("detail", ingest_detail())


def classify_files(
    files: DataFrame, tables: InvoiceTables, run_ts: datetime | str = DEFAULT_RUN_TS
) -> DataFrame:
    """Classify given landing files (path, client_folder, file_name, length, content).

    Adds the columns of ``name_rules``, the parsed header and body, records, rejected,
    filehash, outcome and detail.
    """
    f = content_rules(name_rules(files, tables, run_ts))
    # keyed by path for files without a raw name (unregistered folders), so those do not gather in one task
    claim = Window.partitionBy(F.coalesce(F.col("raw_name"), F.col("path")))
    return with_first_path(
        f.withColumn("_first", F.min(F.when(is_handled(), F.col("path"))).over(claim)), F.col("_first")
    ).drop("_first")


def classify_current(tables: InvoiceTables, run_ts: datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Classify every current landing file of the listing log, with the columns of ``classify_files``.

    Names decide most files, on a table without bytes. Only new files' bytes leave the scan
    of the listing, and they move once, to find each path's current version.
    """
    named = written_table(name_rules(list_landing_files(tables.landing), tables, run_ts))
    new = named.where(F.col("new"))
    versions = current_versions(tables.landing.join(new.select("path"), "path", "left_semi")).select("path", "content")
    judged = content_rules(named.join(versions, "path", "left"))

    # files that may claim one raw name are judged first; they are few
    shared = new.groupBy("raw_name").agg(F.count(F.lit(1)).alias("_files")).where(F.col("_files") > 1)
    rivals = new.join(shared.select("raw_name"), "raw_name", "left_semi")
    if rivals.isEmpty():
        return judged.withColumn("detail", ingest_detail())
    claims = content_rules(rivals.join(versions, "path", "left")).where(is_handled())
    first = written_table(claims.groupBy("raw_name").agg(F.min("path").alias("_first")))
    return with_first_path(judged.join(first, "raw_name", "left"), F.col("_first")).drop("_first")


def first_number(ledger: DataFrame) -> int:
    """next_controlno as a Python int (one aggregate row)."""
    return int(next_controlno(ledger).first()[0])


def assign_controlnos(classified: DataFrame, ledger: DataFrame) -> DataFrame:
    """Number the files classified 'registered' from next_controlno, by client_order then file_name.

    Returns path, clientid, file_name, client_order, controlno.
    """
    registered = classified.where(F.col("outcome") == "registered").select(
        "path", "clientid", "file_name", "client_order"
    )
    return number_consecutively(
        registered, ["client_order", "file_name", "clientid", "path"], first_number(ledger), "controlno"
    )


def ingest_decisions(
    classified: DataFrame, ledger: DataFrame, run_ts: datetime | str = DEFAULT_RUN_TS,
    carrier: str = DEFAULT_CARRIER,
) -> DataFrame:
    """One row per registered or restaged file, as the ledger would record it, plus
    staged_name, action, path, raw_name and length."""
    tz = session_tz(classified)
    numbers = assign_controlnos(classified, ledger).select("path", F.col("controlno").alias("_new_no"))
    kept = classified.where(F.col("outcome").isin("registered", "restaged"))
    rows = kept.join(numbers, "path", "left")
    return rows.select(
        F.coalesce(F.col("ledger_controlno"), F.col("_new_no")).cast("bigint").alias("controlno"),
        F.col("clientid").cast("int"),
        F.col("file_name").alias("filename"),
        F.col("records").alias("recordcount"),
        ledger_timestamp(run_ts, tz).alias("loadtimestamp"),
        F.lit(SOURCE_SYSTEM).alias("sourcesystem"),
        F.col("filehash"),
        F.lit(carrier).alias("carrier"),
        F.col("staged_name"),
        F.col("outcome").alias("action"),
        F.col("path"),
        F.col("raw_name"),
        F.col("length"),
        F.col("client_order"),
        F.col("ledger_hash"),
    )


def assign_carrier(parsed: DataFrame, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """Per record: the carrier code set on it, and the text of the file's own carrier column."""
    exploded = parsed.where(~F.col("rejected")).select(
        "path", F.col("_i_carrier").alias("_ci"), F.posexplode("body").alias("_pos", "_rec")
    )
    return exploded.select(
        "path",
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        F.lit(carrier).alias("carrier"),
        F.get(F.col("_rec"), F.col("_ci") - 1).alias("source_carrier"),
    )
