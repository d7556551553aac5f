"""Named queries over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``carrier_clients``, ``landing_files``, ``staged_blobs``,
``raw_blobs``, ``control_master`` and ``ebill_facts`` as ``<name>.parquet``. These
functions read the tables and call the operators; the jobs that write (ingest,
load and their variants) live in ``billflow.plans`` and ``billflow.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.naming import eastern_wall_clock
from billflow.functions.text import normalize_name
from billflow.functions.values import (
    cast_key,
    clean_measure,
    date_invalid,
    is_null_token,
    normalize_carrier as normalize_carrier_expr,
    parse_date,
    parse_timestamp,
    round_measure,
    strip_non_numeric as strip_expr,
    zero_fill_to_double as zero_fill_expr,
)
from billflow.functions import naming
from billflow.operators import analytics, audit, billing, formats, ingest, lines, load
from billflow.operators.conform import field
from billflow.plans import chunk_archive, corrections, load_history, load_job, quarantine_history as quarantine, recovery, retirement, zones as zone_store
from billflow.schemas import (
    DATE_COLUMNS,
    DEFAULT_CARRIER,
    DEFAULT_CLIENT_IDS,
    DEFAULT_RUN_TS,
    LEDGER_COLUMNS,
    FACT_COLUMNS,
    GATE_COLUMNS,
    MEASURE_COLUMNS,
    TIMESTAMP_COLUMNS,
)
from billflow.session import written_table
from billflow.sources import csvscan, landing as landing_src
from billflow.sources.tables import InvoiceTables, read_tables


def _tables(spark: SparkSession, tables_dir: str) -> InvoiceTables:
    return read_tables(spark, tables_dir)


# ---------------------------------------------------------------- sources

def list_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files of every upload folder, one row per path."""
    return landing_src.list_landing_files(_tables(spark, tables_dir).landing)


def read_file_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact bytes of every current landing file."""
    return landing_src.read_file_bytes(_tables(spark, tables_dir).landing)


def list_staged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every blob of the staged container."""
    return _tables(spark, tables_dir).staged.select("blob_name", "length", "last_modified")


def scan_source_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of registered landing files (not named 'transformed…'), columns by header name."""
    t = _tables(spark, tables_dir)
    files = landing_src.registered_files(t.landing, t.clients)
    files = files.where(~csvscan.is_transformed_name(F.col("file_name"))).select("path", "content")
    return csvscan.source_records(csvscan.parse_source_files(files))


def scan_staged_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of staged '.csv' blobs with keys, carrier and source columns."""
    return csvscan.scan_staged_csv(_tables(spark, tables_dir).staged)


def scan_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which control numbers the ledger registered and the fact table loaded."""
    t = _tables(spark, tables_dir)
    return audit.scan_state_table(t.ledger, t.facts)


# ---------------------------------------------------------------- ingest rules

def _classified(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> tuple[InvoiceTables, DataFrame]:
    """The tables, and every current landing file with its outcome, judged once."""
    t = _tables(spark, tables_dir)
    return t, written_table(ingest.classify_current(t, run_ts).select(*ingest.SUMMARY_COLUMNS))


def lookup_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files of registered folders with their client."""
    t = _tables(spark, tables_dir)
    cur = landing_src.list_landing_files(t.landing)
    return ingest.lookup_client(cur, t.clients).select(
        "path", "file_name", "client_name", F.col("clientid").cast("int"), F.col("client_order").cast("int")
    )


def skip_transformed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered current files whose name does not start with 'transformed'."""
    t = _tables(spark, tables_dir)
    cur = ingest.lookup_client(landing_src.list_landing_files(t.landing), t.clients)
    return cur.where(~csvscan.is_transformed_name(F.col("file_name"))).select("path", "client_folder", "file_name")


def _not_archived(t: InvoiceTables) -> DataFrame:
    cur = ingest.lookup_client(landing_src.list_landing_files(t.landing), t.clients)
    cur = cur.where(~csvscan.is_transformed_name(F.col("file_name")))
    cur = cur.withColumn("raw_name", naming.raw_name(F.col("client_name"), F.col("file_name")))
    names = t.raw.select(F.col("blob_name").alias("raw_name"))
    return cur.join(names, "raw_name", "left_anti")


def skip_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files kept so far whose raw copy is not yet archived."""
    t = _tables(spark, tables_dir)
    return _not_archived(t).select("path", F.col("clientid").cast("int"), "file_name", "raw_name")


def skip_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New files whose (file_name, clientid) is not yet in the ledger."""
    t = _tables(spark, tables_dir)
    keys = t.ledger.select(F.col("filename").alias("file_name"), "clientid")
    return _not_archived(t).join(keys, ["file_name", "clientid"], "left_anti").select(
        "path", F.col("clientid").cast("int"), "file_name"
    )


def write_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each raw name a run would archive: whether it already exists, and so whether it is written."""
    t = _tables(spark, tables_dir)
    cur = ingest.lookup_client(landing_src.list_landing_files(t.landing), t.clients)
    cand = cur.where(~csvscan.is_transformed_name(F.col("file_name"))).select(
        naming.raw_name(F.col("client_name"), F.col("file_name")).alias("raw_name")
    ).distinct()
    flagged = ingest.flag_archived(cand, t.raw)
    return flagged.select("raw_name", F.col("archived").alias("already_exists"), (~F.col("archived")).alias("written"))


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records per registered non-transformed landing file."""
    t = _tables(spark, tables_dir)
    files = landing_src.registered_files(t.landing, t.clients)
    files = files.where(~csvscan.is_transformed_name(F.col("file_name"))).select("path", "content")
    parsed = csvscan.parse_source_files(files)
    return parsed.select("path", F.when(~F.col("rejected"), F.col("records")).cast("bigint").alias("records"))


def next_controlno(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First control number of the next ingest run."""
    return ingest.next_controlno(_tables(spark, tables_dir).ledger)


def assign_controlnos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of the files an ingest run registers."""
    t, c = _classified(spark, tables_dir)
    return ingest.assign_controlnos(c, t.ledger).select(
        "path", F.col("clientid").cast("int"), "file_name", "controlno"
    )


def file_sha256(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of each current landing file."""
    cur = landing_src.current_versions(_tables(spark, tables_dir).landing)
    return cur.select("path", naming.file_sha256(F.col("content")).alias("filehash"))


def eastern_load_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US/Eastern wall clock, to the second, of each distinct listing time."""
    t = _tables(spark, tables_dir)
    tz = spark.conf.get("spark.sql.session.timeZone")
    d = t.landing.select("listed_at").distinct()
    return d.select("listed_at", eastern_wall_clock(F.col("listed_at"), tz).alias("eastern"))


def staged_name(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Name of the staged copy of each registered current file."""
    t = _tables(spark, tables_dir)
    cur = ingest.lookup_client(landing_src.list_landing_files(t.landing), t.clients)
    return cur.select("path", naming.staged_name(F.col("client_name"), F.col("file_name"), run_ts).alias("staged_name"))


def raw_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name of the raw archive copy of each registered current file."""
    t = _tables(spark, tables_dir)
    cur = ingest.lookup_client(landing_src.list_landing_files(t.landing), t.clients)
    return cur.select("path", naming.raw_name(F.col("client_name"), F.col("file_name")).alias("raw_name"))


def build_ledger_rows(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Ledger rows the next ingest run would insert, without writing them."""
    t, c = _classified(spark, tables_dir, run_ts)
    d = ingest.ingest_decisions(c, t.ledger, run_ts)
    return d.where(F.col("action") == "registered").select(*LEDGER_COLUMNS)


def stamp_lineage(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Records of each file the ingest keeps, with its control number and client id in front."""
    t, c = _classified(spark, tables_dir, run_ts)
    d = written_table(ingest.ingest_decisions(c, t.ledger, run_ts).select("path", "controlno", "clientid"))
    files = landing_src.current_versions(t.landing.join(d.select("path"), "path", "left_semi")).select("path", "content")
    return csvscan.source_records(csvscan.parse_source_files(files.join(d, "path")), keys=["controlno", "clientid", "path"])


def assign_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier set on every ingested record, and the file's own carrier text."""
    t = _tables(spark, tables_dir)
    files = landing_src.registered_files(t.landing, t.clients)
    files = files.where(~csvscan.is_transformed_name(F.col("file_name"))).select("path", "content")
    return ingest.assign_carrier(csvscan.parse_source_files(files))


def hash_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered current files whose bytes differ from the ledger's hash for the same name."""
    t = _tables(spark, tables_dir)
    return audit.hash_mismatches(landing_src.registered_files(t.landing, t.clients), t.ledger)


# ---------------------------------------------------------------- load rules

def _staged_csv_heads(t: InvoiceTables) -> DataFrame:
    return csvscan.parse_staged_heads(t.staged.where(csvscan.is_csv_name(F.col("blob_name"))))


def _staged_csv_parsed(t: InvoiceTables) -> DataFrame:
    return load.parse_staged(t.staged.where(csvscan.is_csv_name(F.col("blob_name"))))


def keep_csv_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged blobs with the lower-case '.csv' extension."""
    st = _tables(spark, tables_dir).staged
    return st.where(csvscan.is_csv_name(F.col("blob_name"))).select("blob_name", "length")


def exclude_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged blobs whose name holds none of the other pipelines' client tokens."""
    st = _tables(spark, tables_dir).staged
    return st.where(~load.excluded_name(F.col("blob_name"))).select("blob_name")


def skip_ledger_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept staged blobs whose name is no ledger file name."""
    t = _tables(spark, tables_dir)
    st = t.staged.where(csvscan.is_csv_name(F.col("blob_name")) & ~load.excluded_name(F.col("blob_name")))
    names = t.ledger.select(F.col("filename").alias("blob_name"))
    return st.join(names, "blob_name", "left_anti").select("blob_name")


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged '.csv' blobs whose header names controlno, childid and carrier."""
    p = _staged_csv_heads(_tables(spark, tables_dir))
    need = F.array(*[F.lit(c) for c in GATE_COLUMNS])
    return p.where(F.size(F.array_except(need, F.col("names"))) == 0).select("blob_name")


def first_row_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of controlno, childid and carrier in each staged blob's first record."""
    p = load.first_record_keys(_staged_csv_parsed(_tables(spark, tables_dir)))
    p = p.where(~F.col("rejected") & (F.col("records") > 0))
    return p.select(
        "blob_name", F.col("first_controlno_text").alias("controlno"),
        F.col("first_childid_text").alias("childid"), F.col("first_carrier_text").alias("carrier"),
    )


def _unloaded_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return load.gate_blobs(t.staged, t.ledger, t.facts).where(F.col("passes_gate") & ~F.col("already_loaded"))


def gate_carrier_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged blobs whose first record has the expected carrier and client."""
    p = load.first_record_keys(_staged_csv_parsed(_tables(spark, tables_dir)))
    need = F.array(*[F.lit(c) for c in GATE_COLUMNS])
    p = p.where(
        (F.size(F.array_except(need, F.col("names"))) == 0) & ~F.col("rejected") & (F.col("records") > 0)
    )
    p = p.where((F.col("first_carrier") == DEFAULT_CARRIER) & F.col("first_childid").isin(*DEFAULT_CLIENT_IDS))
    return p.select(
        "blob_name", F.col("first_controlno").alias("controlno"), F.col("first_childid").alias("childid"),
        F.col("first_carrier").alias("carrier"),
    )


def skip_loaded_controlnos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated blobs whose first-record control number has no fact rows yet."""
    return _unloaded_blobs(spark, tables_dir).select("blob_name", F.col("first_controlno").alias("controlno"))


def first_file_per_controlno(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blob the load takes for each control number, and how many competed."""
    return _unloaded_blobs(spark, tables_dir).groupBy(F.col("first_controlno").alias("controlno")).agg(F.min("blob_name").alias("blob_name"), F.count(F.lit(1)).alias("candidates"))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each header field of staged '.csv' blobs with its normalised name."""
    p = _staged_csv_heads(_tables(spark, tables_dir))
    e = p.select("blob_name", F.posexplode("header").alias("_pos", "raw_name"))
    return e.select(
        "blob_name", (F.col("_pos") + 1).cast("int").alias("field_position"), "raw_name",
        normalize_name(F.col("raw_name")).alias("normalized"),
    )


def rename_client_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised headers with clientid read as childid, and whether names collide."""
    p = _staged_csv_heads(_tables(spark, tables_dir)).where(F.col("header").isNotNull())
    return p.select(
        "blob_name", F.col("names").alias("columns"),
        (F.size(F.array_distinct("names")) < F.size("names")).alias("collision"),
    )


def drop_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed headers without the routing carrier column."""
    p = _staged_csv_heads(_tables(spark, tables_dir)).where(F.col("header").isNotNull())
    return p.select(
        "blob_name", F.filter("names", lambda n: n != "carrier").alias("columns"),
        F.array_contains("names", "carrier").alias("had_carrier"),
    )


def _staged_records(t: InvoiceTables) -> DataFrame:
    return csvscan.scan_staged_csv(t.staged)


def conform_fact_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged records typed to the fact schema, with an invalid flag."""
    p = _staged_csv_parsed(_tables(spark, tables_dir))
    need = F.array(*[F.lit(c) for c in FACT_COLUMNS])
    return load.conformed_records(p.where(F.size(F.array_except(need, F.col("names"))) == 0))


def clean_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten measures of each staged record cleaned to rounded doubles."""
    p = _staged_csv_parsed(_tables(spark, tables_dir)).where(~F.col("rejected"))
    idx = load.index_columns()
    e = p.select("blob_name", *[idx[c] for c in MEASURE_COLUMNS], F.posexplode("body").alias("_pos", "_rec"))
    return e.select(
        "blob_name", (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        *[F.when(idx[c] > 0, clean_measure(field(F.col("_rec"), idx[c]))).alias(c) for c in MEASURE_COLUMNS],
    )


def parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice date, ship date and source load time of each staged record, with an invalid flag."""
    r = _staged_records(_tables(spark, tables_dir))
    cols = {c: parse_date(F.col(c)) for c in DATE_COLUMNS}
    cols.update({c: parse_timestamp(F.col(c)) for c in TIMESTAMP_COLUMNS})
    bad = [F.coalesce(date_invalid(F.col(c), v), F.lit(False)) for c, v in cols.items()]
    return r.select(
        "blob_name", "record_no", *[v.alias(c) for c, v in cols.items()],
        (bad[0] | bad[1] | bad[2]).alias("invalid"),
    )


def cast_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct controlno or childid text with its integer value."""
    r = _staged_records(_tables(spark, tables_dir))
    texts = r.select(F.col("controlno").alias("raw_text")).union(r.select(F.col("childid").alias("raw_text"))).distinct()
    return texts.select("raw_text", cast_key(F.col("raw_text")).alias("value"))


def _measure_texts(t: InvoiceTables) -> DataFrame:
    r = _staged_records(t)
    return r.select(F.explode(F.array(*[F.col(c) for c in MEASURE_COLUMNS])).alias("raw_value")).distinct()


def strip_non_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct measure text with everything but digits, points and minus signs removed."""
    m = _measure_texts(_tables(spark, tables_dir))
    return m.select("raw_value", strip_expr(F.col("raw_value")).alias("stripped"))


def zero_fill_to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stripped measure text as a double (empty means 0.0)."""
    m = _measure_texts(_tables(spark, tables_dir))
    s = m.select(strip_expr(F.col("raw_value")).alias("stripped")).distinct()
    return s.select("stripped", zero_fill_expr(F.col("stripped")).alias("value"))


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct cleaned measure value rounded to four places."""
    m = _measure_texts(_tables(spark, tables_dir))
    v = m.select(zero_fill_expr(strip_expr(F.col("raw_value"))).alias("value")).where(F.col("value").isNotNull()).distinct()
    return v.select("value", round_measure(F.col("value")).alias("rounded"))


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (column, text) of the 22 non-key, non-measure columns, and whether it is missing."""
    r = _staged_records(_tables(spark, tables_dir))
    cols = [c for c in FACT_COLUMNS if c not in ["controlno", "childid"] + MEASURE_COLUMNS]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
    d = r.select(F.explode(pairs).alias("p")).select("p.column_name", "p.raw_value").distinct()
    return d.withColumn("is_null", is_null_token(F.col("raw_value")))


def normalize_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct carrier text, trimmed and upper-cased."""
    r = _staged_records(_tables(spark, tables_dir))
    d = r.select(F.col("carrier").alias("raw_carrier")).distinct()
    return d.select("raw_carrier", normalize_carrier_expr(F.col("raw_carrier")).alias("normalized"))


def missing_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged '.csv' blobs lacking columns the load needs, naming them."""
    p = _staged_csv_heads(_tables(spark, tables_dir)).where(F.col("header").isNotNull())
    required = F.array(*[F.lit(c) for c in FACT_COLUMNS + ["carrier"]])
    missing = F.filter(required, lambda c: ~F.array_contains(F.col("names"), c))
    out = p.select("blob_name", missing.alias("missing")).where(F.size("missing") > 0)
    gate = F.exists("missing", lambda c: c.isin(*GATE_COLUMNS))
    return out.withColumn("gate_missing", gate)


def measure_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure values that cannot be cleaned to a number, per blob and column."""
    p = _staged_csv_parsed(_tables(spark, tables_dir)).where(~F.col("rejected"))
    idx = load.index_columns()
    e = p.select("blob_name", *[idx[c] for c in MEASURE_COLUMNS], F.explode("body").alias("_rec"))
    vals = F.array(*[
        F.struct(F.lit(c).alias("column_name"), field(F.col("_rec"), idx[c]).alias("raw_value"),
                 (idx[c] > 0).alias("present"))
        for c in MEASURE_COLUMNS
    ])
    v = e.select("blob_name", F.explode(vals).alias("v")).select("blob_name", "v.*")
    bad = v.where(F.col("present") & clean_measure(F.col("raw_value")).isNull())
    return bad.groupBy("blob_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))


def multi_controlno_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged blobs whose records carry two or more control numbers."""
    p = _staged_csv_parsed(_tables(spark, tables_dir)).where(~F.col("rejected"))
    i = F.col("_i_controlno")
    nos = F.array_sort(F.array_distinct(F.filter(
        F.transform("body", lambda r: cast_key(field(r, i))), lambda x: x.isNotNull()
    )))
    out = p.select("blob_name", nos.alias("controlnos"), F.col("records").cast("bigint"))
    return out.where(F.size("controlnos") >= 2)


def mixed_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose own carrier or child id differs from their blob's first record."""
    p = _staged_csv_parsed(_tables(spark, tables_dir))
    p = p.where(~F.col("rejected") & F.array_contains("names", "carrier") & F.array_contains("names", "childid"))
    p = load.first_record_keys(p)
    r = csvscan.staged_records(p, keys=["blob_name", "first_carrier", "first_childid"])
    r = r.withColumn("carrier", normalize_carrier_expr(F.col("carrier"))).withColumn(
        "childid", cast_key(F.col("childid")).try_cast("int")
    )
    differs = ~F.col("carrier").eqNullSafe(F.col("first_carrier")) | ~F.col("childid").eqNullSafe(F.col("first_childid"))
    return r.where((F.col("record_no") > 1) & differs).select(
        "blob_name", "record_no", "carrier", "childid", "first_carrier", "first_childid"
    )


def orphan_staged_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged invoice blobs carrying control numbers the ledger never issued."""
    t = _tables(spark, tables_dir)
    st = t.staged.where(csvscan.is_csv_name(F.col("blob_name")) & ~load.excluded_name(F.col("blob_name")))
    r = csvscan.scan_staged_csv(st).select("blob_name", cast_key(F.col("controlno")).alias("controlno"))
    r = r.where(F.col("controlno").isNotNull()).groupBy("blob_name", "controlno").agg(F.count(F.lit(1)).alias("records"))
    issued = t.ledger.select("controlno").where(F.col("controlno").isNotNull())
    return r.join(issued, "controlno", "left_anti").select("blob_name", "controlno", "records")


# ---------------------------------------------------------------- audits


def reconcile_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger record count against loaded lines and charges, per control number."""
    t = _tables(spark, tables_dir)
    return audit.reconcile_loads(t.ledger, t.facts)


def double_loaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of control numbers whose lines repeat each other."""
    return audit.double_loaded_lines(_tables(spark, tables_dir).facts)


def ledger_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names registered more than once for one client."""
    return audit.ledger_duplicates(_tables(spark, tables_dir).ledger)


def same_content_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical bytes registered under different names for one client."""
    return audit.same_content_registrations(_tables(spark, tables_dir).ledger)


def controlno_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of unused control numbers inside the ledger's range."""
    return audit.controlno_gaps(_tables(spark, tables_dir).ledger)


def missing_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries without a raw archive copy."""
    t = _tables(spark, tables_dir)
    return audit.missing_archives(t.ledger, t.clients, t.raw)


def archived_unregistered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw archive entries matching no ledger registration."""
    t = _tables(spark, tables_dir)
    return audit.archived_unregistered(t.raw, t.ledger, t.clients)


def file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each landing path."""
    return audit.file_versions(_tables(spark, tables_dir).landing)


def late_arrivals(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 24 * 3600) -> DataFrame:
    """Listings first seen long after the file was modified."""
    return audit.late_arrivals(_tables(spark, tables_dir).landing, max_lag_seconds)


def encoding_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current landing files that look UTF-8 encoded."""
    return audit.encoding_suspects(_tables(spark, tables_dir).landing)


def header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header layouts of current landing files."""
    return audit.header_variants(_tables(spark, tables_dir).landing)


def staged_count_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged blobs whose record count differs from the ledger's count for their control number."""
    t = _tables(spark, tables_dir)
    csv_blobs = t.staged.where(csvscan.is_csv_name(F.col("blob_name")))
    return audit.staged_count_mismatches(load.blob_summary(load.parse_staged(csv_blobs)), t.ledger)


def repeated_fact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical repeated lines within each control number."""
    return audit.repeated_fact_lines(_tables(spark, tables_dir).facts)


def same_lines_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that hold the lines of another file of their client, in any order of lines and columns."""
    t = _tables(spark, tables_dir)
    return lines.same_lines_registrations(t.landing, t.clients)


def corrected_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge lines that each re-uploaded version adds, removes and changes."""
    t = _tables(spark, tables_dir)
    return lines.corrected_file_changes(t.landing, t.clients)


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names of one client that differ only in letter case or trailing spaces."""
    t = _tables(spark, tables_dir)
    current = ingest.lookup_client(landing_src.list_landing_files(t.landing), t.clients)
    return audit.name_collisions(t.ledger, current.where(~csvscan.is_transformed_name(F.col("file_name"))))


def measure_format_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files whose amounts agree only when commas or brackets are read otherwise than the load does."""
    return formats.measure_format_conflicts(_staged_records(_tables(spark, tables_dir)))


# ---------------------------------------------------------------- fact reports

def monthly_charges_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of loaded lines and charges per client."""
    return analytics.monthly_charges_by_client(_tables(spark, tables_dir).facts)


def top_accounts_by_charge(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per client, the accounts with the largest charge totals."""
    return analytics.top_accounts_by_charge(_tables(spark, tables_dir).facts, k)


def approx_distinct_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tracking numbers per client."""
    return analytics.approx_distinct_tracking(_tables(spark, tables_dir).facts)


def approx_charge_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate charge percentiles per service type."""
    return analytics.approx_charge_quantiles(_tables(spark, tables_dir).facts)


# ---------------------------------------------------------------- jobs that write
#
# Each of these runs a job against the tables of ``tables_dir`` with a fresh zone
# folder under the session's warehouse directory, and returns what it wrote.

def _job_zones(spark: SparkSession, name: str):
    return zone_store.fresh_zones(spark, name)


def archive_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every version of every landing file in shared chunks, and check that each can be read back."""
    zones = _job_zones(spark, "chunks")
    chunk_archive.run_chunk_archive(spark, _tables(spark, tables_dir).landing, zones)
    return chunk_archive.archive_report(spark, zones)


def load_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch load: the fact rows appended from the staged container."""
    return load_job.run_load(spark, _tables(spark, tables_dir), _job_zones(spark, "load")).rows


def append_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after a load: existing rows plus the load's rows."""
    base = _tables(spark, tables_dir)
    zones = _job_zones(spark, "load")
    load_job.run_load(spark, base, zones)
    return zone_store.state(spark, base, zones).facts


def repair_partial_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the lines of partly loaded control numbers with their staged file's lines."""
    return load_job.run_repair(spark, _tables(spark, tables_dir), _job_zones(spark, "repair")).rows


def remove_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the lines of files loaded twice under different control numbers out of the fact table."""
    return load_job.run_double_load_removal(spark, _tables(spark, tables_dir), _job_zones(spark, "clean-up"))


def apply_corrected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace loaded lines, staged copy, archived bytes and ledger entry of re-uploaded files, under their numbers."""
    return corrections.run_corrections(spark, _tables(spark, tables_dir), _job_zones(spark, "corrections"))


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blobs judged, loaded, quarantined and skipped, and lines appended, by each daily load run."""
    return load_history.load_run_summary(_tables(spark, tables_dir))


def quarantine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file that a daily ingest or load run quarantines, with the reason, read back from the history it wrote."""
    zones, name = _job_zones(spark, "history"), "quarantine_history"
    found = quarantine.quarantine_history(_tables(spark, tables_dir))
    zones.append(found, name)
    return zones.read(spark, name, found.schema)


def recover_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows added for staged files whose registration was lost."""
    return recovery.run_ledger_recovery(spark, _tables(spark, tables_dir), _job_zones(spark, "recovery"))


def retire_loaded_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move staged files whose lines are all loaded out of the staged container."""
    return retirement.run_retirement(spark, _tables(spark, tables_dir), _job_zones(spark, "retirement"))


# ---------------------------------------------------------------- bills and feeds

def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments, lines and charges of each loaded carrier invoice, files loaded twice counted once."""
    t = _tables(spark, tables_dir)
    return billing.invoice_totals(t.ledger, t.facts)


def freight_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines whose freight is far above the usual price for the same service, zone and weight."""
    return billing.freight_outliers(_tables(spark, tables_dir).facts)


def silent_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each registered client last uploaded, and whether it was never silent for so long before."""
    t = _tables(spark, tables_dir)
    return billing.silent_clients(t.clients, t.landing)
