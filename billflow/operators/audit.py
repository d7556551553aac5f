"""Audit reports over the ledger, the archive, the fact table and the landing log.

These make visible what the pipeline's rules let through: double registrations,
renamed copies, corrected files ignored by name-based dedup, partial and double
loads, and numbering gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions.naming import file_sha256
from billflow.functions.text import RECORD_PATTERN, decode_latin1, normalize_name, split_fields
from billflow.operators.analytics import exact_total
from billflow.schemas import FACT_COLUMNS, SOURCE_COLUMNS
from billflow.session import written_table
from billflow.sources.landing import current_versions

MONEY = "decimal(28,4)"


def ledger_by_controlno(ledger: DataFrame) -> DataFrame:
    """One ledger row per non-null control number (the smallest row if a number repeats)."""
    return ledger.where(F.col("controlno").isNotNull()).groupBy("controlno").agg(
        F.min(F.struct("clientid", "filename", "recordcount")).alias("_l")
    ).select("controlno", "_l.clientid", "_l.filename", "_l.recordcount")


def reconcile_loads(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Per control number: ledger count, loaded lines, charge total and a status."""
    led = ledger_by_controlno(ledger)
    loaded = facts.where(F.col("controlno").isNotNull()).groupBy("controlno").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        exact_total("chargeamount").alias("charge_total"),
    )
    j = led.withColumn("_in_ledger", F.lit(True)).join(loaded, "controlno", "full")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_in_ledger").isNull(), "no_ledger")
        .when(loaded_rows == 0, "not_loaded")
        .when(loaded_rows == F.col("recordcount"), "match")
        .otherwise("mismatch")
    )
    return j.select(
        F.col("controlno").cast("bigint"), F.col("clientid").cast("int"), "filename",
        F.col("recordcount").cast("bigint"), loaded_rows.alias("loaded_rows"),
        F.col("charge_total").try_cast(MONEY), status.alias("status"),
    )


def scan_state_table(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Per control number in either table: where it occurs, its ledger row and fact rows."""
    led = ledger_by_controlno(ledger).withColumn("in_ledger", F.lit(True))
    loaded = facts.where(F.col("controlno").isNotNull()).groupBy("controlno").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    j = led.join(loaded, "controlno", "full")
    return j.select(
        F.col("controlno").cast("bigint"),
        F.coalesce(F.col("in_ledger"), F.lit(False)).alias("in_ledger"),
        F.col("fact_rows").isNotNull().alias("in_facts"),
        F.col("clientid").cast("int"), "filename",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """(clientid, filename) registered more than once, with all control numbers."""
    g = ledger.groupBy("clientid", "filename").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.sort_array(F.collect_list("controlno")).alias("controlnos"),
        F.count_distinct("filehash").alias("distinct_hashes"),
    )
    return g.where(F.col("registrations") >= 2).select(
        F.col("clientid").cast("int"), "filename", F.col("registrations").cast("bigint"),
        F.col("controlnos").cast("array<bigint>"), F.col("distinct_hashes").cast("bigint"),
    )


def same_content_registrations(ledger: DataFrame) -> DataFrame:
    """(clientid, filehash) registered under two or more distinct names."""
    g = ledger.where(F.col("filehash").isNotNull()).groupBy("clientid", "filehash").agg(
        F.sort_array(F.collect_set("filename")).alias("filenames"),
        F.sort_array(F.collect_list("controlno")).alias("controlnos"),
    )
    return g.where(F.size("filenames") >= 2).select(
        F.col("clientid").cast("int"), "filehash", "filenames", F.col("controlnos").cast("array<bigint>")
    )


# Width of the value ranges in which controlno_gaps orders numbers; bounds the rows
# one window task sorts, however many numbers the ledger holds.
GAP_BUCKET = 1 << 20


def controlno_gaps(ledger: DataFrame) -> DataFrame:
    """Runs of unused numbers strictly between consecutive used ledger numbers.

    Numbers are ordered within fixed-width value buckets (a window per bucket); the
    successor of a bucket's largest number is the smallest number of the next
    non-empty bucket, found on a table with one row per bucket.
    """
    used = ledger.select(F.col("controlno").cast("bigint").alias("v")).where(F.col("v").isNotNull()).distinct()
    used = used.withColumn("bucket", F.floor(F.col("v") / GAP_BUCKET))
    within = used.withColumn("next_v", F.lead("v").over(Window.partitionBy("bucket").orderBy("v")))
    mins = used.groupBy("bucket").agg(F.min("v").alias("bucket_min"))
    following = mins.select(
        "bucket", F.lead("bucket_min").over(Window.orderBy("bucket")).alias("next_bucket_min")
    )
    j = within.join(following, "bucket", "left")
    nxt = F.coalesce(F.col("next_v"), F.col("next_bucket_min"))
    gaps = j.where(nxt - F.col("v") > 1).select(
        (F.col("v") + 1).alias("gap_start"), (nxt - 1).alias("gap_end")
    )
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def expected_raw_names(ledger: DataFrame, clients: DataFrame) -> DataFrame:
    """Ledger rows with the archive name their file should have (NULL for unknown clients)."""
    reg = clients.select("clientid", F.lower("client_name").alias("_lower_client"))
    j = ledger.join(reg, "clientid", "left")
    return j.withColumn("raw_name", F.concat(F.col("_lower_client"), F.lit("_"), F.col("filename"))).drop("_lower_client")


def missing_archives(ledger: DataFrame, clients: DataFrame, raw: DataFrame) -> DataFrame:
    """Ledger rows whose expected archive name is not in the raw archive."""
    exp = expected_raw_names(ledger, clients)
    names = raw.select(F.col("blob_name").alias("raw_name")).distinct()
    miss = exp.join(names, "raw_name", "left_anti")
    return miss.select(F.col("controlno").cast("bigint"), F.col("clientid").cast("int"), "filename", "raw_name")


def archived_unregistered(raw: DataFrame, ledger: DataFrame, clients: DataFrame) -> DataFrame:
    """Raw archive entries matching no ledger registration."""
    exp = expected_raw_names(ledger, clients).select(F.col("raw_name").alias("blob_name")).where(
        F.col("blob_name").isNotNull()
    ).distinct()
    return raw.join(exp, "blob_name", "left_anti").select("blob_name", "length", "last_modified")


def hash_mismatches(registered_current: DataFrame, ledger: DataFrame) -> DataFrame:
    """Registered current files whose bytes differ from a ledger row of the same name and client."""
    cur = registered_current.select(
        "path", "clientid", "file_name", file_sha256(F.col("content")).alias("current_hash")
    )
    led = ledger.where(F.col("filehash").isNotNull()).select(
        "controlno", "clientid", F.col("filename").alias("file_name"), F.col("filehash").alias("ledger_hash")
    )
    j = cur.join(led, ["clientid", "file_name"]).where(F.col("ledger_hash") != F.col("current_hash"))
    return j.select(
        "path", F.col("clientid").cast("int"), "file_name", F.col("controlno").cast("bigint"),
        "ledger_hash", "current_hash",
    )


def file_versions(landing: DataFrame) -> DataFrame:
    """Version history of each landing path from the listing log."""
    version = ["path", "filehash", "length"]
    length = F.length(F.coalesce(F.col("content"), F.lit(b""))).cast("bigint")
    hashed = landing.withColumns({"filehash": file_sha256(F.col("content")), "length": length})
    v = written_table(hashed.groupBy(*version).agg(
        F.min("modified_at").alias("first_modified_at"),
        F.min("listed_at").alias("first_listed_at"),
        F.count(F.lit(1)).alias("listings"),
        F.max(F.struct("modified_at", "listed_at")).alias("_last"),
    ))
    # the bytes order versions only where their times tie
    tied = written_table(v.groupBy("path").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("first_modified_at").alias("_a"), F.count_distinct("_last").alias("_b")
    ).where((F.col("_a") < F.col("_n")) | (F.col("_b") < F.col("_n"))).select("path"))
    if tied.isEmpty():
        v = v.withColumn("content", F.lit(None).cast("binary"))
    else:
        contents = hashed.join(tied, "path", "left_semi").groupBy(*version).agg(F.first("content").alias("content"))
        v = v.join(contents, version, "left")
    by_age = Window.partitionBy("path").orderBy("first_modified_at", "content")
    by_recency = Window.partitionBy("path").orderBy(F.col("_last").desc(), F.col("content").desc())
    v = v.withColumn("version", F.row_number().over(by_age)).withColumn(
        "is_current", F.row_number().over(by_recency) == 1
    )
    return v.select(
        "path", F.col("version").cast("int"), "first_modified_at", "first_listed_at",
        F.col("listings").cast("bigint"), "length", "filehash", "is_current",
    )


def name_collisions(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs of a client's file names that a case-insensitive database takes for one.

    files: ``clientid`` and ``file_name`` of current landing files. Names are compared
    letter by letter in lower case, without trailing spaces.
    """
    known = ledger.select("clientid", F.col("filename").alias("name"), F.lit(True).alias("in_ledger"))
    names = known.unionByName(files.select("clientid", F.col("file_name").alias("name"), F.lit(False).alias("in_ledger")))
    names = names.where(F.col("name").isNotNull()).groupBy("clientid", "name").agg(F.max("in_ledger").alias("in_ledger"))
    names = names.withColumn("key", F.collate(F.col("name"), "UTF8_LCASE_RTRIM"))
    side = lambda s: names.select("clientid", "key", F.col("name").alias(f"name_{s}"), F.col("in_ledger").alias(f"in_ledger_{s}"))
    pairs = side("a").join(side("b"), ["clientid", "key"]).where(F.col("name_a") < F.col("name_b"))
    return pairs.select(F.col("clientid").cast("int"), "name_a", "name_b", "in_ledger_a", "in_ledger_b")


def late_arrivals(landing: DataFrame, max_lag_seconds: int = 24 * 3600) -> DataFrame:
    """Distinct listings whose listing time exceeds the modification time by more than max_lag."""
    d = landing.select("path", "modified_at", "listed_at").distinct()
    lag_us = F.unix_micros("listed_at") - F.unix_micros("modified_at")
    return d.where(lag_us > F.lit(max_lag_seconds * 1_000_000)).select(
        "path", "modified_at", "listed_at", F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds")
    )


def encoding_suspects(landing: DataFrame) -> DataFrame:
    """Current files with a UTF-8 byte-order mark or valid multi-byte UTF-8 content."""
    cur = current_versions(landing)
    content = F.coalesce(F.col("content"), F.lit(b""))
    has_bom = F.substring(content, 1, 3) == F.unhex(F.lit("EFBBBF"))
    high_byte = F.decode(content, "ISO-8859-1").rlike("[\u0080-ÿ]")
    valid = F.is_valid_utf8(content.cast("string"))
    out = cur.select(
        "path", has_bom.alias("has_bom"), (valid & high_byte).alias("utf8_multibyte"),
        F.length(content).cast("bigint").alias("length"),
    )
    return out.where(F.col("has_bom") | F.col("utf8_multibyte"))


def header_variants(landing: DataFrame) -> DataFrame:
    """Distinct header layouts of current files and how each departs from the source columns."""
    cur = current_versions(landing).where(F.length(F.coalesce("content", F.lit(b""))) > 0)
    first = F.regexp_extract(decode_latin1(F.col("content")), RECORD_PATTERN, 0)
    headers = cur.select(split_fields(first).alias("header")).groupBy("header").agg(
        F.count(F.lit(1)).alias("files")
    )
    source = F.array(*[F.lit(c) for c in SOURCE_COLUMNS])
    norm = F.transform("header", normalize_name)
    h = headers.withColumn("normalized", norm)
    present_in_header_order = F.array_distinct(F.filter("normalized", lambda n: F.array_contains(source, n)))
    present_in_fact_order = F.filter(source, lambda c: F.array_contains(F.col("normalized"), c))
    return h.select(
        "header", F.col("files").cast("bigint"), "normalized",
        F.filter(source, lambda c: ~F.array_contains(F.col("normalized"), c)).alias("missing"),
        F.filter("normalized", lambda n: ~F.array_contains(source, n)).alias("extra"),
        (present_in_header_order != present_in_fact_order).alias("reordered"),
    )


def repeated_fact_lines(facts: DataFrame) -> DataFrame:
    """Per control number with repeats: rows, distinct rows and repeated rows."""
    per_line = facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_no = per_line.groupBy("controlno").agg(
        F.sum("_n").alias("fact_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_no.where(F.col("fact_rows") > F.col("distinct_rows")).select(
        F.col("controlno").cast("bigint"), F.col("fact_rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("fact_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def double_loaded_lines(facts: DataFrame) -> DataFrame:
    """Pairs of control numbers whose loaded lines repeat each other.

    Lines are first reduced to their set of control numbers; lines with the same set
    are counted together, so a file loaded twice contributes one set {a, b} however
    many lines it has. Pairs are then formed once per distinct set.
    """
    line_cols = [c for c in FACT_COLUMNS if c != "controlno"]
    sets = facts.where(F.col("controlno").isNotNull()).groupBy(*line_cols).agg(
        F.array_sort(F.collect_set("controlno")).alias("nos")
    ).where(F.size("nos") >= 2)
    by_set = sets.groupBy("nos").agg(F.count(F.lit(1)).alias("_lines"))
    # one row per first member, then one per pair: no row ever holds all pairs of a set
    firsts = by_set.select("nos", "_lines", F.posexplode("nos").alias("_i", "a"))
    pairs = firsts.select("a", "_lines", F.explode(F.slice("nos", F.col("_i") + 2, F.size("nos"))).alias("b"))
    shared = pairs.groupBy(F.col("a").alias("controlno_a"), F.col("b").alias("controlno_b")).agg(
        F.sum("_lines").alias("shared_lines")
    )
    counts = facts.where(F.col("controlno").isNotNull()).groupBy("controlno").agg(F.count(F.lit(1)).alias("n"))
    ca = counts.select(F.col("controlno").alias("controlno_a"), F.col("n").alias("lines_a"))
    cb = counts.select(F.col("controlno").alias("controlno_b"), F.col("n").alias("lines_b"))
    return shared.join(ca, "controlno_a").join(cb, "controlno_b").select(
        F.col("controlno_a").cast("bigint"), F.col("controlno_b").cast("bigint"),
        F.col("shared_lines").cast("bigint"), F.col("lines_a").cast("bigint"), F.col("lines_b").cast("bigint"),
    )


def staged_count_mismatches(staged_summary: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staged '.csv' blobs whose record count differs from the ledger's record count for the
    control number of their first record, found before the load appends a short or long file.

    blob_name, controlno, staged_records, ledger_recordcount. Blobs whose number has no
    ledger row, or a null record count, are not compared.
    """
    led = ledger_by_controlno(ledger).where(F.col("recordcount").isNotNull())
    s = staged_summary.where(F.col("first_controlno").isNotNull() & ~F.col("rejected")).select(
        "blob_name", F.col("first_controlno").alias("controlno"), F.col("records").alias("staged_records")
    )
    j = s.join(led.select("controlno", F.col("recordcount").alias("ledger_recordcount")), "controlno")
    return j.where(F.col("staged_records") != F.col("ledger_recordcount")).select(
        "blob_name", "controlno", "staged_records", "ledger_recordcount"
    )


def double_loads(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Control numbers whose lines repeat a file that another number holds, with the number to keep.

    Numbers hold one file if their ledger rows agree in client and hash. The number with the
    most fact rows is kept, then the smallest.
    """
    loaded = facts.where(F.col("controlno").isNotNull()).groupBy("controlno").agg(
        F.count(F.lit(1)).alias("removed_lines"), exact_total("chargeamount").alias("removed_charge_total")
    )
    known = ledger.where(F.col("filehash").isNotNull() & F.col("clientid").isNotNull())
    held = known.select("controlno", "clientid", "filehash").distinct().join(loaded, "controlno")
    kept = held.groupBy("clientid", "filehash").agg(
        F.max_by("controlno", F.struct("removed_lines", -F.col("controlno"))).alias("kept_controlno")
    )
    others = held.join(kept, ["clientid", "filehash"]).where(F.col("controlno") != F.col("kept_controlno"))
    return others.select(
        F.col("controlno").cast("bigint"), F.col("kept_controlno").cast("bigint"), F.col("clientid").cast("int"),
        "removed_lines", "removed_charge_total",
    ).dropDuplicates(["controlno"])
