"""Load rules: which staged blobs load into the fact table, and why others do not.

Every decision is made per blob on a manifest of staged blobs; the first record of
a blob decides for the whole blob. Outcomes, first that applies: not_csv,
excluded_client, ledger_name, empty_file, missing_columns, not_carrier_client,
already_loaded, duplicate_controlno, quarantined, loaded.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions.values import cast_key, normalize_carrier
from billflow.operators.conform import field, invalid_flag, typed_columns
from billflow.schemas import (
    DEFAULT_CARRIER,
    DEFAULT_CLIENT_IDS,
    DEFAULT_EXCLUDED_TOKENS,
    FACT_COLUMNS,
    GATE_COLUMNS,
)
from billflow.session import written_table
from billflow.sources.csvscan import INDEXED_COLUMNS, is_csv_name, parse_files, spread_blobs

LOAD_OUTCOMES = [
    "not_csv", "excluded_client", "ledger_name", "empty_file", "missing_columns",
    "not_carrier_client", "already_loaded", "duplicate_controlno", "quarantined", "loaded",
]

def excluded_name(blob_name: Column, tokens: Iterable[str] = DEFAULT_EXCLUDED_TOKENS) -> Column:
    """The lower-cased name contains one of the tokens anywhere."""
    lowered = F.lower(blob_name)
    return reduce(or_, [lowered.contains(t) for t in tokens])


def parse_staged(staged: DataFrame, skip_tokens: Iterable[str] | None = None) -> DataFrame:
    """Parse staged blobs ('.csv' names only; others get no header) and index their columns.

    With ``skip_tokens``, blobs whose name the load excludes by those tokens are not
    parsed either (the load decides them by name alone).
    """
    wanted = is_csv_name(F.col("blob_name"))
    if skip_tokens is not None:
        wanted = wanted & ~excluded_name(F.col("blob_name"), skip_tokens)
    b = staged.withColumn("_parse_content", F.when(wanted, F.col("content")).otherwise(F.lit(b"")))
    return parse_files(spread_blobs(b), "utf8", staged=True, content="_parse_content").drop("_parse_content")


def index_columns() -> dict[str, Column]:
    return {c: F.col(f"_i_{c}") for c in INDEXED_COLUMNS}


def first_record_keys(parsed: DataFrame) -> DataFrame:
    """Add first_controlno_text, first_childid_text, first_carrier_text and their converted forms."""
    first = F.get(F.col("body"), 0)
    idx = index_columns()
    texts = parsed.withColumns({f"first_{c}_text": field(first, idx[c]) for c in GATE_COLUMNS})
    return texts.withColumns({
        "first_controlno": cast_key(F.col("first_controlno_text")),
        "first_childid": cast_key(F.col("first_childid_text")).try_cast("int"),
        "first_carrier": normalize_carrier(F.col("first_carrier_text")),
    })


def has_all(names: Column, columns: list[str]) -> Column:
    return F.coalesce(F.size(F.array_except(F.array(*[F.lit(c) for c in columns]), names)) == 0, F.lit(False))


SUMMARY_COLUMNS = [
    "blob_name", "last_modified", "names", "records", "rejected",
    "first_controlno_text", "first_childid_text", "first_carrier_text",
    "first_controlno", "first_childid", "first_carrier", "has_fact_columns",
]


def blob_summary(parsed: DataFrame) -> DataFrame:
    """One row per parsed staged blob without its records: header names, counts and first-record keys."""
    p = first_record_keys(parsed).withColumn("has_fact_columns", has_all(F.col("names"), FACT_COLUMNS))
    return p.select(*SUMMARY_COLUMNS).dropDuplicates()


def record_quality(parsed: DataFrame) -> DataFrame:
    """Per blob, over its records typed to the fact schema: any_invalid, and the smallest and largest control number.

    A blob's records sit in the task that parsed it, so the partial aggregate leaves one
    row per blob before the shuffle.
    """
    idx = index_columns()
    records = parsed.select("blob_name", *idx.values(), F.explode("body").alias("_rec"))
    typed = records.select("blob_name", *typed_columns(F.col("_rec"), idx))
    return typed.select("blob_name", "controlno", invalid_flag().alias("_invalid")).groupBy("blob_name").agg(
        F.max("_invalid").alias("any_invalid"), F.min("controlno").alias("_min_no"), F.max("controlno").alias("_max_no")
    )


def gate_blobs(
    staged: DataFrame, ledger: DataFrame, facts: DataFrame, carrier: str = DEFAULT_CARRIER,
    client_ids: Iterable[int] = DEFAULT_CLIENT_IDS, tokens: Iterable[str] = DEFAULT_EXCLUDED_TOKENS,
    claimed: DataFrame | None = None, parsed: DataFrame | None = None,
) -> DataFrame:
    """One row per staged blob with what its name, header and first record decide.

    No record is typed. Parameters as for ``load_manifest``.
    """
    client_ids, tokens = [int(i) for i in client_ids], tuple(tokens)
    p = blob_summary(parse_staged(staged, tokens) if parsed is None else parsed)
    ledger_names = ledger.select(F.col("filename").alias("_ledger_name")).distinct()
    p = p.join(ledger_names, p.blob_name == ledger_names._ledger_name, "left")
    gate = (F.col("first_carrier") == F.lit(carrier)) & F.col("first_childid").isin(*client_ids)
    p = p.withColumns({
        "csv": is_csv_name(F.col("blob_name")), "excluded": excluded_name(F.col("blob_name"), tokens),
        "in_ledger": F.col("_ledger_name").isNotNull(),
        "has_records": F.coalesce((F.col("records") > 0) & ~F.col("rejected"), F.lit(False)),
        "has_gate_columns": has_all(F.col("names"), GATE_COLUMNS), "gate_pass": F.coalesce(gate, F.lit(False)),
    }).drop("_ledger_name")
    p = p.withColumn(
        "passes_gate",
        F.col("csv") & ~F.col("excluded") & ~F.col("in_ledger") & F.col("has_records")
        & F.col("has_gate_columns") & F.col("gate_pass"),
    )
    loaded = facts.select(F.col("controlno").alias("_loaded_no"))
    if claimed is not None:
        loaded = loaded.unionByName(claimed.select(F.col("controlno").alias("_loaded_no")))
    loaded = loaded.where(F.col("_loaded_no").isNotNull()).distinct()
    p = p.join(loaded, p.first_controlno == loaded._loaded_no, "left")
    return p.withColumn("already_loaded", F.col("_loaded_no").isNotNull()).drop("_loaded_no")


def load_manifest(
    staged: DataFrame,
    ledger: DataFrame,
    facts: DataFrame,
    carrier: str = DEFAULT_CARRIER,
    client_ids: Iterable[int] = DEFAULT_CLIENT_IDS,
    tokens: Iterable[str] = DEFAULT_EXCLUDED_TOKENS,
    require_unloaded: bool = True,
    one_per_number: bool = True,
    arrival_order: bool = False,
    claimed: DataFrame | None = None,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """One row per staged blob with its checks, outcome, detail and quarantine reason.

    ``require_unloaded`` and ``one_per_number`` switch off the already-loaded test and
    the one-blob-per-control-number rule (a repair reloads numbers that have rows).
    ``arrival_order`` gives a number to its earliest blob by last_modified (then name)
    instead of the smallest name; ``claimed`` lists control numbers taken by blobs of
    earlier batches, which count as loaded. ``parsed`` is ``parse_staged(staged)`` when
    the caller already has it.

    Names, first records and loaded numbers come first. Only blobs that may still load have
    all their records typed.
    """
    tokens = tuple(tokens)
    p = written_table(gate_blobs(staged, ledger, facts, carrier, client_ids, tokens, claimed, parsed))
    open_blobs = p.where(F.col("passes_gate") & ~F.col("already_loaded")) if require_unloaded else p.where(F.col("passes_gate"))
    names = open_blobs.select("blob_name")
    if parsed is None:
        candidates = parse_staged(staged.join(names, "blob_name", "left_semi"))
    else:
        candidates = parsed.join(names, "blob_name", "left_semi")
    p = p.join(record_quality(candidates), "blob_name", "left")
    p = p.withColumn(
        "quarantine_reason",
        F.when(F.col("_min_no") != F.col("_max_no"), "several control numbers")
        .when(~F.col("has_fact_columns"), "missing fact columns")
        .when(F.col("any_invalid"), "invalid values"),
    ).drop("_min_no", "_max_no")
    return with_load_outcome(p, require_unloaded, one_per_number, arrival_order)


def with_load_outcome(
    p: DataFrame, require_unloaded: bool, one_per_number: bool, arrival_order: bool = False
) -> DataFrame:
    """Add ``is_first`` (the candidate of its number that may load), outcome, detail, controlno."""
    # a blob without a number competes for none
    candidate = F.col("passes_gate") & F.col("first_controlno").isNotNull()
    if require_unloaded:
        candidate = candidate & ~F.col("already_loaded")
    # Candidates compete per control number; every other blob is its own group, so
    # blobs without a number do not gather in one task. The rows are per blob.
    group = Window.partitionBy(
        F.when(candidate, F.lit(True)).otherwise(F.lit(False)),
        F.when(candidate, F.col("first_controlno")),
        F.when(~candidate, F.col("blob_name")),
    )
    order = F.struct("last_modified", "blob_name") if arrival_order else F.struct("blob_name")
    p = p.withColumn("_order", order)
    p = p.withColumn("_winner", F.min(F.when(candidate, F.col("_order"))).over(group))
    p = p.withColumn("candidates", F.count(F.when(candidate, F.lit(1))).over(group).cast("bigint"))
    p = p.withColumn("is_first", F.coalesce(candidate & (F.col("_winner") == F.col("_order")), F.lit(False)))
    p = p.drop("_winner", "_order")
    outcome = (
        F.when(~F.col("csv"), "not_csv")
        .when(F.col("excluded"), "excluded_client")
        .when(F.col("in_ledger"), "ledger_name")
        .when(~F.col("has_records"), "empty_file")
        .when(~F.col("has_gate_columns"), "missing_columns")
        .when(~F.col("gate_pass"), "not_carrier_client")
    )
    if require_unloaded:
        outcome = outcome.when(F.col("already_loaded"), "already_loaded")
    if one_per_number:
        outcome = outcome.when(F.col("first_controlno").isNotNull() & ~F.col("is_first"), "duplicate_controlno")
    outcome = outcome.when(F.col("quarantine_reason").isNotNull(), "quarantined").otherwise("loaded")
    p = p.withColumn("outcome", outcome)
    detail = (
        F.when(F.col("outcome") == "quarantined", F.col("quarantine_reason"))
        .when((F.col("outcome") == "empty_file") & F.col("rejected"), "unparseable: long record or repeated header name")
        .when(F.col("outcome") == "missing_columns", F.concat_ws(",", F.array_except(
            F.array(*[F.lit(c) for c in GATE_COLUMNS]), F.coalesce(F.col("names"), F.array().cast("array<string>")))))
        .when(F.col("outcome") == "not_carrier_client", F.concat_ws(
            " ", F.lit("carrier"), F.coalesce(F.col("first_carrier"), F.lit("NULL")),
            F.lit("childid"), F.coalesce(F.col("first_childid").cast("string"), F.lit("NULL"))))
    )
    late = ["already_loaded", "duplicate_controlno", "quarantined", "loaded"]
    return p.withColumn("detail", detail).withColumn(
        "controlno", F.when(F.col("outcome").isin(*late), F.col("first_controlno"))
    )


def conformed_records(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per record of parsed blobs: keys, record_no, the 34 typed fact columns, invalid.

    The records are exploded first, so the typing runs as generated code per row
    rather than inside an array lambda.
    """
    keys = keys or ["blob_name"]
    idx = index_columns()
    e = parsed.where(~F.col("rejected")).select(*keys, *idx.values(), F.posexplode("body").alias("_pos", "_rec"))
    typed = e.select(*keys, (F.col("_pos") + 1).cast("bigint").alias("record_no"),
                     *typed_columns(F.col("_rec"), idx))
    return typed.select(*keys, "record_no", *FACT_COLUMNS, invalid_flag().alias("invalid"))


def conform_blobs(staged: DataFrame) -> DataFrame:
    """The fact rows of the given staged blobs: every record typed to the fact schema."""
    return conformed_records(parse_staged(staged)).select(*FACT_COLUMNS)
