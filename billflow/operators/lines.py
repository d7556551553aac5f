"""Compare files by the invoice lines they hold, whatever the order of lines and columns.

A line is its 32 source columns as exact text, with a missing value as the empty text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions.naming import file_sha256
from billflow.operators.audit import file_versions
from billflow.schemas import SOURCE_COLUMNS
from billflow.session import written_table
from billflow.sources.csvscan import is_transformed_name, parse_source_files, source_records
from billflow.sources.landing import list_landing_files, registered_files

#: What identifies a charge within a file.
CHARGE = ["trackingnumber", "chargecategory", "chargedescription"]


def line_texts() -> list[Column]:
    return [F.coalesce(c, F.lit("")).alias(c) for c in SOURCE_COLUMNS]


def lines_digest() -> list[Column]:
    """Aggregates that are equal for two files if every line occurs equally often in both.

    Sums of two hashes a line, each in halves so that no sum overflows. They add up in any
    order and from any task.
    """
    low, half = F.lit(0xFFFFFFFF), []
    for seed in (1, 2):
        code = F.xxhash64(F.lit(seed), *line_texts())
        half += [code.bitwiseAND(low), F.shiftrightunsigned(code, 32)]
    return [F.sum(h).alias(f"_sum{i}") for i, h in enumerate(half)]


def same_lines_registrations(landing: DataFrame, clients: DataFrame) -> DataFrame:
    """Files of one client that repeat the lines of another of its files, the first by path."""
    files = registered_files(landing, clients).where(~is_transformed_name(F.col("file_name")))
    files = files.select("path", "clientid", "content", file_sha256(F.col("content")).alias("filehash"))
    key = ["path", "clientid", "filehash"]
    digests = source_records(parse_source_files(files), key).groupBy(*key).agg(F.count(F.lit(1)).alias("records"), *lines_digest())
    digests = written_table(digests)
    same = ["clientid", "records", "_sum0", "_sum1", "_sum2", "_sum3"]
    first = digests.groupBy(*same).agg(F.min(F.struct("path", "filehash")).alias("first"))
    repeated = digests.join(first, same).where(F.col("path") != F.col("first.path"))
    return repeated.select(
        "path", F.col("clientid").cast("int"), F.col("first.path").alias("same_lines_as"), "records",
        (F.col("filehash") == F.col("first.filehash")).alias("same_bytes"),
    )


def cheapest_pairs(cost: np.ndarray) -> int:
    """The least total cost of pairing every row with a column of its own; there are at least as many columns.

    Rows join one by one along a cheapest augmenting path, with potentials that keep all
    reduced costs at zero or more.
    """
    rows, columns = cost.shape
    row_price, column_price = np.zeros(rows + 1), np.zeros(columns + 1)
    partner = np.full(columns + 1, rows)  # of each column; the last column is where a path starts
    for row in range(rows):
        partner[columns], here = row, columns
        nearest, before, done = np.full(columns, np.inf), np.full(columns, columns), np.zeros(columns + 1, bool)
        while partner[here] < rows:
            done[here] = True
            reduced = cost[partner[here]] - row_price[partner[here]] - column_price[:columns]
            closer = (reduced < nearest) & ~done[:columns]
            nearest[closer], before[closer] = reduced[closer], here
            following = int(np.argmin(np.where(done[:columns], np.inf, nearest)))
            step = nearest[following]
            row_price[partner[done]] += step
            column_price[done] -= step
            nearest[~done[:columns]] -= step
            here = following
        while here != columns:
            partner[here], here = partner[before[here]], before[here]
    taken = np.flatnonzero(partner[:columns] < rows)
    return int(cost[partner[taken], taken].sum())


def changed_values(old: list, new: list) -> int:
    """Fewest values that differ when as many old lines as possible are paired with new ones."""
    old, new = sorted((old, new), key=len)
    if not len(old):
        return 0
    codes: dict[str, int] = {}
    left, right = (np.array([[codes.setdefault(v, len(codes)) for v in line] for line in lines]) for lines in (old, new))
    return cheapest_pairs(np.stack([(right != line).sum(axis=1) for line in left]).astype(float))


def corrected_file_changes(landing: DataFrame, clients: DataFrame) -> DataFrame:
    """Per re-uploaded version and charge: lines added, removed and changed since the version before.

    Lines that both versions hold cancel out one for one, and only what is left of a charge
    is compared line by line, in one row a charge.
    """
    current = list_landing_files(landing).join(clients.select(F.col("client_name").alias("client_folder")), "client_folder", "left_semi")
    current = current.where(~is_transformed_name(F.col("file_name"))).select("path")
    versions = file_versions(landing.join(current, "path", "left_semi")).select("path", "version", "filehash")
    again = versions.where("version > 1").select("path").distinct()
    versions = written_table(versions.join(again, "path", "left_semi"))
    contents = landing.withColumn("filehash", file_sha256(F.col("content"))).join(versions, ["path", "filehash"])
    contents = contents.groupBy("path", "version").agg(F.first("content").alias("content"))
    parsed = parse_source_files(contents).persist()

    by_version = Window.partitionBy("path").orderBy("version")
    judged = written_table(parsed.select("path", "version", "rejected"))
    pairs = judged.withColumn("_before", F.lag("rejected").over(by_version)).where(~F.col("rejected") & ~F.col("_before"))
    pairs = pairs.select("path", "version")
    lines = source_records(parsed, ["path", "version"]).select("path", "version", *line_texts())
    both = lines.withColumn("_n", F.lit(1)).unionByName(lines.withColumns({"version": F.col("version") + 1, "_n": F.lit(-1)}))
    left = both.join(pairs, ["path", "version"], "left_semi").groupBy("path", "version", *SOURCE_COLUMNS).agg(F.sum("_n").alias("_n"))
    left = left.where("_n != 0").withColumn("_line", F.array_repeat(F.array(*SOURCE_COLUMNS), F.abs("_n").cast("int")))

    side = lambda sign: F.flatten(F.collect_list(F.when(F.signum("_n") == sign, F.col("_line"))))
    charges = left.groupBy("path", "version", *CHARGE).agg(side(-1).alias("_old"), side(1).alias("_new"))

    @F.pandas_udf("long")
    def least(old: pd.Series, new: pd.Series) -> pd.Series:
        return pd.Series([changed_values(list(a), list(b)) for a, b in zip(old, new)], dtype="int64")

    removed, added = F.size("_old").cast("bigint"), F.size("_new").cast("bigint")
    changed = F.least(removed, added)
    charges = written_table(charges.select(
        "path", "version", *CHARGE, (added - changed).alias("added"), (removed - changed).alias("removed"), changed.alias("changed"),
        least("_old", "_new").alias("changed_values"),
    ))
    parsed.unpersist()
    return charges
