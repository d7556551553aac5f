"""Checks of carrier bills and of the feeds they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.operators.analytics import exact_total
from billflow.operators.audit import double_loads

# Lines with equal values here, and an equal started weight unit, should cost about the same.
PRICED_BY = ["servicetypecode", "zone", "weightunit", "currency"]


def invoice_totals(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per client, invoice number and currency: dates, control numbers, shipments, lines and charges.

    Lines of files loaded twice count once: those that the removal of double loads would take away are left out.
    """
    # a null control number never matches, so its lines stay
    single = facts.join(double_loads(ledger, facts).select("controlno"), "controlno", "left_anti")
    g = single.groupBy("childid", "invoicenumber", "currency").agg(
        F.max("invoicedate").alias("invoicedate"), F.min("shipdate").alias("first_shipdate"), F.max("shipdate").alias("last_shipdate"),
        F.array_sort(F.collect_set(F.col("controlno").cast("bigint"))).alias("controlnos"),
        F.count_distinct("trackingnumber").alias("shipments"), F.count(F.lit(1)).alias("lines"),
        exact_total("chargeamount").alias("charge_total"), exact_total("billednetfreightcharge").alias("net_freight_total"),
    )
    return g.withColumn("childid", F.col("childid").cast("int"))


def freight_outliers(facts: DataFrame, factor: float = 2.0) -> DataFrame:
    """Fact rows whose freight exceeds ``factor`` times the median of comparable rows, with that median.

    Rows are comparable if service, zone, weight unit, currency and the weight, rounded up, are equal; nulls
    equal nulls. Of two middle values the smaller counts. Rows without a finite freight above 0 take no part.
    Equal prices are counted before they are sorted, so a usual service doesn't gather all its lines.
    """
    weight = F.col("billedweight")
    # from 2^53 on every double is a whole number
    whole = F.when(F.abs(weight) < 2.0**53, F.ceil(weight).cast("double")).otherwise(weight)
    priced = facts.where((F.col("freightamt") > 0) & (F.col("freightamt") < float("inf"))).withColumn("_weight", whole)
    keys = [*PRICED_BY, "_weight"]
    prices = priced.groupBy(*keys, "freightamt").agg(F.count(F.lit(1)).alias("_n"))
    up_to = Window.partitionBy(*keys).orderBy("freightamt").rowsBetween(Window.unboundedPreceding, 0)
    down_to = Window.partitionBy(*keys).orderBy(F.col("freightamt").desc()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = prices.withColumns({"_below": F.sum("_n").over(up_to), "_above": F.sum("_n").over(down_to)})
    # at the lower middle value at least half of the rows are reached from below, for the first time
    total = F.col("_below") + F.col("_above") - F.col("_n")
    usual = ranked.groupBy(*[F.col(k).alias(f"_usual_{k}") for k in keys]).agg(
        F.min(F.when(2 * F.col("_below") >= total, F.col("freightamt"))).alias("usual_freight"), F.sum("_n").alias("comparable")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_usual_{k}")) for k in keys]
    return priced.join(usual, same).where(F.col("freightamt") > factor * F.col("usual_freight")).select(
        F.col("controlno").cast("bigint"), F.col("childid").cast("int"), "trackingnumber", "invoicenumber",
        "freightamt", "usual_freight", "comparable",
    )


def silent_clients(clients: DataFrame, landing: DataFrame) -> DataFrame:
    """Per registered client: days with uploads, days since the last one, and whether that is its longest silence.

    Days are UTC dates of the files' modification; today is the date of the latest listing.
    """
    day = lambda time: F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    today = landing.agg(day(F.max("listed_at"))).scalar()
    days = landing.select(F.col("client_folder").alias("client_name"), day(F.col("modified_at")).alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("client_name").orderBy("day"))
    uploads = days.where(F.col("day").isNotNull()).withColumn("gap", F.date_diff("day", before)).groupBy("client_name").agg(
        F.count(F.lit(1)).alias("upload_days"), F.max("day").alias("last_upload_day"), F.max("gap").alias("longest_gap_days")
    )
    silent = F.date_diff(today, F.col("last_upload_day"))
    return clients.join(uploads, "client_name", "left").select(
        "client_name", F.col("clientid").cast("int"), F.coalesce("upload_days", F.lit(0)).alias("upload_days"),
        "last_upload_day", silent.alias("silent_days"), "longest_gap_days", (silent > F.col("longest_gap_days")).alias("overdue"),
    )
