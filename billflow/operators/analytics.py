"""Reports over loaded invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(28,4)"


def exact_total(column: str) -> Column:
    """Aggregate: the sum of a column's values as decimals; null if there are none or one doesn't fit."""
    value = F.col(column).try_cast(MONEY)
    misfit = F.max(F.col(column).isNotNull() & value.isNull())
    return F.when(~misfit, F.sum(value)).cast("decimal(38,4)")


def monthly_charges_by_client(facts: DataFrame) -> DataFrame:
    """Lines, control numbers, shipments and charge totals per client and invoice month."""
    g = facts.groupBy("childid", F.trunc("invoicedate", "month").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("controlno").alias("control_numbers"),
        F.count_distinct("trackingnumber").alias("shipments"),
        exact_total("chargeamount").alias("charge_total"),
        exact_total("billednetfreightcharge").alias("net_freight_total"),
    )
    return g.select(
        F.col("childid").cast("int"), "invoice_month", F.col("lines").cast("bigint"),
        F.col("control_numbers").cast("bigint"), F.col("shipments").cast("bigint"),
        F.col("charge_total").try_cast(MONEY), F.col("net_freight_total").try_cast(MONEY),
    )


def top_accounts_by_charge(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the largest charge totals per client.

    The ranking filter lets Spark apply a partial top-k per task before the shuffle
    by client, so a client with most of the accounts does not send them all to one
    task.
    """
    per_account = facts.groupBy("childid", "accountnumber").agg(
        F.when(F.count("chargeamount") == 0, 0).otherwise(exact_total("chargeamount")).alias("total"),
        F.count(F.lit(1)).alias("lines"),
    )
    w = Window.partitionBy("childid").orderBy(F.col("total").desc(), F.col("accountnumber").asc_nulls_last())
    ranked = per_account.withColumn("account_rank", F.row_number().over(w)).where(F.col("account_rank") <= k)
    return ranked.select(
        F.col("childid").cast("int"), F.col("account_rank").cast("int"), "accountnumber",
        F.col("total").try_cast(MONEY), F.col("lines").cast("bigint"),
    )


def approx_distinct_tracking(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct tracking numbers per client."""
    g = facts.groupBy("childid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("trackingnumber", rsd).alias("shipments_estimate"),
    )
    return g.select(
        F.col("childid").cast("int"), F.col("lines").cast("bigint"),
        F.col("shipments_estimate").cast("double"),
    )


def approx_charge_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of charge amounts per service type."""
    g = facts.groupBy("servicetypecode").agg(
        F.count("chargeamount").alias("n_values"),
        F.percentile_approx("chargeamount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "servicetypecode", F.col("n_values").cast("bigint"),
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )
