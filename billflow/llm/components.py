"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.session import written_table


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it can reach, for every id in the links.

    links: columns ``a`` and ``b``. Each round ties the larger neighbours of every vertex
    to its smallest neighbour, then the smaller ones, until every component is a star around
    its smallest id. Rounds grow with the logarithm of the longest path. No vertex's
    neighbours are gathered in one row, and only whether a round was the last reaches the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = written_table(links)
    while not stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(least(both), "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = written_table(larger.where("a > b").distinct())
        smaller = larger.join(least(larger), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        links = written_table(smaller.unionByName(least(larger).select("a", F.col("least").alias("b"))).distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def least(links: DataFrame) -> DataFrame:
    """Each vertex's smallest neighbour on the ``b`` side."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def stars(links: DataFrame) -> bool:
    """Whether every vertex has one link to a smaller one, or only links to larger ones."""
    ends = links.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    sums = ends.groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return sums.where("down > 1 or down = 1 and up = 1").isEmpty()
