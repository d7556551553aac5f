"""Mix sources to target weights.

A source's weight is its share of all tokens raised to an exponent between 1 (as the
corpus is) and 0 (all sources equal). Lowering the exponent evens the mixture out and
repeats small sources more. The exponent is bisected to the largest value that reaches
the wanted entropy and keeps to the repetition limit.

Every document is dealt into one of its source's blocks by hash. Each pass over a source
takes its blocks in a permutation of its own; the last pass stops when the source's token
budget is spent. All sources spread their passes evenly over the mixture.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.session import written_table

#: Blocks of a source; one block is the smallest part of a pass.
BLOCKS = 256
#: Exponents tried in one job; each job narrows the bracket by this factor.
LADDER = 16
JOBS = 5


@dataclass(frozen=True)
class Mixture:
    """The exponent, the sum of powered shares that turns them into weights, and the entropy as a part of the largest possible."""

    exponent: float
    total: float
    evenness: float


def entropies(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float, float]]:
    """For each exponent: sum of powered shares, entropy of the weights in nats, and passes over the smallest source."""
    shares = sources.where(F.col("tokens") > 0)
    powered = [F.pow(F.col("share"), F.lit(e)) for e in exponents]
    row = shares.agg(
        F.min("share").alias("least"), F.max("share").alias("most"),
        *[F.sum(p).alias(f"sum{i}") for i, p in enumerate(powered)],
        *[F.sum(p * F.log("share") * e).alias(f"log{i}") for i, (p, e) in enumerate(zip(powered, exponents))],
    ).first()
    if row["least"] is None:
        return [(1.0, 0.0, 1.0)] * len(exponents)
    found = []
    for i, e in enumerate(exponents):
        total = row[f"sum{i}"]
        found.append((total, math.log(total) - row[f"log{i}"] / total, (row["most"] / row["least"]) ** (1 - e)))
    return found


def fit_exponent(sources: DataFrame, evenness: float, max_passes: float) -> Mixture:
    """Bisect the exponent, several steps to a job.

    ``sources`` has ``tokens`` and ``share``. The entropy is to reach ``evenness`` times
    its value for equal weights, as far as no source is passed over more than ``max_passes``
    times while the largest is passed over once. Both fall as the exponent rises.
    """
    largest = entropies(sources, [0.0])[0][1]
    even = lambda fit: fit[1] >= evenness * largest - 1e-9
    repeats = lambda fit: fit[2] > max_passes
    # below the wanted exponent the mixture is even enough and, if the limit decides, repeats too much
    low, high = 0.0, 1.0
    for _ in range(JOBS):
        steps = [low + (high - low) * i / LADDER for i in range(LADDER + 1)]
        fits = entropies(sources, steps)
        below = [i for i, fit in enumerate(fits) if even(fit) or repeats(fit)]
        at = max(below, default=0)
        low, high = steps[at], steps[min(at + 1, LADDER)]
    exponent = high if repeats(entropies(sources, [low])[0]) else low
    total, entropy, _ = entropies(sources, [exponent])[0]
    return Mixture(exponent, total, entropy / largest if largest else 1.0)


def mix_sources(
    df: DataFrame, source_col: str = "source", text_col: str = "text", evenness: float = 0.9, max_passes: float = 4.0, key_col: str = "doc_id"
) -> DataFrame:
    """Each input row once for every pass that takes it.

    All input columns, then ``mix_pass`` (from 0), ``mix_block``, ``mix_order`` (from 0 to
    about 1: sorted by it, the sources keep their weights from beginning to end) and ``mix_weight`` (the source's part of all tokens after mixing).

    The largest source by weight per token is passed over once, and every other one at
    least once: no row is lost, and no source is repeated more than ``max_passes`` times.
    Tokens are words between white space. A null source is a source of its own; sources
    without any token are passed over once, with weight 0. Input columns must not have the
    names of the added ones.
    """
    # one letter for each word: counting matches would hold all words of a text at once
    letters = F.regexp_replace(F.regexp_replace(text_col, r"\S++", "x"), r"\s++", "")
    tokens = F.coalesce(F.length(letters), F.lit(0)).cast("long")
    name = F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit(""))
    block = F.pmod(F.xxhash64(F.col(key_col), F.lit(1)), F.lit(BLOCKS))
    dealt = df.withColumns({"__source": name, "mix_block": block})
    blocks = written_table(
        dealt.select("__source", "mix_block", tokens.alias("tokens")).groupBy("__source", "mix_block").agg(F.sum("tokens").alias("tokens"))
    )
    totals = blocks.groupBy("__source").agg(F.sum("tokens").alias("tokens"))
    everything = max(1, totals.agg(F.sum("tokens")).first()[0] or 0)
    sources = written_table(totals.withColumn("share", F.col("tokens") / everything))
    mixture = fit_exponent(sources, evenness, max_passes)
    most = sources.agg(F.max("share")).first()[0] or 1.0

    passes = F.when(F.col("tokens") > 0, F.pow(most / F.col("share"), F.lit(1 - mixture.exponent))).otherwise(1.0)
    weight = F.when(F.col("tokens") > 0, F.pow("share", F.lit(mixture.exponent)) / mixture.total).otherwise(0.0)
    plan = sources.select("__source", F.col("tokens").alias("all"), passes.alias("passes"), weight.alias("mix_weight"))
    whole = F.floor(F.col("passes") + 1e-9)
    rest = (F.col("passes") - whole) * F.col("all")
    turns = blocks.join(plan, "__source").withColumn("mix_pass", F.explode(F.sequence(F.lit(0), whole.cast("int"))))
    order = Window.partitionBy("__source", "mix_pass").orderBy(F.xxhash64("__source", "mix_pass", "mix_block"), "mix_block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turns = turns.withColumns({"__place": F.row_number().over(order) - 1, "__before": before})
    taken = (F.col("mix_pass") < whole) | ((rest > 0.5) & (F.col("__before") + F.col("tokens") / 2 <= rest))
    schedule = turns.where(taken).select("__source", "mix_block", "mix_weight", "mix_pass", "__place", F.greatest("passes", F.lit(1.0)).alias("__passes"))
    placed = dealt.join(schedule, ["__source", "mix_block"])
    within = F.pmod(F.xxhash64(F.col(key_col), F.col("mix_pass")), F.lit(1 << 20)) / (1 << 20)
    order = (F.col("mix_pass") + (F.col("__place") + within) / BLOCKS) / F.col("__passes")
    return placed.select(*[F.col(c) for c in df.columns], "mix_pass", "mix_block", order.alias("mix_order"), "mix_weight")
