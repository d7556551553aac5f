"""Find files whose amounts are written in a way that the load's cleaning misreads.

The load reads a comma as a thousands sign and passes over brackets. Some carriers write
decimal commas, or negative amounts in brackets. An invoice line tells which reading is right:
its freight less its discount is its net charge.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.functions.text import strip_ws
from billflow.functions.values import clean_measure

AMOUNTS = ["freightamt", "billeddiscountamt", "billednetfreightcharge"]
#: Readings (decimal comma, brackets negate), the preferred one first where equally many lines agree.
READINGS = list(product((False, True), (True, False)))
TOLERANCE = "0.01"


def misplaced(text: Column, sign: str) -> Column:
    """Whether a thousands sign stands before anything but exactly three digits."""
    return F.coalesce(text.rlike(rf"[{sign}](?![0-9]{{3}}(?![0-9]))"), F.lit(False))


def measure_format_conflicts(records: DataFrame) -> DataFrame:
    """Blobs in which lines agree under another reading of their amounts than the load's.

    records: ``blob_name`` and the three amounts as text. One row per such blob: the reading
    under which most lines agree, and how many agree under it and as loaded.
    """
    texts = {}
    for c in AMOUNTS:
        comma = F.replace(F.replace(F.col(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
        trimmed = strip_ws(F.col(c))
        texts |= {
            f"{c}_False": clean_measure(F.col(c)), f"{c}_True": clean_measure(comma),
            f"{c}_misplaced_False": misplaced(F.col(c), ","), f"{c}_misplaced_True": misplaced(F.col(c), "."),
            f"{c}_brackets": F.coalesce(trimmed.startswith("(") & trimmed.endswith(")") & (F.length(trimmed) > 1), F.lit(False)),
        }
    read = records.select("blob_name", *[v.alias(k) for k, v in texts.items()])

    judged = {}
    for i, (comma, negate) in enumerate(READINGS):
        value = lambda c: F.when(F.col(f"{c}_brackets"), -F.col(f"{c}_{comma}")).otherwise(F.col(f"{c}_{comma}")) if negate else F.col(f"{c}_{comma}")
        freight, discount, net = (value(c).try_cast("decimal(28,4)") for c in AMOUNTS)
        fits = F.abs(freight - discount - net) <= F.lit(TOLERANCE).cast("decimal(28,4)")
        agrees = F.coalesce(fits, F.lit(False)) & reduce(and_, [~F.col(f"{c}_misplaced_{comma}") for c in AMOUNTS])
        judged |= {
            f"agrees{i}": agrees,
            f"other{i}": agrees & reduce(or_, [~value(c).eqNullSafe(F.col(f"{c}_False")) for c in AMOUNTS]),
            f"negated{i}": agrees & reduce(or_, [F.col(f"{c}_brackets") & (F.col(f"{c}_{comma}") != 0) for c in AMOUNTS]) if negate else F.lit(False),
        }
    judged = read.select("blob_name", *[v.alias(k) for k, v in judged.items()])

    places = range(len(READINGS))
    counts = judged.groupBy("blob_name").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(f"agrees{i}").alias(f"agrees{i}") for i in places],
        *[F.max(f"{c}{i}").alias(f"{c}{i}") for i in places for c in ("other", "negated")],
    )
    best = F.greatest(*[
        F.struct(
            F.col(f"agrees{i}").alias("agreeing"), F.lit(-i).alias("preference"), F.lit(READINGS[i][0]).alias("decimal_comma"),
            F.col(f"negated{i}").alias("negated"), F.col(f"other{i}").alias("other"),
        )
        for i in places
    ])
    loaded = READINGS.index((False, False))
    found = counts.select("blob_name", "records", best.alias("best"), F.col(f"agrees{loaded}").alias("agreeing_as_loaded"))
    return found.where("best.other").select("blob_name", "best.decimal_comma", "best.negated", "records", "best.agreeing", "agreeing_as_loaded")
