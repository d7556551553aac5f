"""Mark the rows whose key may be in a large set of keys, without moving any row.

A join with a set too large to broadcast moves every row, with its whole text. Marks are
made where the rows are read, so only marked rows need the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that keys are hashed to: 4 MB for any number of keys. More keys only mark more rows in vain.
BITS = 1 << 25


def mark_keys(df: DataFrame, key_col: str, keys: DataFrame, mark: str = "__marked") -> DataFrame:
    """``df`` with the boolean ``mark``: true for every key in the only column of ``keys``, and by chance for a few others.

    Null keys are not marked.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS))
    places = keys.where(F.col(keys.columns[0]).isNotNull()).select(place(keys.columns[0]).alias("place"))
    # dealt out by slot first, so that no task sends bits of all slots
    slots = places.select(F.bitmap_bucket_number("place").alias("__slot"), F.bitmap_bit_position("place").alias("bit")).repartition("__slot")
    maps = slots.groupBy("__slot").agg(F.bitmap_construct_agg("bit").alias("__bits"))
    bit = F.bitmap_bit_position(place(key_col))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    held = F.col(key_col).isNotNull() & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    found = df.withColumn("__slot", F.bitmap_bucket_number(place(key_col))).join(F.broadcast(maps), "__slot", "left")
    return found.select(*df.columns, F.coalesce(held, F.lit(False)).alias(mark))
