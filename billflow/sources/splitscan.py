r"""Scan CSV files line by line, so that many tasks share one large file.

Spark cuts a text file into blocks anywhere, and a line break may stand inside a quoted
field. Whether a line starts inside quotes depends on all lines before it. But a line has
only two possible effects, one for each state it may start in, and effects add up: first
within each block, then over the few blocks of a file. After that every line knows its
state and the number of its first record, and only fields that hold line breaks are put
together again, also across blocks.

The records are those of ``billflow.sources.csvscan``, with two differences: a file may be larger than
one value can be, and a quote that is never closed loses the line break at the end of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billflow.functions.text import RECORD_PATTERN, split_fields
from billflow.schemas import SOURCE_COLUMNS
from billflow.session import written_table
from billflow.sources.csvscan import STAGED_COLUMNS, column_index, header_names

# A quoted section, closed, at the start of a field; what is left of such quotes is open.
CLOSED_SECTION = r'(?<![^,\r\n])"(?:[^"]++|"")*+"'
OPEN_QUOTE = r'(?<![^,\r\n])"'


def read_lines(spark: SparkSession, files: str | list[str], key: str = "path") -> DataFrame:
    r"""Lines of text files in blocks: ``key``, ``block`` (its first byte), ``place`` (rising within a block), ``value``.

    ``key`` names a folder level written as ``<key>=<value>``; for ``path`` it is the file's own path.
    """
    schema = "value string" if key == "path" else f"value string, `{key}` string"
    name = F.col("_metadata.file_path") if key == "path" else F.col(key)
    lines = spark.read.schema(schema).text(files, lineSep="\n")
    return lines.select(
        name.alias("key"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value"
    )


def ends_inside(text: Column) -> Column:
    """1 if a text that starts outside quotes ends inside them, else 0."""
    left = F.regexp_replace(text, CLOSED_SECTION, "x")
    return F.when(text.contains('"'), left.rlike(OPEN_QUOTE).cast("int")).otherwise(0)


def running_effect(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``_fixed`` and ``_turns``: the joint effect of the rows before each one, for ``state_before``.

    ``after_0`` and ``after_1`` give the state after a row that starts outside or inside quotes.
    A row either fixes the state, turns it round or leaves it.
    """
    to_here = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.col("after_0") > F.col("after_1")).cast("int")
    turned = rows.withColumn("_turns", F.sum(turn).over(to_here))
    fixed = F.when(F.col("after_0") == F.col("after_1"), (F.col("after_0") + F.col("_turns")) % 2)
    return turned.withColumn("_fixes", fixed).select(
        *rows.columns, F.last("_fixes", ignorenulls=True).over(earlier).alias("_fixed"), (F.col("_turns") - turn).alias("_turns")
    )


def state_before(start: Column) -> Column:
    """1 if a row starts inside quotes, given the state before the first row of its group."""
    return ((F.coalesce(F.col("_fixed"), start) + F.col("_turns")) % 2).cast("int")


def chosen(state: Column, name: str) -> Column:
    return F.when(state == 0, F.col(f"{name}_0")).otherwise(F.col(f"{name}_1"))


def block_starts(effects: DataFrame) -> DataFrame:
    """One row per block: whether it starts inside quotes, the records before it, and where its first lines belong.

    ``units`` counts its lines that start outside quotes; lines before the first of these
    belong to the last one of the block ``home``.
    """
    within = running_effect(effects, ["key", "block"], "place")
    totals = []
    for start in (0, 1):
        state = state_before(F.lit(start))
        totals += [
            F.max_by(chosen(state, "after"), "place").alias(f"after_{start}"),
            F.sum(1 - state).alias(f"units_{start}"), F.sum(chosen(state, "begun")).alias(f"begun_{start}"),
        ]
    blocks = running_effect(within.groupBy("key", "block").agg(*totals), ["key"], "block")
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    state = state_before(F.lit(0))
    known = blocks.select("key", "block", state.alias("inside"), chosen(state, "units").alias("units"), chosen(state, "begun").alias("begun"))
    return known.select(
        "key", "block", "inside", "units", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before"),
        F.last(F.when(F.col("units") > 0, F.col("block")), ignorenulls=True).over(earlier).alias("home"),
    )


def joined(place: str, text: str) -> Column:
    """The texts of a group in order, with the line breaks between them."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, text))), lambda x: x[text]), "\n")


def parts_of_blocks(effects: DataFrame, blocks: DataFrame) -> DataFrame:
    """Lines of the given blocks, joined where a field goes on: key, block, unit, text, number, units, home.

    Unit 0 is text that belongs to a record of the block ``home``; ``number`` is that of a part's first record.
    """
    placed = running_effect(effects.join(blocks, ["key", "block"]), ["key", "block"], "place").withColumn("_state", state_before(F.col("inside")))
    to_here = Window.partitionBy("key", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    begun = chosen(F.col("_state"), "begun")
    return placed.withColumns({
        "unit": F.sum(1 - F.col("_state")).over(to_here), "number": F.col("before") + F.sum(begun).over(to_here) - begun,
    }).groupBy("key", "block", "unit").agg(
        joined("place", "line").alias("text"), F.min("number").alias("number"), F.first("units").alias("units"), F.first("home").alias("home")
    )


def split_lines(lines: DataFrame, encoding: str) -> DataFrame:
    """Records of the files that ``read_lines`` gives: key, block, number (0 for the header), fields."""
    value = F.col("value")
    text = F.decode(value.cast("binary"), "ISO-8859-1") if encoding == "latin1" else F.make_valid_utf8(value)
    inside = F.concat(F.lit('"'), F.col("line"))
    effects = lines.select("key", "block", "place", text.alias("line")).withColumns({
        "after_0": ends_inside(F.col("line")), "after_1": ends_inside(inside),
        "begun_0": F.regexp_count("line", F.lit(RECORD_PATTERN)), "begun_1": F.regexp_count(inside, F.lit(RECORD_PATTERN)) - 1,
    })
    blocks = written_table(block_starts(effects.drop("line")))
    parts = parts_of_blocks(effects, blocks)
    # few blocks start inside a field, so little is moved for these
    heads = parts_of_blocks(effects, blocks.where("inside = 1")).where("unit = 0")
    rest = heads.groupBy("key", F.col("home").alias("block")).agg(joined("block", "text").alias("rest"))
    whole = F.when(F.col("unit") == F.col("units"), F.concat_ws("\n", "text", "rest")).otherwise(F.col("text"))
    records = parts.where("unit > 0").join(rest, ["key", "block"], "left").select(
        "key", "block", "number", F.posexplode(F.regexp_extract_all(whole, F.lit(RECORD_PATTERN), F.lit(0))).alias("_pos", "_record")
    )
    return records.select("key", "block", (F.col("number") + F.col("_pos")).alias("number"), split_fields(F.col("_record")).alias("fields"))


def scan_files(spark: SparkSession, files: str | list[str], encoding: str, staged: bool, key: str = "path") -> DataFrame:
    """One row per record: ``key``, record_no (1-based) and the columns, resolved by header name.

    Absent columns and the missing fields of short records are NULL. A file with a record longer than its
    header (or, if staged, with two equal names) gives no rows. The split records are written once, as
    the whole file decides whether it is rejected.
    """
    columns = STAGED_COLUMNS if staged else SOURCE_COLUMNS
    records = written_table(split_lines(read_lines(spark, files, key), encoding).withColumn("width", F.size("fields")))
    header = records.where("number = 0").select("key", header_names(F.col("fields"), staged).alias("names"))
    blocks = records.groupBy("key", "block").agg(F.max("width").alias("width"))
    widest = blocks.groupBy("key").agg(F.max("width").alias("widest"))
    kept = header.join(widest, "key").where(F.col("widest") <= F.size("names"))
    if staged:
        kept = kept.where(F.size(F.array_distinct("names")) == F.size("names"))
    places = kept.select("key", *[column_index(F.col("names"), c).alias(f"_i_{c}") for c in columns])
    # joined by block, so that a large file's records stay spread out
    return records.where("number > 0").join(blocks.select("key", "block").join(places, "key"), ["key", "block"]).select(
        F.col("key").alias(key), F.col("number").cast("bigint").alias("record_no"),
        *[F.get("fields", F.col(f"_i_{c}") - 1).alias(c) for c in columns],
    )
