"""The trie of conversations that begin alike, with what a cache of shared beginnings saves.

1. Each turn's hash covers its place, role and text; the hashes up to a turn combine into the
   key of that beginning. Equal keys are one node.
2. Every node gets an arc that enters and one that leaves it. Their successors form the Euler
   tour of the trie: one list, in which a subtree lies between its node's two arcs.
3. The list is ranked without walking it: in each round about a quarter of the arcs are
   spliced out, until few are left, and get their places back in reverse order.
4. Prefix sums at the two arcs give what lies in the subtree.

No step gathers a conversation, a node's children or its members in one row. Totals along an
order are taken by ranges of rows, and each range gets what the ones before it add up to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.session import written_table

#: Arcs that one task ranks by walking them.
WALKED = 100_000


def in_order(df: DataFrame, *keys: str) -> DataFrame:
    """The rows in ranges of ``keys``, written once; ``block`` numbers the ranges."""
    return written_table(df.repartitionByRange(*keys).withColumn("block", F.spark_partition_id()))


def running(
    df: DataFrame, group: list[str], order: list[str], columns: dict[str, Column], total: Callable, add: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add the total of each column over the group's rows up to this one, in ``order``.

    df comes from ``in_order`` on the group and then the order. A range begins inside one group
    at most, so the totals of earlier ranges have at most one row for each range.
    """
    inside = Window.partitionBy(*group, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy(*group, "block").agg(*[total(c).alias(f"_{name}") for name, c in columns.items()])
    before = blocks.withColumns({f"_{name}": total(f"_{name}").over(earlier) for name in columns})
    before = before.where(F.col(f"_{next(iter(columns))}").isNotNull())
    summed = df.withColumns({name: total(c).over(inside) for name, c in columns.items()})
    joined = summed.join(F.broadcast(before), [*group, "block"], "left")
    return joined.withColumns({name: add(F.col(name), F.coalesce(f"_{name}", F.lit(0))) for name in columns}).drop(*before.columns[-len(columns) :])


def placed_turns(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv``, ``place`` (from 1), ``role``, ``text`` and ``block`` of every turn.

    Turns are ordered by number, null first, then role and text; null roles and texts are
    empty. Rows without a conversation are left out.
    """
    turns = df.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )
    order = ["turn", "role", "text"]
    placed = running(in_order(turns, "conv", "turn"), ["conv"], order, {"place": F.lit(1)}, F.sum, lambda a, b: a + b)
    return placed.select("conv", "place", "role", "text", "block")


def splice(arcs: DataFrame, number: int) -> DataFrame:
    """One round: arcs whose coin shows 1 go if the arc before them shows 0, which then leads to their successor."""
    coin = F.pmod(F.xxhash64("at", F.lit(number)), F.lit(2))
    stay = arcs.where(coin == 0)
    may_go = arcs.where(coin == 1).select(*[F.col(c).alias(f"{c}2") for c in ("at", "next", "hops")])
    both = F.col("at").isNotNull() & F.col("at2").isNotNull()
    return stay.join(may_go, F.col("next") == F.col("at2"), "full").select(
        F.coalesce("at", "at2").alias("at"),
        F.when(F.col("at2").isNotNull(), F.col("next2")).otherwise(F.col("next")).alias("next"),
        (F.coalesce("hops", F.lit(0)) + F.coalesce("hops2", F.lit(0))).alias("hops"),
        F.when(both, F.col("at2")).alias("gone"), F.when(both, F.col("hops")).alias("gone_hops"),
    )


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the arcs of one list, by following it from its head."""
    rows = list(batches)
    at, after, hops = (np.concatenate([b.column(i).fill_null(-1).to_numpy(zero_copy_only=False) for b in rows] or [[]]).astype(np.int64) for i in range(3))
    if not len(at):
        return
    order = np.argsort(at)
    follower = np.where(after >= 0, order[np.minimum(np.searchsorted(at[order], after), len(at) - 1)], -1).tolist()
    here, place, places = int(np.flatnonzero(~np.isin(at, after))[0]), 0, np.zeros(len(at), np.int64)
    steps = hops.tolist()
    while here >= 0:
        places[here] = place
        place += steps[here]
        here = follower[here]
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(places)], names=["at", "position"])


def list_positions(arcs: DataFrame, walked: int = WALKED) -> DataFrame:
    """``at`` and ``position`` (from 0) of every element of one linked list.

    arcs: ``at``, unique numbers from 0 up, and ``next``, null for the last. All rounds together
    handle about four times as many rows as the list has.
    """
    arcs, rounds = written_table(arcs.select("at", "next", F.lit(1).cast("long").alias("hops"))), []
    while arcs.count() > walked:
        rounds.append(written_table(splice(arcs, len(rounds))))
        arcs = rounds[-1].select("at", "next", "hops")
    known = written_table(arcs.coalesce(1).mapInArrow(walk, "at long, position long"))
    for spliced in reversed(rounds):
        gone = spliced.where("gone is not null").join(known, "at")
        known = known.unionByName(written_table(gone.select(F.col("gone").alias("at"), (F.col("position") + F.col("gone_hops")).alias("position"))))
    return known


def trie_nodes(turns: DataFrame, convs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends (``node``, ``conv``)."""
    one = [F.xxhash64(F.lit(seed), "place", "role", "text") for seed in (1, 2)]  # 128 bits together
    hashed = turns.select("conv", "place", "block", one[0].alias("e1"), one[1].alias("e2"), F.octet_length("text").alias("size"))
    keyed = running(hashed, ["conv"], ["place"], {"k1": F.col("e1"), "k2": F.col("e2")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    keyed = written_table(keyed.select("conv", F.col("place").alias("depth"), "k1", "k2", F.col("k1").bitwiseXOR(F.col("e1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("e2")).alias("p2"), "size"))

    key = ["depth", "k1", "k2"]
    found = keyed.groupBy(*key).agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("p1", "p2", "size")])
    zero = F.lit(0).cast("long")
    root = convs.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*[zero.alias(c) for c in key], "conv", "n_convs", *[F.lit(None).cast("long").alias(c) for c in ("p1", "p2")], F.lit(0).alias("size"))
    nodes = written_table(found.unionByName(root).withColumn("node", F.monotonically_increasing_id()))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    linked = nodes.join(parents, ["depth", "p1", "p2"], "left")

    last = keyed.groupBy("conv").agg(F.max(F.struct(*key)).alias("last"))
    last = convs.join(last, "conv", "left").select("conv", *[F.coalesce(f"last.{c}", zero).alias(c) for c in key])
    return linked.select("node", "conv", "depth", "parent", "parent_conv", "n_convs", "size"), last.join(nodes.select("node", *key), key).select("node", "conv")


def euler_tour(nodes: DataFrame) -> DataFrame:
    """``at`` and ``next`` of both arcs of every node: 2 * node enters it, 2 * node + 1 leaves it.

    nodes: ``node``, ``parent``, and ``first_child``. A node's children follow each other by number.
    """
    ranged = in_order(nodes.select("node", "parent", "first_child"), "parent", "node")
    sibling = F.lead("node").over(Window.partitionBy("parent", "block").orderBy("node"))
    firsts = ranged.groupBy("parent", "block").agg(F.min("node").alias("first"))
    firsts = firsts.withColumn("following", F.lead("first").over(Window.partitionBy("parent").orderBy("block")))
    # at most one parent's children go on in the next range
    firsts = firsts.where("following is not null").drop("first")
    arcs = ranged.withColumn("sibling", sibling).join(F.broadcast(firsts), ["parent", "block"], "left")
    sibling = F.coalesce("sibling", "following")
    enter = F.struct((2 * F.col("node")).alias("at"), F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("next"))
    leave = F.struct((2 * F.col("node") + 1).alias("at"), F.coalesce(2 * sibling, 2 * F.col("parent") + 1).alias("next"))
    return arcs.select(F.inline(F.array(enter, leave)))


def member_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its conversations' numbers, ascending and joined by commas.

    A range's numbers become one text each; a digest reads these texts one after the other.
    """
    parts = in_order(ends, "node", "conv").groupBy("node", "block").agg(F.array_sort(F.collect_list("conv")).alias("convs"))
    parts = parts.select("node", "block", F.array_join(F.col("convs").cast("array<string>"), ",").alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        out = lambda pairs: pa.RecordBatch.from_arrays([pa.array([n for n, _ in pairs], pa.int64()), pa.array([d for _, d in pairs], pa.string())], names=["node", "ends_sha256"])
        for batch in batches:
            done = []
            for number, part in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if number == node:
                    digest.update(b"," + part.encode())
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = number, hashlib.sha256(part.encode())
            yield out(done)
        if digest:
            yield out([(node, digest.hexdigest())])

    return parts.repartition("node").sortWithinPartitions("node", "block").mapInArrow(run, "node long, ends_sha256 string")


def conversation_trie(
    df: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", walked: int = WALKED,
) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    conversations: optional table whose ``conv_col`` also names conversations without turns.
    Columns, all long but the last: ``conv_id`` (smallest conversation that begins so),
    ``depth`` (turns), ``parent_conv_id`` (of the beginning one turn shorter; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in the subtree that none continues),
    ``saved_tokens`` (bytes of text that need no second reading when all beginnings in the
    subtree are shared) and ``ends_sha256`` (of the conversations that end here). Turns are read
    as ``placed_turns`` says, so repeated rows are turns of their own. Without conversations
    there are no rows.
    """
    turns = placed_turns(df, conv_col, turn_col, role_col, text_col)
    convs = turns.select("conv")
    if conversations is not None:
        convs = convs.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv is not null"))
    nodes, ends = trie_nodes(turns, convs.distinct())
    nodes = written_table(nodes)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.min("node").alias("first_child"))
    nodes = written_table(nodes.join(children.where("node is not null"), "node", "left").fillna(0, ["n_children"]))

    tour = list_positions(euler_tour(nodes), walked)
    own = nodes.select((2 * F.col("node")).alias("at"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saving"))
    tour = in_order(tour.join(own, "at", "left").fillna(0, ["leaf", "saving"]), "position")
    tour = running(tour, [], ["position"], {"leaves": F.col("leaf"), "savings": F.col("saving")}, F.sum, lambda a, b: a + b)
    inside = lambda upto, here: F.sum(F.when(F.col("at") % 2 == 1, F.col(upto)).otherwise(F.col(here) - F.col(upto)))
    inside = tour.groupBy(F.shiftright("at", 1).alias("node")).agg(inside("leaves", "leaf").alias("n_leaves"), inside("savings", "saving").alias("saved_tokens"))
    return nodes.join(inside, "node").join(member_digests(ends), "node", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
