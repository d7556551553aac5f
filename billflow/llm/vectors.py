"""Near-duplicate embeddings by cosine similarity.

Vectors meet in the buckets of several hash tables, each made of random hyperplanes. In
a bucket, tiles of vectors rounded to 8-bit integers are multiplied. Each vector's
rounding error bounds how far a product can lie from the true cosine: pairs surely above
or below the threshold are decided at once, the others in full precision. Tiles return
link counts and one parent per vector, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.components import connected_components
from billflow.session import written_table

#: Vectors of a bucket that one tile takes from each side.
BLOCK = 1024
#: Vectors that a bucket holds on average, if they are spread evenly.
BUCKET = 256
#: Chance that no table brings a pair at the threshold together; closer pairs miss each other less.
MISS = 1e-4


def tables_for(count: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes of a table and number of tables for so many vectors."""
    planes = max(4, math.ceil(math.log2(max(count, 2) / BUCKET)))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(MISS) / math.log(1 - together))


def codes(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """Each vector's bucket in each table."""
    random = np.random.default_rng(vectors.shape[1])
    sides = vectors @ random.normal(size=(vectors.shape[1], planes * tables)) > 0
    return sides.reshape(len(vectors), tables, planes) @ (1 << np.arange(planes))


def unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = np.array(column.to_pylist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of x have a cosine of at least ``threshold`` with which rows of y."""

    def rounded(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scale = np.abs(v).max(axis=1, keepdims=True) / 127
        whole = np.rint(v / scale).astype(np.int8)
        return whole, scale, np.linalg.norm(v - whole * scale, axis=1)

    (a, sa, ea), (b, sb, eb) = rounded(x), rounded(y)
    # products of 8-bit integers are whole numbers below 2**24 up to 1,000 dimensions; float32 adds them exactly
    exact = np.float32 if x.shape[1] <= 1000 else np.float64
    product = (a.astype(exact) @ b.astype(exact).T) * sa * sb.T
    # |x.y - a.b| <= |x - a| |y| + |a| |y - b|, with |y| = 1 and |a| <= 1 + |x - a|
    error = ea[:, None] + (1 + ea[:, None]) * eb[None] + 1e-6
    linked = product - error >= threshold
    i, j = np.nonzero(~linked & (product + error >= threshold))
    for at in range(0, len(i), 1 << 15):
        p, q = i[at : at + (1 << 15)], j[at : at + (1 << 15)]
        linked[p, q] = np.einsum("ij,ij->i", x[p], y[q]) >= threshold
    return linked


def parents(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches by links; ``linked`` is symmetric and ids rise."""
    parent = np.full(len(ids), -1)
    for i in range(len(ids)):
        if parent[i] < 0:
            front = np.array([i])
            while len(front):
                parent[front] = i
                front = np.flatnonzero(linked[front].any(axis=0) & (parent < 0))
    return ids[parent]


def tile_links(threshold: float, planes: int, tables: int):
    """A function from a tile's rows to each linked vector's count of links and its parent in the tile."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        table, one, other = (k.as_py() for k in key[:3])
        rows = rows.sort_by("id")
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        x = unit(rows["vector"])
        linked = similar(x, x, threshold)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        if one != other:
            linked &= block[:, None] != block[None]
        use = np.flatnonzero(linked.any(axis=1))
        linked, ids, copies = linked[np.ix_(use, use)], ids[use], copies[use]
        parent = parents(linked, ids)
        seen = codes(x[use], planes, tables)
        for earlier in range(table):  # a pair counts in the first table that brings it together
            linked &= seen[:, None, earlier] != seen[None, :, earlier]
        return pa.table({"id": ids, "links": linked @ copies, "parent": parent})

    return run


def link_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Links and component of every vector.

    Columns ``id_col``, ``n_links`` (other vectors with a cosine of at least ``threshold``),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (whether
    the id is its component's). Equal vectors take part once, with their number. Rows that
    share an id are one vertex. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. One row per input row;
    a null id has itself as component and is kept.
    """
    fine = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector_col, lambda v: v != 0)
    rows = df.select(
        F.col(id_col).alias("__id"), F.col(vector_col).alias("vector"), (F.coalesce(fine, F.lit(False)) & F.col(id_col).isNotNull()).alias("fine")
    ).withColumn("key", F.when(F.col("fine"), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))
    distinct = written_table(
        rows.where("fine").groupBy("key").agg(F.min("__id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    planes, tables = tables_for(distinct.count(), threshold)

    def place(batches):
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            found = [None] * len(vectors)
            for size in {len(v) for v in vectors}:
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                for i, row in zip(at, codes(unit(pa.array([vectors[i] for i in at])), planes, tables).tolist()):
                    found[i] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=["id", "copies", "vector", "codes"])

    kind = distinct.schema["vector"].dataType.simpleString()
    id_kind = distinct.schema["id"].dataType.simpleString()
    placed = distinct.select("id", "copies", "vector").mapInArrow(place, f"id {id_kind}, copies bigint, vector {kind}, codes array<bigint>")
    placed = placed.select("id", "copies", "vector", F.size("vector").alias("length"), F.posexplode("codes").alias("table", "code"))
    place_of = ["table", "code", "length"]
    large = placed.groupBy(*place_of).count().where(F.col("count") > BLOCK)
    large = large.select(*place_of, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    blocked = placed.join(large, place_of, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tiles = blocked.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"one": F.least("block", "with"), "other": F.greatest("block", "with")}
    )
    found = tiles.groupBy("table", "one", "other", "code", "length").applyInArrow(
        tile_links(threshold, planes, tables), f"id {id_kind}, links bigint, parent {id_kind}"
    )
    found = written_table(found.groupBy("id", "parent").agg(F.sum("links").alias("links")))
    shared = rows.where("fine").select("key", F.col("__id").alias("a")).join(distinct.select("key", F.col("id").alias("b")), "key")
    components = connected_components(
        found.select(F.col("id").alias("a"), F.col("parent").alias("b")).unionByName(shared.select("a", "b"))
    )
    counts = distinct.select("key", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    counts = counts.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.coalesce("component", "__id")
    return (
        rows.select("__id", "key").join(counts, "key", "left").join(components, F.col("__id") == components["id"], "left")
        .select(
            F.col("__id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            own.alias("component_id"), F.coalesce(F.col("__id") == own, F.lit(True)).alias("kept"),
        )
    )
