"""Near-duplicate texts by the Jaccard similarity of their word shingles.

1. MinHash samples of every text's shingle set are folded into an odd sketch: each
   sample flips one bit. The bits in which two sketches differ tell how many samples do,
   most precisely where the texts are most alike. Equal sets are one text from here on.
2. Bands of samples form buckets. A bucket's texts are compared with its smallest id by
   sketch and grouped with it; those far from it are grouped among themselves. So groups
   hold whatever may be linked, and no pairs are formed.
3. Within a group, links are confirmed on full shingle sets: first with the group's
   smallest id, then the texts without such a link with all the others, tile by tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from billflow.llm.components import connected_components
from billflow.llm.keymarks import mark_keys
from billflow.llm.textbatch import map_texts, text_key
from billflow.session import written_table

#: Samples of a band, and the chance that two texts just alike enough share no band.
ROWS = 6
MISSED = 5e-5
#: Samples in the sketch.
SAMPLES = 126
SKETCH_BITS = 1024
#: Texts less similar than this to their bucket's smallest id are also grouped among themselves.
FAR = 0.5
#: What a sketch's estimate may be off by, in similarity.
MARGIN = 0.15
#: Texts that a tile takes from each side.
BLOCK = 256

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def bands_for(percent: int) -> int:
    """Number of bands, so that texts with this similarity are missed with a chance of at most ``MISSED``."""
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-min((max(percent, 1) / 100) ** ROWS, 1 - MISSED))))


@lru_cache
def factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    """An odd factor for each hash function, and a number that tells its samples from the others'."""
    odd = np.random.default_rng(11).integers(0, 1 << 63, (count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return odd, np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit codes of the text's shingles; with fewer words, of the whole sequence."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(runs)]
    return np.unique(mixed(runs))


def samples(codes: np.ndarray, odd: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    least = np.full(len(odd), ~np.uint64(0))
    for i in range(0, len(codes), 512):
        np.minimum(least, (codes[None, i : i + 512] * odd).min(axis=1), out=least)
    return least


def signature(text: str | None, size: int, n_bands: int) -> tuple[int, bytes | None, list[int] | None, bytes | None]:
    """Set size, digest of the set, bucket of each band, and odd sketch; empty sets have only a size."""
    codes = shingles(text, size)
    if not len(codes):
        return 0, None, None, None
    odd, places = factors(max(SAMPLES, n_bands * ROWS))
    least = mixed(samples(codes, odd) + places)
    bands = mixed((least[: n_bands * ROWS].reshape(n_bands, ROWS) * odd[:ROWS, 0]).sum(axis=1, dtype=np.uint64))
    sketch = np.packbits(np.bincount((least[:SAMPLES] % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2 == 1)
    return len(codes), xxhash.xxh3_128_digest(codes.tobytes()), bands.view(np.int64).tolist(), sketch.tobytes()


def estimate(differing: np.ndarray) -> np.ndarray:
    """Similarity of two sets whose sketches differ in so many bits."""
    part = np.minimum(2 * np.asarray(differing) / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log1p(-part)


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, on sorted distinct codes."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def with_first(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """For each text and its group's first text: are they linked?"""
    for batch in batches:
        first, codes, linked = None, None, []
        for text, other, other_text in zip(*(batch.column(c).to_pylist() for c in ("text", "first", "first_text"))):
            if other != first:
                first, codes = other, shingles(other_text, size)
            linked.append(alike(shingles(text, size), codes, percent))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("first"), pa.array(linked)], names=["id", "first", "linked"])


def tile_links(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """A function from a tile's texts to links that join all that is linked in it.

    Pairs are tried by rising sketch distance; those already joined are skipped, so about
    as many sets are compared as there are texts.
    """

    def run(rows: pa.Table) -> pa.Table:
        ids, loose = rows["id"].to_pylist(), rows["loose"].to_numpy()
        texts = rows["text"]
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        left, right = np.flatnonzero(loose), np.flatnonzero(~rows["extra"].to_numpy())
        differing = np.stack([np.bitwise_count(sketches[i] ^ sketches[right]).sum(axis=1) for i in left])
        close = np.argwhere(estimate(differing) >= percent / 100 - MARGIN)
        close = close[np.argsort(differing[close[:, 0], close[:, 1]], kind="stable")]
        settled = [i for i in range(len(ids)) if not loose[i]]
        parent = list(range(len(ids)))
        for i in settled:
            parent[i] = settled[0]

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        sets: dict[int, np.ndarray] = {}
        links = []
        for i, j in zip(left[close[:, 0]].tolist(), right[close[:, 1]].tolist()):
            a, b = root(i), root(j)
            if a == b:
                continue
            for k in (i, j):
                if k not in sets:
                    sets[k] = shingles(texts[k].as_py(), size)
            if alike(sets[i], sets[j], percent):
                parent[a] = b
                links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([x for x, _ in links], rows["id"].type), "b": pa.array([y for _, y in links], rows["id"].type)})

    return run


def similarity(a: str, b: str) -> Column:
    """Estimated similarity from two columns of sketches, compared as 64-bit numbers without Python."""
    number = lambda sketch, i: F.conv(F.hex(F.substring(sketch, 8 * i + 1, 8)), 16, -10).cast("long")
    differing = sum((F.bit_count(number(a, i).bitwiseXOR(number(b, i))) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return 1 + SKETCH_BITS / (4 * SAMPLES) * F.log1p(-F.least(2 * differing / SKETCH_BITS, F.lit(0.999)))


def with_smallest(members: DataFrame) -> DataFrame:
    """Each text with the smallest id of each of its buckets, if that is another text: bucket, id, first."""
    members = members.where("bucket is not null and id is not null").repartition("bucket")  # dealt out once for both uses
    firsts = members.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1").drop("size")
    return written_table(members.join(firsts, "bucket").where("id != first").select("bucket", "id", "first"))


def groups(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of every set that may be linked with another: a group holds all its links."""
    near = with_smallest(sets.select("id", F.explode("bands").alias("bucket")))
    # texts that share many buckets are one pair, so their sketches move once
    pairs = near.select("id", "first").distinct().join(sets.select("id", "sketch"), "id")
    pairs = pairs.join(sets.select(F.col("id").alias("first"), F.col("sketch").alias("other")), "first")
    pairs = written_table(pairs.select("id", "first", similarity("sketch", "other").alias("similarity")))
    # two linked texts are at most a link's distance apart: if one is far from the smallest
    # id, the other is grouped with that id or far from it, too, and meets the first below
    grouped = pairs.where(F.col("similarity") >= FAR - (1 - percent / 100) - MARGIN)
    far = near.join(pairs.where(F.col("similarity") < FAR), ["id", "first"], "left_semi").select("bucket", "id")
    again = far.groupBy("bucket").agg(F.min("id").alias("first"))
    left = far.join(again, "bucket").where("id != first")
    return connected_components(
        grouped.select(F.col("id").alias("a"), F.col("first").alias("b")).unionByName(left.select(F.col("id").alias("a"), F.col("first").alias("b")))
    )


def near_duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, among: DataFrame | None = None
) -> DataFrame:
    """The group of every text, or of those whose id is in the column ``id`` of ``among``.

    Columns ``id_col``, ``n_shingles`` (distinct runs of ``words`` words, A-Z lower-cased),
    ``component_id`` (smallest id reachable by links, itself included), ``kept`` (whether
    the id is its component's) and ``key`` (of the text). Texts are linked if their sets have
    100 * intersection >= ``percent`` * union; shorter texts are one shingle. Null texts and
    those without words link with nothing. One row per such row; rows that share an id are
    one vertex, and a row without an id is its own component and is kept.
    """
    schema = StructType([
        StructField("n_shingles", LongType()), StructField("digest", BinaryType()),
        StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType()),
    ])
    keyed = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_key(text_col).alias("key"))
    n_bands = bands_for(percent)
    if among is not None:
        keyed = mark_keys(keyed, "id", among).where("__marked").drop("__marked")
    signed = map_texts(keyed, "text", ["id", "key"], schema, lambda: lambda texts: list(map(list, zip(*(signature(t, words, n_bands) for t in texts)))))
    signed = written_table(signed)
    if among is not None:  # the few that were marked by chance are looked up by id alone
        others = written_table(signed.select("id").join(among, "id", "left_anti").distinct())
        signed = signed.join(others, "id", "left_anti")

    one = signed.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min(F.struct("id", "key")).alias("least"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    one = written_table(one.select("digest", "least.id", "least.key", "bands", "sketch"))
    near = groups(one.select("id", "bands", "sketch"), percent).withColumnRenamed("component", "first")

    members = written_table(one.select("id", "key", "sketch").join(near, "id"))
    texts = mark_keys(keyed, "key", members.select("key")).where("__marked").join(members, ["id", "key"]).dropDuplicates(["id", "key"])
    texts = written_table(texts.select("id", "first", "sketch", "text"))
    firsts = texts.where("id = first").select("first", F.col("text").alias("first_text"))
    kind = one.schema["id"].dataType.simpleString()
    tried = written_table(
        texts.where("id != first").join(firsts, "first").select("id", "first", "text", "first_text")
        .mapInArrow(lambda batches: with_first(batches, words, percent), f"id {kind}, first {kind}, linked boolean")
    )
    links = tried.where("linked").select(F.col("id").alias("a"), F.col("first").alias("b"))

    loose = tried.where("not linked").select("id", F.lit(True).alias("loose"))
    sizes = texts.join(loose, "id", "left").groupBy("first").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.ceil(F.count("loose") / BLOCK).cast("int").alias("loose_blocks")
    ).where("loose_blocks > 0")
    open_texts = texts.join(sizes, "first").join(loose, "id", "left").withColumn("loose", F.coalesce("loose", F.lit(False)))
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    sides = open_texts.withColumns({"row": every("loose_blocks"), "column": place("blocks"), "extra": F.lit(False)}).unionByName(
        open_texts.where("loose").withColumns({"row": place("loose_blocks"), "column": every("blocks"), "extra": F.lit(True)})
    )
    more = sides.groupBy("first", "row", "column").applyInArrow(tile_links(words, percent), f"a {kind}, b {kind}")
    same = signed.where("id is not null").join(one.select("digest", F.col("id").alias("b")), "digest").select(F.col("id").alias("a"), "b")
    components = connected_components(links.unionByName(more).unionByName(same))
    own = F.coalesce("component", signed["id"])
    return signed.join(components, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"), "key"
    )


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicate texts, with all its columns: the one with the smallest id.

    Of several rows with that id, one stays. Rows without an id all stay.
    """
    found = near_duplicate_groups(df, id_col, text_col, words, percent)
    gone = written_table(found.where("not kept").select(F.col(id_col).alias("__gone")).distinct())
    again = found.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count("*").alias("n"), F.min("key").alias("key")).where("n > 1")
    marked = mark_keys(df, id_col, gone)
    rest = marked.where("not __marked").unionByName(
        marked.where("__marked").join(gone, F.col(id_col) == F.col("__gone"), "left_anti")
    ).drop("__marked")
    again = written_table(again.select(F.col(id_col).alias("__again"), F.col("key").alias("__first")))
    if again.isEmpty():
        return rest
    repeated = rest.join(again, F.col(id_col) == F.col("__again"))
    repeated = repeated.where(text_key(text_col) == F.col("__first")).dropDuplicates([id_col]).select(*df.columns)
    return rest.join(again, F.col(id_col) == F.col("__again"), "left_anti").unionByName(repeated)
