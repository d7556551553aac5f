"""Align the tokens that two tokenizers give the same texts.

A byte-level BPE vocabulary (``tokenizers``) and a piece vocabulary with byte fallback
(``sentencepiece``) encode the same bytes. Offsets where a token of both ends cut a text
into groups; inside a group, tokens are linked if their bytes overlap.

Neither vocabulary joins a space to the word before it, so each distinct word of a task is
encoded and aligned once. The new words lie end to end, and their shared cuts are found by
divide and conquer: a common end near the middle, then the same for both halves; what has no
common end inside is a group.

Link counts over the whole corpus come back to the texts by slice: a slice sends each of its
distinct token pairs once, with the number of its documents, so a pair that stands in every
document costs one row a slice.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from billflow.llm.encoding import Numbered, Runs, sums
from billflow.llm.merges import byte_symbols
from billflow.llm.textbatch import map_texts
from billflow.session import written_table

#: A space after a character that is no white space begins a word.
WORD = re.compile(r" (?:[^ ]+|(?<=\s) )*")
CUT = re.compile(r"(?<=\S) ")
#: Characters that are searched for words at once.
PIECE = 1 << 20
#: Distinct words a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Text bytes whose distinct links are counted together; a longer text is a slice of its own.
SLICE_BYTES = 8 << 20
#: Number of a token pair: the first id times this, plus the second.
PAIR = 1 << 32


def words(text: str) -> chain:
    """The words of a text that begins with a space, each with the white space before it."""

    def parts():
        start = 0
        while start < len(text):
            cut = CUT.search(text, start + PIECE)
            end = cut.start() if cut else len(text)
            yield WORD.findall(text, start, end)
            start = end

    return chain.from_iterable(parts())


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval ``a[low:high]``, the place of a value near its middle that ``b`` has too, or -1."""
    middle, cut, left, reach = (low + high) // 2, np.full(len(low), -1), np.arange(len(low)), 0
    while len(left):
        starts, ends = np.maximum(middle[left] - reach, low[left]), np.minimum(middle[left] + reach + 1, high[left])
        places = ranges(starts, ends)
        common = b[np.searchsorted(b, a[places])] == a[places]
        cut[np.repeat(left, ends - starts)[common]] = places[common]
        left = left[(cut[left] < 0) & (ends - starts < high[left] - low[left])]
        reach = 2 * reach + 1
    return cut


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the ends that ``b`` has too. Both rise and have the same last end."""
    if not len(a):
        return np.zeros(0, np.int64)
    found = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while len(low):
        cut = near_middle(a, b, low, high)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        found.append(cut)
        low, high = np.concatenate((low, cut + 1)), np.concatenate((cut, high))
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


class Aligner:
    """Aligns lists of texts; what it learns of a word serves all later texts of the task."""

    def __init__(self, bytes_path: str, pieces_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
        self.first = Tokenizer.from_file(bytes_path)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        symbols = byte_symbols()
        vocab = self.first.get_vocab(with_added_tokens=True)
        self.sizes_a = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        for token, i in vocab.items():
            self.sizes_a[i] = sum(c in symbols for c in token)
        second = self.second
        self.pieces = [
            bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(second.get_piece_size())
        ]
        if any(b" " in piece.lstrip(b" ") for piece in self.pieces):
            raise ValueError(f"{pieces_path} has pieces that go on after a word's end; words can't be encoded by themselves")
        self.sizes_b = np.array([len(p) for p in self.pieces])
        self.space = second.piece_to_id("▁")
        self.span = max(len(self.sizes_a), len(self.pieces))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(self.span)]
        self.forget()

    def forget(self) -> None:
        none = np.zeros(0, np.int64)
        self.words, self.listed, self.links = Numbered(), [], Runs(none, none)
        self.counts = np.zeros((3, 0), np.int64)  # tokens of the first, of the second, groups
        self.exact = np.zeros(0, bool)

    def learn(self) -> None:
        """Align the words that have a number but no links yet."""
        new = list(islice(self.words, len(self.listed), None))
        ids_a = [e.ids for e in self.first.encode_batch_fast(new, add_special_tokens=False)]
        # the second tokenizer puts a space before each text: the word's own
        ids_b = [ids or [self.space] for ids in self.second.encode([w[1:] for w in new], num_threads=1)]
        exact = np.array([b"".join(map(self.pieces.__getitem__, ids)) == w.encode() for ids, w in zip(ids_b, new)], dtype=bool)
        n_a = np.where(exact, [len(ids) for ids in ids_a], 0)
        n_b = np.where(exact, [len(ids) for ids in ids_b], 0)
        a = np.fromiter(chain.from_iterable(ids for ids, known in zip(ids_a, exact) if known), np.int64)
        b = np.fromiter(chain.from_iterable(ids for ids, known in zip(ids_b, exact) if known), np.int64)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])

        cuts_a = shared_cuts(ends_a, ends_b)
        cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
        groups = np.searchsorted(cuts_a, np.cumsum(n_a) - 1, "right")
        groups = np.diff(groups, prepend=0)
        # inside a group, every end of either side closes one pair of overlapping tokens
        ends = np.union1d(ends_a, ends_b)
        pairs = a[np.searchsorted(ends_a, ends)] * PAIR + b[np.searchsorted(ends_b, ends)]
        self.links = self.links.plus(Runs(pairs, n_a + n_b - groups))
        self.listed += self.names_of(a, b, cuts_a, cuts_b, n_a + n_b)
        self.counts = np.concatenate((self.counts, [n_a, n_b, groups]), axis=1)
        self.exact = np.concatenate((self.exact, exact))

    def names_of(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The ids of each word's groups: ``a1,a2|b1;a3|b2,b3``."""
        a, b = a.copy(), b.copy()
        a[cuts_a] += self.span
        b[cuts_b] += 2 * self.span
        order = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.searchsorted(cuts_a, np.arange(len(a))), np.searchsorted(cuts_b, np.arange(len(b)))
        order[np.arange(len(a)) + np.concatenate(([0], cuts_b + 1))[group_a]] = a
        order[np.arange(len(b)) + cuts_a[group_b] + 1 if len(b) else []] = b
        names = list(map(self.names.__getitem__, order.tolist()))
        ends = np.cumsum(sizes)
        return ["".join(names[start:end])[:-1] for start, end in zip((ends - sizes).tolist(), ends.tolist())]

    def align(self, texts: list[str | None]) -> list[list]:
        """Per text: tokens of both, groups, links, digest of the groups, and its distinct links with how often each occurs.

        Links are numbered within the list of texts; the first text also carries, by that
        number, the token pairs and in how many texts each occurs.
        """
        if len(self.words) > REMEMBERED:
            self.forget()
        found = [self.words.numbers(words(" " + t)) if t else np.zeros(0, np.int32) for t in texts]
        if len(self.words) > len(self.listed):
            self.learn()
        found = [w if self.exact[w].all() else w[:0] for w in found]
        counts = [self.counts[:, w].sum(axis=1).tolist() for w in found]
        digests = [hashlib.sha256(";".join(map(self.listed.__getitem__, w.tolist())).encode()).hexdigest() if len(w) else "" for w in found]
        links, times = zip(*map(self.distinct_links, found))
        pairs, numbers = np.unique(np.concatenate(links), return_inverse=True)
        ends = np.cumsum([len(x) for x in links])
        numbers = numbers.astype(np.int32)
        rest = [None] * (len(texts) - 1)
        return [
            *map(list, zip(*counts)), [int(t.sum()) for t in times], digests,
            [numbers[end - len(x) : end] for x, end in zip(links, ends.tolist())], list(times),
            [pairs, *rest], [np.bincount(numbers, minlength=len(pairs)).astype(np.int32), *rest],
        ]

    def distinct_links(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A text's distinct links, and how often each occurs in it."""
        distinct, often = np.unique(found, return_counts=True)
        links, place = np.unique(self.links.take(distinct), return_inverse=True)
        times = np.bincount(place, np.repeat(often, self.links.sizes[distinct]), len(links))
        return links, times.astype(np.int32)


ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """The process's aligner for two vocabularies; Python workers keep it from task to task."""
    key = bytes_path, pieces_path
    if key not in ALIGNERS:
        ALIGNERS[key] = Aligner(*key)
    return ALIGNERS[key]


ALIGNED = StructType([
    *(StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")),
    StructField("groups_sha256", StringType()), StructField("slice", LongType()),
    StructField("links", ArrayType(IntegerType())), StructField("times", ArrayType(IntegerType())),
    StructField("pairs", ArrayType(LongType())), StructField("texts", ArrayType(IntegerType())),
])


def add_up(texts: pa.Table, rated: pa.Table) -> pa.Table:
    """``n_best`` and ``count_sum`` of a slice's texts, from the corpus-wide counts of its links."""
    number = rated["number"].to_numpy()
    count, best = np.zeros((2, len(number)), np.int64)
    count[number], best[number] = rated["count"].to_numpy(), rated["best"].to_numpy()
    links, times = (texts[c].combine_chunks() for c in ("links", "times"))
    sizes = np.diff(links.offsets.to_numpy())
    link, often = links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    kept = texts.select([c for c in texts.column_names if c not in ("slice", "links", "times")])
    return kept.append_column("n_best", pa.array(sums(best[link] * often, sizes))).append_column("count_sum", pa.array(sums(count[link] * often, sizes)))


def align_tokens(df: DataFrame, bytes_path: str, pieces_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How the tokens of two vocabularies lie over each whole text.

    bytes_path: a byte-level BPE ``tokenizer.json``, which encodes the text after a space (A).
    pieces_path: a sentencepiece model, which puts that space itself (B). Strings of special
    tokens are ordinary text.

    Columns ``keep``, then ``n_a``, ``n_b`` (tokens), ``n_groups`` (parts between offsets where
    tokens of both end), ``n_links`` (pairs of tokens whose bytes overlap), ``groups_sha256``
    (of the ids by group, ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links whose id pair is linked in
    as many rows of the whole table as any pair of its A id) and ``count_sum`` (those numbers
    of rows, summed over the links). Texts that are null, empty or not reproduced by the tokens of B
    have zeros and an empty digest. One row per input row, repeated rows included.
    """

    def make() -> Callable[[list], list]:
        tokens, task, made = aligner(bytes_path, pieces_path), TaskContext.get().partitionId(), 0

        def run(texts: list) -> list:
            nonlocal made
            found = tokens.align(texts)
            made += 1
            return [*found[:5], [(task << 32) + made] * len(texts), *found[5:]]

        return run

    kept = df.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))
    aligned = written_table(map_texts(kept, "text", ["kept"], ALIGNED, make, SLICE_BYTES))

    listed = aligned.where("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "texts")).alias("number", "pair"))
    listed = listed.select("slice", "number", F.col("pair.pairs").alias("pair"), F.col("pair.texts").alias("texts"))
    counts = listed.groupBy("pair").agg(F.sum("texts").alias("count")).withColumn("a", F.shiftright("pair", 32))
    counts = written_table(counts)
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    rated = listed.join(rated, "pair").select(F.col("slice").alias("part"), "number", "count", F.col("best").cast("long").alias("best"))

    texts = aligned.drop("pairs", "texts")
    out = StructType([f for f in texts.schema if f.name not in ("slice", "links", "times")])
    out = out.add("n_best", "long").add("count_sum", "long")
    summed = texts.groupBy("slice").cogroup(rated.groupBy("part")).applyInArrow(add_up, out)
    return summed.select("kept.*", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
