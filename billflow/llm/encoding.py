"""Byte-level BPE encoding and decoding of whole texts, with a ``.tiktoken`` rank file.

Texts are cut where white space begins after a word; no pre-token crosses such a
cut, so each distinct cutting is split and merged once for all its occurrences.
The merges of a slice's new words are replayed together (``merges.replay``).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from billflow.llm.merges import SPLIT_PATTERN, MergeTable, read_ranks, replay
from billflow.llm.textbatch import map_texts, slices

#: Unicode's White_Space characters, which the split pattern's ``\s`` stands for.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
CUTTING = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
PRE_TOKEN = regex.compile(SPLIT_PATTERN)
#: Distinct cuttings a task remembers before it starts afresh; each takes some 150 bytes.
REMEMBERED = 200_000
#: Bytes of new words merged together; merging takes about 70 times as much memory.
MERGED_BYTES = 3 << 19


class Numbered(dict):
    """Numbers each new key in order of first use."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number

    def numbers(self, keys: Iterable) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), dtype=np.int32)


class Runs:
    """Runs of values that lie end to end: run i has ``sizes[i]`` values from ``starts[i]`` on."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, which: np.ndarray) -> np.ndarray:
        """The values of these runs, end to end."""
        sizes = self.sizes[which]
        shift = self.starts[which] - (np.cumsum(sizes) - sizes)
        return self.values[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def plus(self, other: "Runs") -> "Runs":
        return Runs(np.concatenate((self.values, other.values)), np.concatenate((self.sizes, other.sizes)))


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``sizes`` consecutive values; 0 for an empty run."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class Encoder:
    """Encodes lists of texts; what it learns of a word serves all later texts of the task."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.cuttings = Numbered()
        self.tokens = Runs(np.zeros(0, np.int32), np.zeros(0, np.int64))

    def learn(self) -> None:
        """Encode the cuttings that have a number but no tokens yet."""
        pieces, counts = Numbered(), []

        def split() -> Iterator[str]:
            for cutting in islice(self.cuttings, len(self.tokens.sizes), None):
                found = PRE_TOKEN.findall(cutting)
                counts.append(len(found))
                yield from found

        which = pieces.numbers(split())
        words = [p.encode() for p in pieces]
        del pieces  # frees its strings before the merges need memory
        parts = [replay(self.table, words[start:end]) for start, end in slices([len(w) for w in words], MERGED_BYTES)]
        encoded = Runs(*map(np.concatenate, zip(*parts)))
        sizes = sums(encoded.sizes[which], np.array(counts, dtype=np.int64))
        self.tokens = self.tokens.plus(Runs(encoded.take(which), sizes))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.cuttings) > REMEMBERED:
            self.forget()
        found = [self.cuttings.numbers(CUTTING.findall(text)) for text in texts]
        if len(self.cuttings) > len(self.tokens.sizes):
            self.learn()
        return [self.tokens.take(which) for which in found]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.table.pieces.__getitem__, ids.tolist()))


#: Python workers keep a rank file's merge table from task to task.
merge_table = lru_cache(read_ranks)


def encoder(path: str) -> Encoder:
    """A new encoder for a rank file. What it learns goes with its task, as later stages need the memory."""
    return Encoder(merge_table(path))


def encode_texts(df: DataFrame, ranks_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every whole text: columns ``keep``, then ``token_ids`` (array of int).

    Special strings are ordinary text. A null or empty text gives an empty array. One
    row per input row, repeated rows included.
    """

    def make() -> Callable[[list], list]:
        coder = encoder(ranks_path)
        return lambda texts: [coder.encode([t or "" for t in texts])]

    schema = StructType([StructField("token_ids", ArrayType(IntegerType(), False))])
    return map_texts(df, text_col, list(keep), schema, make)


def decode_tokens(df: DataFrame, ranks_path: str, ids_col: str = "token_ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Decode arrays of token ids: columns ``keep``, then ``decoded`` (binary); null ids give null."""
    fields = [df.schema[c] for c in keep]

    def run(batches):
        import pyarrow as pa

        coder = encoder(ranks_path)
        for batch in batches:
            ids = batch.column(len(keep))
            decoded = [coder.decode(np.asarray(row)) if row is not None else None for row in ids.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(decoded, pa.binary())], names=[*keep, "decoded"])

    return df.select(*keep, ids_col).mapInArrow(run, StructType([*fields, StructField("decoded", BinaryType())]))


def encoding_digests(df: DataFrame, ranks_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Columns ``keep``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (the decoded bytes), both lower-case hex. The ids
    never leave the task, which keeps the result small. Null texts count as empty.
    """

    def make() -> Callable[[list], list]:
        coder = encoder(ranks_path)

        def digests(texts: list) -> list:
            encoded = coder.encode([t or "" for t in texts])
            return [
                [len(ids) for ids in encoded],
                [hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in encoded],
                [hashlib.sha256(coder.decode(ids)).hexdigest() for ids in encoded],
            ]

        return digests

    schema = StructType(
        [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    )
    return map_texts(df, text_col, list(keep), schema, make)
