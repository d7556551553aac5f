"""Token counts of whole texts under a byte-level BPE ``tokenizer.json``.

Most pre-tokens are a vocabulary string that encodes as that one token. Which strings
do is proved once per process, by replaying the merges over the whole vocabulary.
Pre-tokens among them count 1 without any merging; only the rest is merged.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from billflow.llm.encoding import CUTTING, PRE_TOKEN, Numbered, sums
from billflow.llm.merges import read_merges, replay
from billflow.llm.textbatch import map_texts

#: Distinct cuttings a task remembers before it starts afresh.
REMEMBERED = 600_000
CALL_BYTES = 16 << 20


class Counter:
    """Counts the tokens of texts; what it learns of a word serves all later texts of the task."""

    def __init__(self, path: str):
        self.table, special = read_merges(path)
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        strings = list(self.table.pieces.values())
        tokens, sizes = replay(self.table, strings)
        self.whole = {s.decode() for s, n in zip(strings, sizes.tolist()) if n == 1 and valid(s)}
        self.forget()

    def forget(self) -> None:
        self.cuttings, self.counts = Numbered(), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Count the tokens of the cuttings that have a number but no count yet."""
        new = [PRE_TOKEN.findall(c) for c in islice(self.cuttings, len(self.counts), None)]
        rest = Numbered()
        which = rest.numbers(p for cutting in new for p in cutting if p not in self.whole)
        merged = replay(self.table, [p.encode() for p in rest])[1]
        others = np.array([sum(p not in self.whole for p in c) for c in new], dtype=np.int64)
        direct = np.array([len(c) for c in new], dtype=np.int64) - others
        self.counts = np.concatenate((self.counts, direct + sums(merged[which], others)))

    def count(self, texts: list[str]) -> list[int]:
        if len(self.cuttings) > REMEMBERED:
            self.forget()
        found, specials = [], []
        for text in texts:
            parts = self.special.split(text)
            specials.append(len(parts) - 1)
            found.append(self.cuttings.numbers(c for part in parts for c in CUTTING.findall(part)) if len(parts) > 1 else self.cuttings.numbers(CUTTING.findall(text)))
        if len(self.cuttings) > len(self.counts):
            self.learn()
        return [int(self.counts[which].sum()) + n for which, n in zip(found, specials)]


def valid(piece: bytes) -> bool:
    """Whether the bytes are a text of their own, not a part of a character."""
    try:
        piece.decode()
    except UnicodeDecodeError:
        return False
    return True


COUNTERS: dict[str, Counter] = {}


def counter(path: str) -> Counter:
    """The process's counter for a tokenizer file; Python workers keep it from task to task."""
    if path not in COUNTERS:
        COUNTERS[path] = Counter(path)
    return COUNTERS[path]


def count_tokens(df: DataFrame, tokenizer_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token count of every whole text: columns ``keep``, then ``n_tokens``.

    Strings of special tokens inside a text count as one token each; none are added.
    A null or empty text has 0 tokens. One row per input row, repeated rows included.
    """

    def make() -> Callable[[list], list]:
        tokens = counter(tokenizer_path)
        return lambda texts: [tokens.count([t or "" for t in texts])]

    return map_texts(df, text_col, list(keep), StructType([StructField("n_tokens", LongType())]), make, CALL_BYTES)
