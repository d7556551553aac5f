"""Byte-pair merges replayed over a whole set of words at once.

Encoding word by word repeats the same search for every word. Here the words of a
slice of the corpus lie end to end in one array, and an inverted index leads from
each adjacent token pair's merge rank to all positions where that pair stands.
Ranks are taken in rising order; a merge changes only its own position and the two
neighbours, whose new pairs enter the index under their own ranks.
"""

from __future__ import annotations

import base64
import heapq
import json
from dataclasses import dataclass

import numpy as np

#: How byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NEVER = np.int32(2**31 - 1)
SHIFT = np.int64(1 << 20)
#: Pairs looked up at a time; the 64-bit arrays that a search needs grow no larger.
LOOKED_UP = 1 << 17


@dataclass
class MergeTable:
    """Which token pairs merge, at which rank, into which token.

    keys: ``left * 2**20 + right``, sorted. ranks, merged: rank and new token id by
    key. byte_ids: the token id of each single byte. pieces: the bytes of each token id.
    """

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    pieces: dict[int, bytes]

    @classmethod
    def of(cls, pairs: list[tuple[int, int, int, int]], pieces: dict[int, bytes]) -> "MergeTable":
        """pairs: (left id, right id, rank, merged id)."""
        table = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 4)
        ids = {piece: i for i, piece in pieces.items()}
        return cls(
            keys=table[:, 0] * SHIFT + table[:, 1],
            ranks=table[:, 2].astype(np.int32),
            merged=table[:, 3].astype(np.int32),
            byte_ids=np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32),
            pieces=pieces,
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NEVER if the pair doesn't merge) and merged id of each pair."""
        if len(left) > LOOKED_UP:
            parts = [self.find(left[i : i + LOOKED_UP], right[i : i + LOOKED_UP]) for i in range(0, len(left), LOOKED_UP)]
            ranks, merged = zip(*parts)
            return np.concatenate(ranks), np.concatenate(merged)
        key = left * SHIFT + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        return np.where(known, self.ranks[at], NEVER), self.merged[at]


def read_ranks(path: str) -> MergeTable:
    """Merge table of a ``.tiktoken`` file: any two tokens whose joined bytes are a token merge at its rank."""
    with open(path, "rb") as file:
        ids = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    pairs = [
        (ids[token[:cut]], ids[token[cut:]], rank, rank)
        for token, rank in ids.items()
        for cut in range(1, len(token))
        if token[:cut] in ids and token[cut:] in ids
    ]
    return MergeTable.of(pairs, {rank: token for token, rank in ids.items()})


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_merges(path: str) -> tuple[MergeTable, list[str]]:
    """Merge table and special strings of a byte-level BPE ``tokenizer.json`` file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    symbols, special = byte_symbols(), [t["content"] for t in spec["added_tokens"]]
    vocab = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    pairs = [(vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)]
    return MergeTable.of(pairs, {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}), special


def replay(table: MergeTable, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and each word's token count.

    An empty word has no tokens. Equal pairs that overlap merge from the left.
    """
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    token = table.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    count = len(token)
    if not count:
        return token, sizes
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    after = np.arange(1, count + 1, dtype=np.int32)
    before = np.arange(-1, count - 1, dtype=np.int32)
    edge = np.flatnonzero(word[1:] != word[:-1])
    after[edge], after[-1], before[edge + 1] = -1, -1, -1

    rank = np.full(count, NEVER, dtype=np.int32)  # of the pair that starts at each position
    into = np.zeros(count, dtype=np.int32)
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def enter(at: np.ndarray) -> None:
        """Find the pairs that now start at these positions (rising) and file them by rank."""
        rank[at], into[at] = found, _ = table.find(token[at], token[after[at]])
        merging = found != NEVER
        at, found = at[merging], found[merging]
        if not len(at):
            return
        order = np.argsort(found, kind="stable")
        at, found = at[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        starts = [0, *cuts.tolist(), len(at)]
        for r, start, end in zip(found[starts[:-1]].tolist(), starts, starts[1:]):
            if r in index:
                index[r].append(at[start:end])
            else:
                index[r] = [at[start:end]]
                heapq.heappush(queue, r)

    enter(np.flatnonzero(after >= 0).astype(np.int32))
    alive = np.ones(count, dtype=bool)
    while queue:
        r = heapq.heappop(queue)
        parts = index.pop(r)
        at = parts[0]
        if len(parts) > 1:
            at = np.sort(np.concatenate(parts))
            at = at[np.concatenate(([True], at[1:] != at[:-1]))]
        at = at[rank[at] == r]
        if len(at) > 1:
            linked = np.concatenate(([False], after[at[:-1]] == at[1:]))
            if linked.any():
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(linked, 0, place))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        follower = after[gone]
        token[at], after[at] = into[at], follower
        alive[gone], rank[gone], rank[at] = False, NEVER, NEVER
        inner = follower >= 0
        before[follower[inner]] = at[inner]
        leader = before[at]
        outer = leader >= 0
        outer[1:] &= leader[1:] != at[:-1]  # that pair is already among the merged positions
        enter(np.sort(np.concatenate((at[inner], leader[outer]))))
    return token[alive], np.bincount(word[alive], minlength=len(words))
