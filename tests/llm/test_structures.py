"""Token alignment, the conversation trie and text fingerprints against plain versions of what they compute.

All texts, turns and conversations here are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billflow.llm.conversation_trie import conversation_trie
from billflow.llm.fingerprints import changed_paragraphs, fingerprint, likeness, paragraphs, with_tree
from billflow.llm.merges import byte_symbols
from billflow.llm.token_alignment import align_tokens

TEXTS = [
    "The invoice was paid late, twice.", "the  invoice\n\n was\tpaid ", "Rechnungsnummer überfällig – 日本語 ｱ é", "<|endoftext|> <s> x",
    "", " ", None, "a▁b", "x\x00y   \r\n  z", "paid " * 3000, "donaudampfschiff" * 2000, "The invoice was paid late, twice.",
]


def vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts: list) -> list[tuple]:
    """Tokens of both libraries, walked side by side."""
    paths = vocabularies()
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    symbols, vocab = byte_symbols(), {i: t for t, i in first.get_vocab().items()}
    size_a = lambda i: sum(c in symbols for c in vocab[i])
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    groups, links = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        cut, linked = [], []
        if text and b"".join(map(piece, b)) == (" " + text).encode():
            i = j = at_a = at_b = 0
            while i < len(a):
                left, right = [a[i]], [b[j]]
                linked.append((a[i], b[j]))
                at_a, at_b = at_a + size_a(a[i]), at_b + len(piece(b[j]))
                while at_a != at_b:
                    if at_a < at_b:
                        i += 1
                        left.append(a[i])
                        at_a += size_a(a[i])
                    else:
                        j += 1
                        right.append(b[j])
                        at_b += len(piece(b[j]))
                    linked.append((a[i], b[j]))
                cut.append((left, right))
                i, j = i + 1, j + 1
        groups.append(cut)
        links.append(linked)
    counts = Counter(pair for linked in links for pair in set(linked))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    listed = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in cut) for cut in groups]
    return [
        (sum(len(a) for a, _ in cut), sum(len(b) for _, b in cut), len(cut), len(linked), sum(counts[p] == best[p[0]] for p in linked),
         sum(counts[p] for p in linked), hashlib.sha256(names.encode()).hexdigest() if cut else "")
        for cut, linked, names in zip(groups, links, listed)
    ]


def test_alignment_equals_a_walk_over_both_libraries_tokens(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("slice", F.lit("kept"))
    found = align_tokens(rows.repartition(3), *vocabularies(), keep=("doc_id", "slice")).orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in found] == plain_alignment(TEXTS)
    assert {r["slice"] for r in found} == {"kept"}


def test_alignment_of_no_texts(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *vocabularies()).count() == 0


def plain_trie(turns: list[tuple], more: list[int]) -> list[tuple]:
    convs = {c: [] for c in more}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    children.update(start[:-1] for start in members if start)
    for start, found in members.items():
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += start not in children
            saved[start[:depth]] += (len(found) - 1) * len(start[-1][1].encode()) if start else 0
    ends = {s: ",".join(str(c) for c in m if len(convs[c]) == len(s)) for s, m in members.items()}
    return sorted(
        (m[0], len(s), members[s[:-1]][0] if s else -1, len(m), children[s], leaves[s], saved[s], hashlib.sha256(ends[s].encode()).hexdigest())
        for s, m in members.items()
    )


def test_trie_equals_prefixes_held_in_memory(spark):
    draw = random.Random(5)
    turns = [(c, t, draw.choice(["user", "tool", None]), draw.choice(["é", "no", "", None])) for c in range(120) for t in range(draw.randrange(6))]
    turns += [(c, 0, "user", "the same first words") for c in range(200, 300)]  # one beginning that many share
    turns += [(400, t % 350, "user", str(t % 7)) for t in range(700)]  # one long conversation with repeated numbers
    turns += [(7, None, "user", "unnumbered"), (7, None, "user", "unnumbered"), (None, 1, "user", "no conversation")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("block", F.lit("x"))
    more = spark.createDataFrame([(c,) for c in (0, 1000, 1001)], "conv_id long")
    # few arcs are left to one task, so that most are ranked by splicing
    found = conversation_trie(rows, more, walked=20).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == plain_trie(turns, [0, 1000, 1001])


def test_trie_of_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def compared(spark, old: str | None, new: str | None):
    rows = spark.createDataFrame([(old, new)], "old string, new string")
    rows = with_tree(with_tree(rows, "old", "old_tree"), "new", "new_tree")
    a, b = F.col("old_tree"), F.col("new_tree")
    changed = F.transform(changed_paragraphs(a, b), lambda n: F.get(paragraphs(F.col("new")), n))
    return rows.select(
        fingerprint(a).alias("a"), fingerprint(b).alias("b"), likeness(a, b).alias("likeness"), changed.alias("changed"),
        (F.array_join(paragraphs(F.col("old")), "") == F.coalesce("old", F.lit(""))).alias("whole"),
    ).first()


def test_fingerprints_find_the_edited_sentence(spark):
    lines = [f"Line {i} tells of parcel {i * 37}." for i in range(400)]
    old = "\n".join(lines)
    found = compared(spark, old, old.replace("Line 200 tells", "Line 200 spoke"))
    assert found.whole and found.a != found.b and found.likeness > 0.99
    assert found.changed == ["Line 200 spoke of parcel 7400.\n"]
    inserted = compared(spark, old, "A new first line.\n" + old)
    assert inserted.changed == ["A new first line.\n"] and inserted.likeness > 0.99


def test_fingerprints_of_odd_texts(spark):
    same = compared(spark, "é" * 100_000, "é" * 100_000)
    assert same.whole and same.a == same.b and same.likeness == 1 and same.changed == []
    empty = compared(spark, None, "")
    assert empty.a == empty.b and empty.likeness == 1
    other = compared(spark, "", "?!\n\n.")
    assert other.a != other.b and other.likeness == 0 and other.changed == ["?!\n\n."]
    swapped = compared(spark, "One. Two.", " Two.One.")
    assert swapped.a != swapped.b
