"""Operators that compare documents or vectors with each other, against brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from billflow.llm import near_duplicates as near
from billflow.llm import vectors
from billflow.llm.components import connected_components
from billflow.llm.keymarks import mark_keys
from billflow.llm.mixing import mix_sources
from billflow.llm.quality import apply_quality_rules, judge_documents

DOCUMENT = "doc_id long, text string, source string"


def components_of(ids, links) -> dict:
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 400)] + [(500, 501), (501, 502), (502, 500), (600, 600)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    rng.shuffle(links)
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components_of({i for link in links for i in link}, links)
    assert found == {i: c for i, c in want.items() if i in found}
    assert set(want) - set(found) <= {a for a, b in links if a == b}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)  # several tiles in a bucket
    rng = np.random.default_rng(2)
    base = rng.normal(size=(120, 16))
    crowd = base[:1] + rng.normal(size=(200, 16)) * 0.05  # one large group of near copies
    edge = base + rng.normal(size=base.shape) * 0.3  # pairs on both sides of the threshold
    x = np.concatenate((base, crowd, edge, np.repeat(base[5:6], 30, axis=0), base[6:7] * 3)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None]), (905, [1.0, 2.0]), (906, [1.0, 2.0])]
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    want = components_of(range(len(x)), np.argwhere(linked).tolist())
    assert [found[i].n_links for i in range(len(x))] == (linked.sum(1) - 1).tolist()
    assert {i: found[i].component_id for i in range(len(x))} == want
    assert all(found[i].kept == (want[i] == i) for i in want)
    assert [found[i].n_links for i in range(900, 907)] == [0] * 5 + [1, 1]


def test_rounding_bounds_decide_like_full_precision():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for threshold in (0.5, 0.9, 0.99):
        assert (vectors.similar(x, x, threshold) == (x @ x.T >= threshold)).mean() > 0.99999


def edited(words: list[str], edits: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(near, "BLOCK", 32)  # several tiles in a group
    rng = random.Random(words)
    texts = []
    for size, copies in ((200, 150), (80, 5), (300, 3), (30, 4), (6, 3), (2, 2)):
        first = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [edited(first, rng.randrange(0, max(2, size // 25)), rng) for _ in range(copies)]
    texts += [texts[0]] * 20 + [texts[1].upper(), None, "", " \n", "one", "ONE", "é É", "é é"]
    rng.shuffle(texts)
    found = {r.doc_id: r for r in near.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=words, percent=percent).collect()}
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})

    def shingles(text):
        split = (text or "").translate(lower).split()
        width = min(words, len(split))
        return {tuple(split[i : i + width]) for i in range(len(split) - width + 1)} if split else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert {i: r.component_id for i, r in found.items()} == components_of(range(len(texts)), links)


@pytest.mark.parametrize("percent", [80, 90])
def test_texts_just_alike_enough_share_a_bucket(percent):
    missed = 0
    for i in range(5000):
        shared, own = [f"s{i}x{k}" for k in range(percent)], (100 - percent) // 2
        texts = [" ".join([*shared, *(f"{side}{i}x{k}" for k in range(own))]) for side in "ab"]
        a, b = (set(near.signature(text, 1, near.bands_for(percent))[2]) for text in texts)
        missed += a.isdisjoint(b)
    assert missed <= 2


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(2, text, "a"), (1, text + " more", "b"), (1, text + " more", "b"), (3, "alone " + text[::-1], "a"), (None, text, "a"), (4, None, "a")]
    kept = near.drop_near_duplicates(spark.createDataFrame(rows, DOCUMENT))
    assert kept.columns == ["doc_id", "text", "source"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 4, None])
    assert near.drop_near_duplicates(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_marks_hold_every_key_and_few_others(spark):
    df = spark.range(-20_000, 20_000).withColumn("id", F.when(F.col("id") != 7, F.col("id")))
    marked = {r.id for r in mark_keys(df, "id", df.where("id % 4 = 0 or id is null")).where("__marked").collect()}
    wanted = set(range(-20_000, 20_000, 4))
    assert wanted <= marked and None not in marked and len(marked - wanted) < 60


@pytest.mark.parametrize("step", [near.drop_near_duplicates, apply_quality_rules])
def test_texts_that_stay_as_they_are_do_not_move(spark, step):
    """Rows that take part in no join keep their order, also where no side of a join is small enough to broadcast."""
    rng = random.Random(12)
    page = lambda: " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(40))
    rows = [(i, page(), "host") for i in range(200)]
    rows += [(200 + i, "too short" if i % 2 else rows[0][1], "host") for i in range(10)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = [r.doc_id for r in step(spark.createDataFrame(rows[::-1], DOCUMENT)).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    alone = [i for i in kept if 0 < i < 200]
    assert alone == list(range(199, 0, -1))


def brute_quality(text: str | None) -> tuple[int, ...]:
    text = text or ""
    spaces = set(" \t\n\v\f\r")
    words = "".join("\0" if c in spaces else c for c in text).split("\0")
    words = [w for w in words if w]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if any(c not in spaces for c in line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(["a", "b", " ", " ", "\n", "\t", "é", "#", "\x1c", " ", "a b a b "], k=rng.randrange(200))) for _ in range(200)] + [None, ""]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCUMENT)
    for r in judge_documents(df).collect():
        want = brute_quality(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_lines_that_a_host_repeats_go_and_copies_do_not_count(spark):
    rng = random.Random(8)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(12))
    footer = "all rights reserved by host number 7"
    rows = [(i, f"{line()}\n{line()}\n{footer}", "host") for i in range(40)]
    rows += [(100 + i, f"{line()}\n{footer}\n{footer.replace('7', '8')}\n{footer.upper()}", "host") for i in range(5)]
    copy = f"{line()}\n{line()}\n{line()}"
    rows += [(200 + i, copy + f"\n{line()}" * (i % 2), "host") for i in range(60)]
    rows += [(300, f"{line()}\n{line()}\n{footer}", "other"), (301, f"{line()}\n{line()}\n{footer}", None)]
    df = spark.createDataFrame(rows, DOCUMENT)
    kept = {r.doc_id: r.text for r in apply_quality_rules(df).collect()}
    assert set(kept) == {i for i, _, _ in rows} - set(range(100, 105))
    assert not any(footer in kept[i] for i in range(40))
    assert all(kept[i] == t for i, t, _ in rows if i >= 200)


def test_notices_on_pages_with_few_long_lines_are_found(spark):
    rng = random.Random(9)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(n))
    notices = ["this notice stands on every page of the host", "another notice stands below it on every page", "and a third one closes each page there"]
    rows = [(i, "\n".join([notices[0], *(line(3) for _ in range(5))]), "short") for i in range(30)]
    rows += [(100 + i, "\n".join([line(30), *notices]), "three") for i in range(30)]
    kept = {r.doc_id: r.text for r in apply_quality_rules(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert {i: kept.get(i) for i in range(30)} == {i: t.split("\n", 1)[1] for i, t, _ in rows[:30]}
    assert {i: kept.get(i) for i in range(100, 130)} == {i: t.split("\n")[0] for i, t, _ in rows[30:]}


def test_menus_with_one_entry_to_a_line_go(spark):
    rng = random.Random(10)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(n))
    menu = ["Home", "About us", "", "Contact", *(f"{name} pages" for name in ("Red", "Green", "Blue", "Grey", "Pink", "Teal", "Gold", "Black"))]
    bodies = [f"{line(30)}\nIndeed.\n{line(30)}" for _ in range(30)]
    rows = [(i, "\n".join([line(2), *menu, body]), "host") for i, body in enumerate(bodies)]
    rows += [(100, "\n".join([*menu, line(3)]), "host")]
    kept = {r.doc_id: r.text for r in apply_quality_rules(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert kept == {i: "\n".join([rows[i][1].split("\n")[0], "", body]) for i, body in enumerate(bodies)}
    judged = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert (judged[100].base_failed, judged[100].kept, judged[100].removed_words) == (False, False, 20)


def test_mixing_reaches_its_targets_and_loses_no_row(spark):
    sizes = {"big": 4000, "mid": 400, "small": 40, None: 300}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i, "w " * 10, source))
            i += 1
    rows.append((i, None, "silent"))
    df = spark.createDataFrame(rows, DOCUMENT)
    mixed = mix_sources(df, evenness=0.7, max_passes=5.0)
    assert mixed.columns[:3] == df.columns
    found = mixed.groupBy("source").agg(
        F.countDistinct("doc_id").alias("ids"), F.count("*").alias("n"), F.max("mix_pass").alias("last"), F.first("mix_weight").alias("weight")
    ).collect()
    assert {r.source: r.ids for r in found} == {**sizes, "silent": 1}
    total = sum(r.n for r in found)
    assert abs(sum(r.weight for r in found) - 1) < 1e-6
    for r in found:
        assert r.last < 5
        if r.source in ("big", "mid"):
            assert r.n / total == pytest.approx(r.weight, rel=0.05)
    assert mix_sources(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_a_host_of_boilerplate_pages_is_removed_whole(spark):
    """Pages made up for the test: 60 with little text of their own, 200 edited copies of one article, 40 articles."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    line = lambda n: " ".join(word() for _ in range(n))
    notice = "\n".join(line(8) for _ in range(7))
    article = [line(10) for _ in range(20)]
    pages = [("shop", f"{notice}\n{line(24)}") for _ in range(60)]
    pages += [("news", "\n".join([*article[:i % 20], line(10), *article[i % 20 + 1:]])) for i in range(200)]
    pages += [("blog", "\n".join(line(10) for _ in range(5))) for _ in range(40)]
    rows = [(i, host, text, "extra", "extra", 1.0) for i, (host, text) in enumerate(pages)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, host string, key string, mix_weight double")
    kept = {r.doc_id for r in judge_documents(documents).where("kept").collect()}
    assert kept == set(range(60, 300))
    left = apply_quality_rules(documents)
    assert left.columns == documents.columns and {r.doc_id for r in left.collect()} == kept
    assert left.join(documents, ["doc_id", "text"]).count() == 240


def test_each_pass_takes_its_blocks_in_an_order_of_its_own(spark):
    rows = [(i, "small" if i % 5 == 0 else "large", "word " * 50) for i in range(4_000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), evenness=1.0).toPandas()
    small = mixed[mixed.source == "small"]
    orders = [part.groupby("mix_block").mix_order.min().sort_values().index.tolist() for _, part in small.groupby("mix_pass")]
    assert len(orders) == 4 and len({tuple(o) for o in orders}) == 4
    for _, part in mixed.groupby(["source", "mix_pass"]):  # blocks stay together
        runs = part.sort_values("mix_order").mix_block
        assert (runs != runs.shift()).sum() == runs.nunique()
    half = mixed.sort_values("mix_order").head(len(mixed) // 2)
    assert abs((half.source == "small").mean() - (mixed.source == "small").mean()) < 0.03
