"""Fingerprints of whole texts: a Merkle tree over their paragraphs and sections.

A paragraph ends at a line's or a sentence's end, or after ``LONGEST`` characters; together
they are the whole text. A section ends after each paragraph whose hash says so, so an edit
moves the bounds of its own surroundings only. A section's hash covers those of its
paragraphs, and the root covers the sections: equal roots mean equal texts, and where roots
differ, only sections with different hashes need a look.

Built-in functions do all the work, and each step costs time in proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a paragraph without a sentence or line end.
LONGEST = 96
PARAGRAPH = rf"[^.!?\n]{{1,{LONGEST}}}+[.!?\n]*+|[.!?\n]++"
#: One paragraph in so many ends its section.
SECTION = 8


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text, which joined give the text; null counts as empty."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))


def paragraph_hashes(text: Column) -> Column:
    return F.transform(paragraphs(text), lambda p: F.xxhash64(p))


def with_tree(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the text's tree as column ``name``: a struct of ``root`` and ``sections``.

    root: SHA-256 over the sections, in lower-case hex. sections: array of ``hash``,
    ``first`` (number of its first paragraph, from 0) and ``paragraphs`` (their hashes).
    A null or empty text has no sections. One row per input row.
    """
    hashes = f"__{name}_hashes"
    return with_tree_of(df.withColumn(hashes, paragraph_hashes(F.col(text_col))), hashes, name).drop(hashes)


def with_tree_of(df: DataFrame, leaves: str, name: str) -> DataFrame:
    """Add the tree over a column of ``paragraph_hashes``, which take less room to store or move than the tree."""
    ends, parts = f"__{name}_ends", f"__{name}_parts"
    # separate steps: each array is computed once, not again for every element of the next
    closing = lambda h, i: F.when((F.pmod(h, F.lit(SECTION)) == 0) | (i == F.size(leaves) - 1), i + 1)
    ended = df.withColumn(ends, F.filter(F.transform(leaves, closing), lambda e: e.isNotNull()))
    begin = lambda i: F.when(i == 0, 0).otherwise(F.get(ends, i - 1))
    part = lambda e, i: F.struct(begin(i).alias("first"), F.slice(leaves, begin(i) + 1, e - begin(i)).alias("paragraphs"))
    cut = ended.withColumn(parts, F.transform(ends, part))
    section = lambda s: F.struct(
        F.sha2(F.array_join(s["paragraphs"].cast("array<string>"), ","), 256).alias("hash"), s["first"].alias("first"), s["paragraphs"].alias("paragraphs")
    )
    cut = cut.withColumn(parts, F.transform(parts, section))
    root = F.sha2(F.array_join(F.transform(parts, lambda s: s["hash"]), ","), 256)
    return cut.withColumn(name, F.struct(root.alias("root"), F.col(parts).alias("sections"))).drop(ends, parts)


def leaves_of(tree: Column) -> Column:
    return F.flatten(F.transform(tree["sections"], lambda s: s["paragraphs"]))


def fingerprint(tree: Column) -> Column:
    """The tree as text: the root, a colon, and eight hex digits a paragraph, with a point between sections."""
    digits = lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    sections = F.transform(tree["sections"], lambda s: F.array_join(F.transform(s["paragraphs"], digits), ""))
    return F.concat(tree["root"], F.lit(":"), F.lower(F.array_join(sections, ".")))


def likeness(a: Column, b: Column) -> Column:
    """How much two trees have in common, from 0 to 1: 1 for equal roots, else the part of their distinct paragraphs that both have."""
    both, left, right = F.array_intersect(leaves_of(a), leaves_of(b)), F.array_distinct(leaves_of(a)), F.array_distinct(leaves_of(b))
    return F.when(a["root"] == b["root"], 1.0).otherwise(2.0 * F.size(both) / (F.size(left) + F.size(right)))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Numbers of the new text's paragraphs that the old text doesn't have.

    Sections that both trees hold are passed over; in the others, paragraphs are compared.
    """
    kept = lambda tree: F.transform(tree["sections"], lambda s: s["hash"])
    open_ones = lambda tree, other: F.filter(tree["sections"], lambda s: ~F.array_contains(kept(other), s["hash"]))
    known = F.flatten(F.transform(old["sections"], lambda s: s["paragraphs"]))
    numbers = lambda s: F.filter(
        F.transform(s["paragraphs"], lambda p, i: F.when(~F.array_contains(known, p), s["first"] + i)), lambda n: n.isNotNull()
    )
    return F.flatten(F.transform(open_ones(new, old), numbers))
