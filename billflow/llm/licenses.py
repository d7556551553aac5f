"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in both the text and the template are anchors. The longest
sequence of anchors in the same order on both sides is kept, and the gaps between them
are aligned in the same way. The part of the template that finds its word is the
coverage. A notice may stand anywhere in a long text and more than once: only places
around a template's telling words are aligned, each on its own. Short notices differ from
each other in the word that names the licence, so that word must be among the matches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from billflow.llm.textbatch import map_texts

#: Notices by licence, as they are commonly written; numbers in a text match any version given here.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "BSD": (
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    **{
        name: tuple(
            form.format(kind) for kind in kinds for form in (
                "Licensed under the GNU {}General Public License", "This work is licensed under the GNU {}General Public License",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
                "Public License as published by the Free Software Foundation",
            )
        )
        for name, kinds in (("GPL", ("",)), ("LGPL", ("Lesser ", "Library ")), ("AGPL", ("Affero ",)))
    },
    "MPL-2.0": (
        "Released under the Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "ISC": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "CC0": (
        "Released under CC0",
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    **{
        f"CC-{short}": (
            f"Licensed under CC {short}",
            f"This work is licensed under a Creative Commons {long} International License",
        )
        for short, long in (
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY", "Attribution"),
        )
    },
}
#: The line that names a file's licence by its identifier in source code.
for _name in TEMPLATES:
    TEMPLATES[_name] += (f"SPDX-License-Identifier: {_name}",)
#: Words that name a licence, rare ones first. A notice must match all that its template holds, and is searched for by the first.
NAMING = tuple(
    "gnu lgpl agpl gpl mozilla mpl isc cc0 bsd apache cc mit lesser affero library noncommercial sharealike noderivatives "
    "attribution nc sa nd general 2".split()
)
WORD = re.compile(r"[^\W_]+")
#: Least part of a template that a notice must cover.
COVERAGE = 0.8


def rising(values: list[int]) -> list[int]:
    """Indexes of a longest rising subsequence, by piles that each keep their smallest top."""
    tops: list[int] = []
    piles: list[int] = []
    back = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        if pile:
            back[i] = piles[pile - 1]
        if pile == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = back[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched (text index, template index) pairs, rising on both sides."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        places = {w: i for i, w in enumerate(text[a:b], a)}
        first = {w: i for i, w in reversed(list(enumerate(text[a:b], a)))}
        once = {w: i for i, w in enumerate(template[c:d], c)}
        repeated = {w for i, w in enumerate(template[c:d], c) if once[w] != i}
        anchors = [(places[w], i) for w, i in sorted(once.items(), key=lambda x: x[1]) if w not in repeated and w in places and places[w] == first[w]]
        kept = [anchors[i] for i in rising([x for x, _ in anchors])]
        if not kept:
            continue
        found += kept
        edges = [(a - 1, c - 1), *kept, (b, d)]
        gaps += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:])]
    return sorted(found)


class Finder:
    def __init__(self, templates: dict[str, tuple[str, ...]] = TEMPLATES, coverage: float = COVERAGE, naming: tuple[str, ...] = NAMING):
        self.templates = [(name, [w.lower() for w in WORD.findall(t)]) for name, forms in templates.items() for t in forms]
        self.names = [[n for n in naming if n in words] for _, words in self.templates]
        # rounded, as 0.8 * 5 and the like may come out a little above the whole number
        self.needed = [math.ceil(round(coverage * len(words), 9)) for _, words in self.templates]
        self.first: dict[str, list[int]] = {}
        # a notice that covers enough of a template holds its naming word, or else one of these words: too few others are left
        for i, (_, words) in enumerate(self.templates):
            if self.names[i]:
                self.first.setdefault(self.names[i][0], []).append(i)
                continue
            spare = len(words) - self.needed[i]
            rare = sorted(set(words), key=lambda w: (sum(w in t for _, t in self.templates), -len(w), w))
            missed = 0
            for word in rare:
                self.first.setdefault(word, []).append(i)
                missed += words.count(word)
                if missed > spare:
                    break
        self.whole = {w: re.compile(rf"{w}(?<![^\W_]{w})(?![^\W_])") for w in self.first}

    def matches(self, words: list[str], at: int, start: int, end: int, i: int) -> list[tuple[int, int]]:
        """Matched pairs between template ``i`` and the words from start to end; a naming word at ``at`` is one of them."""
        template = self.templates[i][1]
        if not self.names[i] or template.count(words[at]) > 1:
            return [(start + a, c) for a, c in align(words[start:end], template)]
        place = template.index(words[at])
        before = align(words[start:at], template[:place])
        after = align(words[at + 1 : end], template[place + 1 :])
        return [*((start + a, c) for a, c in before), (at, place), *((at + 1 + a, place + 1 + c) for a, c in after)]

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, start, end) of each notice, by position; of notices that overlap, the longest match, then the shortest text."""
        lowered = text.lower()
        if not any(word in lowered and whole.search(lowered) for word, whole in self.whole.items()):
            return []
        tokens = list(WORD.finditer(text))
        words = [t[0].lower() for t in tokens]
        near: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            for i in self.first.get(word, ()):
                near.setdefault(i, []).append(at)
        found = []
        for i, places in near.items():
            name, template = self.templates[i]
            done = -1
            for at in places:
                if at < done:
                    continue
                start, end = max(0, at - len(template), done), min(len(words), at + len(template) + 1)
                pairs = self.matches(words, at, start, end, i)
                if len(pairs) >= self.needed[i] and {template[c] for _, c in pairs}.issuperset(self.names[i]):
                    a, b = pairs[0][0], pairs[-1][0]
                    found.append((len(pairs), name, len(pairs) / len(template), tokens[a].start(), tokens[b].end()))
                    done = b + 1
        kept: list[tuple[str, float, int, int]] = []
        for _, name, covered, a, b in sorted(found, key=lambda f: (-f[0], -f[2], f[4] - f[3], f[3])):
            if all(b <= s or e <= a for _, _, s, e in kept):
                kept.append((name, covered, a, b))
        return sorted(kept, key=lambda f: f[2])


def find_licenses(
    df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), templates: dict[str, tuple[str, ...]] = TEMPLATES, coverage: float = COVERAGE
) -> DataFrame:
    """Licence notices of every whole text: columns ``keep``, then ``licenses``.

    An array of (license, coverage, start, end), with positions in code points, the end
    exclusive; empty for texts without a notice and for null ones. One row per input row.
    """

    def make() -> Callable[[list], list]:
        finder = Finder(templates, coverage)
        names = ("license", "coverage", "start", "end")
        return lambda texts: [[[dict(zip(names, f)) for f in finder.scan(t or "")] for t in texts]]

    types = (StringType(), DoubleType(), IntegerType(), IntegerType())
    notice = StructType([StructField(n, t) for n, t in zip(("license", "coverage", "start", "end"), types)])
    return map_texts(df, text_col, list(keep), StructType([StructField("licenses", ArrayType(notice))]), make)
