"""Secrets in texts: known key formats, and strings that look random.

Beside three fixed patterns, every long run of key characters is a candidate. A window
slides over it and keeps the count of each character, so that one step changes two
counts and the Shannon entropy follows without counting again. Where a window is above
the limit of its character class, the whole key around it is reported: parts of a key can
lie below the limit by chance. Two things suppress a report: the allow-list, and words and
numbers that make up half of the stretch or more, as in addresses, paths and identifiers.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.types import ArrayType

from billflow.llm.textbatch import map_texts

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random_hex", "random")

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Characters that an assigned value needs to count as a secret.
ASSIGNED_CHARS = 12

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Least entropy of a window, in bits a character, by character class. Random windows of
#: 20 lie near 3.4 (hexadecimal digits), 3.8 (digits and letters of one case; one in a
#: hundred below 3.3) and 4.0 (letters and digits); words lie lower.
CLASSES = (
    ("random_hex", re.compile(rf"[0-9A-Fa-f]{{{WINDOW},}}"), 3.0),
    ("random", re.compile(rf"(?![a-z]+[0-9]+(?![a-z0-9]))[a-z0-9]{{{WINDOW},}}"), 3.3),  # but no word with a number
    ("random", re.compile(rf"(?![A-Z]+[0-9]+(?![A-Z0-9]))[A-Z0-9]{{{WINDOW},}}"), 3.3),
    ("random", CANDIDATE, 3.5),
)
#: Between the marks of a candidate: a piece, and pieces that are words or short numbers and no part of a key.
PIECE = re.compile(r"[A-Za-z0-9]+=*")
PLAIN = re.compile(r"[A-Z]?[a-z]{3,}[0-9]{0,4}=*|[A-Za-z]?[0-9]{1,4}=*")
#: Pieces that don't speak for a key: words, also several with capitals, with a number; abbreviations; numbers and dates.
ORDINARY = re.compile(r"[A-Z]{1,8}[0-9]{0,4}|[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*[0-9]{0,4}=*|[A-Za-z]{0,2}[0-9]{1,8}[a-z]{0,2}=*|[0-9]{1,4}x[0-9]{1,4}")
#: Strings that look random and are none, matched from their start.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    r"(?i)(0123456789|abcdefghijkl|qwertyuiop)",  # alphabets and keyboard rows
    r"[A-Za-z]*[a-z]{3,}([/_=+-]+[A-Za-z]*[a-z]{3,})+$",  # words joined as a path or an identifier
)

#: A stretch of marks shows cheaply that a text has a run worth searching for.
HEX_MARKS = bytes(ord("x") if chr(b) in "0123456789abcdef" else 32 for b in range(256))
KEY_MARKS = bytes(ord("x") if b < 128 and (chr(b).isalnum() or chr(b) in "+/_=-") else 32 for b in range(256))
KEYWORDS = ("passw", "secret", "token", "key")

TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_spans(text: str, limit: float) -> Iterator[tuple[int, int]]:
    """Stretches of the string covered by windows with an entropy of at least ``limit``."""
    counts = dict.fromkeys(text, 0)
    total = 0.0  # sum of n log2 n over the window's counts
    start = end = -1
    for i, char in enumerate(text):
        n = counts[char]
        counts[char] = n + 1
        total += TERMS[n + 1] - TERMS[n]
        if i >= WINDOW:
            n = counts[text[i - WINDOW]]
            counts[text[i - WINDOW]] = n - 1
            total += TERMS[n - 1] - TERMS[n]
        if i >= WINDOW - 1 and TERMS[WINDOW] / WINDOW - total / WINDOW >= limit - 1e-9:
            first = i - WINDOW + 1
            if first > end:
                if end > 0:
                    yield start, end
                start = first
            end = i + 1
    if end > 0:
        yield start, end


def mixed(text: str) -> bool:
    """Whether a string has two of digits, capitals and small letters; words alone are no keys."""
    return any(c.isdigit() for c in text) + any(c.isupper() for c in text) + any(c.islower() for c in text) > 1


def ordinary(text: str) -> bool:
    """Whether words and numbers make up half of a string's letters and digits or more."""
    pieces = PIECE.findall(text)
    plain = sum(len(p) for p in pieces if ORDINARY.fullmatch(p))
    return 2 * plain >= sum(map(len, pieces))


def whole_key(text: str, bounds: tuple[int, int], start: int, end: int) -> tuple[int, int]:
    """The stretch from start to end, with the rest of its pieces and those beside it within the bounds, up to a plain one."""
    pieces = list(PIECE.finditer(text, *bounds))
    inside = [i for i, p in enumerate(pieces) if p.start() < end and start < p.end()]
    first, last = inside[0], inside[-1]
    while first > 0 and not PLAIN.fullmatch(pieces[first - 1][0]):
        first -= 1
    while last + 1 < len(pieces) and not PLAIN.fullmatch(pieces[last + 1][0]):
        last += 1
    return min(start, pieces[first].start()), max(end, pieces[last].end())


class Scanner:
    def __init__(self, allowed: tuple[str, ...] = ALLOWED):
        self.allowed = re.compile("|".join(f"(?:{a})" for a in allowed).replace("(?i)", "") or "(?!)", re.IGNORECASE)

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret, by start and kind, in code points; random strings never overlap a known format."""
        lowered, data, found = text.lower(), text.encode(), []
        if any(word in lowered for word in KEYWORDS):
            found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
        if "AKIA" in text:
            found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        if b"x" * 16 in data.translate(HEX_MARKS):
            found += [("hex", *m.span()) for m in HEX.finditer(text)]
        if b"x" * WINDOW not in data.translate(KEY_MARKS):
            return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))
        for candidate in CANDIDATE.finditer(text):
            if not mixed(candidate[0]) or self.allowed.match(candidate[0]):
                continue
            for kind, characters, limit in CLASSES:
                for part in characters.finditer(text, *candidate.span()):
                    for start, end in random_spans(part[0], limit):
                        a, b = part.start() + start, part.start() + end
                        if mixed(text[a:b]) and not any(s < b and a < e for _, s, e in found):
                            left = max((e for _, _, e in found if e <= a), default=0)
                            right = min((s for _, s, _ in found if s >= b), default=len(text))
                            first, last = whole_key(text, candidate.span(), a, b)
                            if not ordinary(text[first:last]):
                                found.append((kind, max(first, left), min(last, right)))
        return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets of every whole text: columns ``keep``, then ``secrets``, an array of (kind, start, end).

    Positions count code points, the end is exclusive. Null and empty texts have none.
    One row per input row, repeated rows included.
    """

    def make() -> Callable[[list], list]:
        scanner = Scanner(allowed)
        names = ("kind", "start", "end")
        return lambda texts: [[[dict(zip(names, s)) for s in scanner.scan(t or "")] for t in texts]]

    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    return map_texts(df, text_col, list(keep), StructType([StructField("secrets", ArrayType(span))]), make)


def secret_digests(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and digests of each text's secrets.

    ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256`` over the spans of those three
    kinds, written ``kind:start:end`` and joined with commas; ``spans``, all spans so written.
    """

    def make() -> Callable[[list], list]:
        scanner = Scanner()

        def digests(texts: list) -> list:
            found = [scanner.scan(t or "") for t in texts]
            base = [[s for s in spans if s[0] in KINDS[:3]] for spans in found]
            counts = [[sum(s[0] == kind for s in spans) for spans in base] for kind in KINDS[:3]]
            return [*counts, [hashlib.sha256(joined(b).encode()).hexdigest() for b in base], [joined(f) for f in found]]

        return digests

    longs = [StructField(f"n_{kind}", LongType()) for kind in KINDS[:3]]
    texts = [StructField("base_sha256", StringType()), StructField("spans", StringType())]
    return map_texts(df, text_col, list(keep), StructType(longs + texts), make)


def redact_secrets(df: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``mask``.

    Texts without secrets, null ones included, stay as they are.
    """

    def make() -> Callable[[list], list]:
        scanner = Scanner()

        def redacted(text: str | None) -> str | None:
            parts, end = [], 0
            for _, start, stop in scanner.scan(text or ""):
                if start >= end:
                    parts += [text[end:start], mask]
                end = max(end, stop)
            return text if not parts else "".join(parts) + text[end:]

        return lambda texts: [[redacted(t) for t in texts]]

    others = [c for c in df.columns if c != text_col]
    clean = map_texts(df, text_col, others, StructType([StructField(text_col, StringType())]), make)
    return clean.select(*df.columns)
