"""CSV text handling as Spark column expressions.

A file's bytes arrive as one binary value. These expressions decode it, split it
into records and fields and resolve columns by header name, all inside the JVM
(regular expressions and higher-order array functions), so a scan of many files
is a narrow, code-generated stage with no Python in the hot path.

Dialect: comma separated; a double-quoted field may hold commas, line breaks and
doubled quotes; records end in LF or CRLF; empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One record: its fields up to an unquoted line break. A quote opens a quoted section only
# at the start of a field; elsewhere (an inch mark, say) it is ordinary text.
# Possessive quantifiers keep the Java matcher iterative, so long fields cannot
# overflow its stack.
RECORD_PATTERN = r'(?:(?<![^,\r\n])"(?:[^"]++|"")*+"?|[^,\r\n]++|,)++'

# The first record and, if there is one, the second.
FIRST_RECORDS = rf"^[\r\n]*+({RECORD_PATTERN})(?:[\r\n]++({RECORD_PATTERN}))?"

# One field, matched after a leading comma (the record is prefixed with one), so a
# match is never empty and empty fields are kept.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'

# A field that starts with a quote: the quoted section and the text after it.
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'

# Leading and trailing Unicode white space (tabs and no-break spaces included).
UNICODE_TRIM_PATTERN = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, UNICODE_TRIM_PATTERN, "")


def normalize_name(col: Column) -> Column:
    """Header-name normal form: trimmed of Unicode white space and lower-cased."""
    return F.lower(strip_ws(col))


def decode_latin1(content: Column) -> Column:
    """Decode bytes as ISO-8859-1 after dropping a leading UTF-8 byte-order mark."""
    text = F.decode(content, "ISO-8859-1")
    # EF BB BF decoded as Latin-1 is the three characters U+00EF U+00BB U+00BF.
    return F.regexp_replace(text, "^ï»¿", "")


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD, without a BOM."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(text, "^﻿", "")


def unquote(f: Column) -> Column:
    """Remove CSV quoting: the quotes around the quoted section go, and doubled quotes in it
    stand for one. Text after the section is kept as it is."""
    inside = F.replace(F.regexp_extract(f, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    return F.when(f.startswith('"'), F.concat(inside, F.regexp_extract(f, QUOTED_PATTERN, 2))).otherwise(f)


def split_fields(record: Column) -> Column:
    """Fields of one record text as array<string>, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(raw, unquote)


def split_records(text: Column) -> Column:
    """All records of a CSV text (header first) as array<array<string>>."""
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), F.lit(0))
    return F.transform(records, split_fields)


def csv_field(value: Column) -> Column:
    """Format one value as a CSV field: quoted only when it holds a comma, quote or line break."""
    v = F.coalesce(value, F.lit(""))
    needs_quotes = v.rlike('[,"\r\n]')
    return F.when(
        needs_quotes, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(v)


def csv_line(values: Column) -> Column:
    """Join an array of values into one CSV line (no terminator)."""
    return F.array_join(F.transform(values, csv_field), ",")
