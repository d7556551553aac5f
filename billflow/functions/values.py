"""Value conversions of the load, as built-in Spark column expressions.

Every conversion is total: a text that does not convert gives NULL (and the caller
flags it), never an exception, so one bad value cannot fail a whole job under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billflow.functions.text import strip_ws
from billflow.schemas import NULL_TOKENS

# A decimal or exponent number, optionally signed, with white space around it.
NUMBER_LITERAL = r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# What a stripped measure text must look like to be a number: optional leading
# minus, digits with at most one point, at least one digit.
STRIPPED_NUMBER = r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"

# A plain decimal text (no exponent) used for integer columns such as pieces.
PLAIN_DECIMAL = r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"


# The longest missing-value token has 8 characters; a longer text is never one.
_TOKEN_MAX_LENGTH = max(len(t) for t in NULL_TOKENS)


def is_null_token(col: Column) -> Column:
    """True when the text is NULL or exactly one of the missing-value tokens."""
    return col.isNull() | ((F.length(col) <= _TOKEN_MAX_LENGTH) & col.isin(*NULL_TOKENS))


def null_if_token(col: Column) -> Column:
    """The text, or NULL when it is a missing-value token."""
    return F.when(~is_null_token(col), col)


def strip_non_numeric(col: Column) -> Column:
    """Keep only digits, '.' and '-', in order; NULL gives the empty string."""
    return F.regexp_replace(F.coalesce(col, F.lit("")), r"[^0-9.\-]", "")


def zero_fill_to_double(stripped: Column) -> Column:
    """Empty text gives 0.0; a well-formed stripped number its double; anything else NULL."""
    return (
        F.when(stripped == "", F.lit(0.0))
        .when(stripped.rlike(STRIPPED_NUMBER), stripped.try_cast("double"))
    )


def round_measure(value: Column) -> Column:
    """Round to four places in binary double arithmetic, halves to even, no negative zero."""
    return F.rint(value * F.lit(10000.0)) / F.lit(10000.0) + F.lit(0.0)


def numeric_literal(col: Column) -> Column:
    """The number in a text that is one decimal or exponent literal (white space around
    allowed), else the empty string."""
    return F.regexp_extract(col, NUMBER_LITERAL, 1)


def clean_measure(col: Column) -> Column:
    """The load's measure cleaning: missing means 0.0, a numeric literal is its value,
    other text keeps digits, points and minus signs. NULL marks an invalid value."""
    literal = numeric_literal(col)
    value = (
        F.when(is_null_token(col), F.lit(0.0))
        .when(literal != "", literal.try_cast("double"))
        .otherwise(zero_fill_to_double(strip_non_numeric(col)))
    )
    return round_measure(value)


def _integral(literal: Column, kind: str) -> Column:
    """The literal as an integer type; NULL unless it is whole, however small its fraction."""
    dec = F.when(literal != "", literal.try_cast("decimal(38,18)"))
    double = literal.try_cast("double")
    whole = F.when(literal.rlike("[eE]"), double == F.floor(double)).otherwise(~literal.rlike(r"\.[0-9]*[1-9]"))
    return F.when(whole & (dec == F.floor(dec)), dec.try_cast(kind))


def cast_key(col: Column) -> Column:
    """Integer value of a key text such as '11816', ' 11816', '11816.0' or '1.1816e4'.

    NULL when the text is missing, not a number, not integral or outside 64 bits.
    """
    literal = numeric_literal(col)
    return _integral(literal, "bigint")


def cast_int_text(col: Column) -> Column:
    """Integer value of an integral plain decimal text (pieces); NULL if missing or invalid."""
    literal = F.regexp_extract(col, PLAIN_DECIMAL, 1)
    return _integral(literal, "int")


def normalize_carrier(col: Column) -> Column:
    """Trim Unicode white space and upper-case; NULL stays NULL."""
    return F.upper(strip_ws(col))


def _date_text(col: Column) -> Column:
    """The text of an accepted date form rewritten as yyyy-MM-dd, else NULL.

    Accepted: yyyy-MM-dd, yyyyMMdd and M/d/yyyy (month and day with or without a
    leading zero). A cheap shape check picks the form; string slicing rebuilds it.
    """
    us = F.split(col, "/")
    return (
        F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), col)
        .when(col.rlike(r"^\d{8}$"), F.concat_ws("-", F.substring(col, 1, 4), F.substring(col, 5, 2), F.substring(col, 7, 2)))
        .when(col.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.concat_ws(
            "-", F.get(us, 2), F.lpad(F.get(us, 0), 2, "0"), F.lpad(F.get(us, 1), 2, "0")))
    )


def parse_date(col: Column) -> Column:
    """Date from yyyy-MM-dd, yyyyMMdd or M/d/yyyy; NULL unless a real calendar date."""
    return _date_text(col).try_cast("date")


# An accepted date, a space, then H:mm or H:mm:ss.
_TIMESTAMP_SHAPE = r"^(\S+) (\d{1,2}):(\d{2})(?::(\d{2}))?$"


def parse_timestamp(col: Column) -> Column:
    """Wall-clock timestamp from an accepted date, a space and H:mm or H:mm:ss."""
    shaped = col.rlike(_TIMESTAMP_SHAPE)
    date_text = _date_text(F.substring_index(col, " ", 1))
    clock = F.split(F.substring_index(col, " ", -1), ":")
    hour, minute = F.get(clock, 0), F.get(clock, 1)
    second = F.coalesce(F.get(clock, 2), F.lit("00"))
    ok = (hour.try_cast("int") < 24) & (minute.try_cast("int") < 60) & (second.try_cast("int") < 60)
    text = F.concat(date_text, F.lit(" "), F.lpad(hour, 2, "0"), F.lit(":"), minute, F.lit(":"), second)
    return F.when(shaped & date_text.isNotNull() & ok, text.try_cast("timestamp_ntz"))


def date_invalid(raw: Column, parsed: Column) -> Column:
    """A present (non-token) value that did not parse."""
    return ~is_null_token(raw) & parsed.isNull()
