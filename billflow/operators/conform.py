"""Typing staged records to the 34-column fact schema.

Each record is an array of field texts; a column is found by its 1-based position
in the file's normalised header (0 when absent). ``typed_columns`` types one
exploded record in a single projection, and ``invalid_flag`` then derives the
record's validity from those typed columns, so every value is converted once and
in generated code.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from billflow.functions.values import (
    cast_int_text,
    cast_key,
    clean_measure,
    date_invalid,
    is_null_token,
    null_if_token,
    parse_date,
    parse_timestamp,
)
from billflow.schemas import (
    DATE_COLUMNS,
    FACT_COLUMNS,
    INTEGER_TEXT_COLUMNS,
    MEASURE_COLUMNS,
    TEXT_COLUMNS,
    TIMESTAMP_COLUMNS,
)


def field(rec: Column, index: Column) -> Column:
    """The field text at a 1-based header position; NULL when absent or past the record's end."""
    return F.get(rec, index - 1)


def typed_value(column: str, text: Column) -> tuple[Column, Column]:
    """(typed value, invalid flag) of one fact column's text."""
    if column == "controlno":
        v = cast_key(text)
        return v, v.isNull()
    if column == "childid":
        v = cast_key(text).try_cast("int")
        return v, v.isNull()
    if column in MEASURE_COLUMNS:
        v = clean_measure(text)
        return v, v.isNull()
    if column in DATE_COLUMNS:
        v = parse_date(text)
        return v, date_invalid(text, v)
    if column in TIMESTAMP_COLUMNS:
        v = parse_timestamp(text)
        return v, date_invalid(text, v)
    if column in INTEGER_TEXT_COLUMNS:
        v = F.when(~is_null_token(text), cast_int_text(text))
        return v, ~is_null_token(text) & v.isNull()
    assert column in TEXT_COLUMNS, column
    return null_if_token(text), F.lit(False)


def typed_columns(rec: Column, idx: dict[str, Column]) -> list[Column]:
    """The 34 typed fact columns of one record, plus the raw texts the validity check needs."""
    out = [typed_value(c, field(rec, idx[c]))[0].alias(c) for c in FACT_COLUMNS]
    raw = DATE_COLUMNS + TIMESTAMP_COLUMNS + INTEGER_TEXT_COLUMNS
    return out + [field(rec, idx[c]).alias(f"_raw_{c}") for c in raw]


def invalid_flag() -> Column:
    """``invalid`` computed from the columns of ``typed_columns``, so no value is typed twice."""
    flags = []
    for c in FACT_COLUMNS:
        v = F.col(c)
        if c in ("controlno", "childid") or c in MEASURE_COLUMNS:
            flags.append(v.isNull())
        elif c in DATE_COLUMNS + TIMESTAMP_COLUMNS + INTEGER_TEXT_COLUMNS:
            flags.append(~is_null_token(F.col(f"_raw_{c}")) & v.isNull())
    return reduce(or_, [F.coalesce(f, F.lit(False)) for f in flags])
