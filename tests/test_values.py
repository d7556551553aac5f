"""Value conversions on hand-written cases, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from billflow.functions import naming, text, values


def one_column(spark, items, fn):
    df = spark.createDataFrame([(v,) for v in items], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


MEASURE_CASES = [
    ("$1,234.56", 1234.56), ("-3.5", -3.5), (".5", 0.5), ("5.", 5.0), ("USD 7", 7.0),
    ("12 lbs.", 12.0), ("12.5%", 12.5), ("(12.50)", 12.5), ("1.234,56", 1.2346), ("", 0.0),
    (None, 0.0), ("abc", 0.0), ("N/A", 0.0), ("0.12345", 0.1234), ("2.00025", 2.0002),
    ("0.00015", 0.0001), ("1.00005", 1.0001), ("-", None), (".", None), ("5.00-", None),
    ("1.2.3", None), ("1e-05", 0.0), ("1e+16", 1e16), (" 42 ", 42.0), ("$-2.85", -2.85),
    ("-0.00001", 0.0),
]


def test_clean_measure(spark):
    got = one_column(spark, [c for c, _ in MEASURE_CASES], values.clean_measure)
    assert got == [e for _, e in MEASURE_CASES]
    # no negative zero
    assert str(got[-1]) == "0.0"


def test_strip_and_zero_fill(spark):
    items = ["$1,234.56", "(12.50)", "USD 7", "N/A", None, "--5", "5-"]
    assert one_column(spark, items, values.strip_non_numeric) == ["1234.56", "12.50", "7", "", "", "--5", "5-"]
    stripped = ["", "-3.5", ".5", "5.", "-", ".", "5-", "1.2.3", "--5"]
    assert one_column(spark, stripped, values.zero_fill_to_double) == [0.0, -3.5, 0.5, 5.0, None, None, None, None, None]


@pytest.mark.parametrize("raw,expected", [
    ("11816", 11816), ("11816.0", 11816), (" 11816", 11816), ("1.1816e4", 11816), ("11816.5", None),
    ("", None), ("NA", None), (None, None), ("abc", None), ("99999999999999999999", None),
    ("-7", -7), ("9223372036854775807", 9223372036854775807),
])
def test_cast_key(spark, raw, expected):
    assert one_column(spark, [raw], values.cast_key) == [expected]


def test_dates_and_times(spark):
    dates = ["2024-03-05", "20240305", "3/5/2024", "03/05/2024", "2024-02-30", "31.12.2024", "2024-3-5", ""]
    assert one_column(spark, dates, values.parse_date) == [
        dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None,
    ]
    stamps = ["2024-03-05 07:03:09", "3/5/2024 7:03", "20240305 23:59:59", "2024-03-05 24:00", "2024-03-05T07:03"]
    assert one_column(spark, stamps, values.parse_timestamp) == [
        dt.datetime(2024, 3, 5, 7, 3, 9), dt.datetime(2024, 3, 5, 7, 3), dt.datetime(2024, 3, 5, 23, 59, 59),
        None, None,
    ]


def test_null_tokens_are_exact(spark):
    items = ["NA", " NA", "na", "NULL", "null", "None", "#N/A N/A", "", None, "nan"]
    assert one_column(spark, items, values.is_null_token) == [True, False, False, True, True, True, True, True, True, True]


def test_normalize_carrier_and_names(spark):
    assert one_column(spark, [" fdx ", "Fdx\t", " FDX", None], values.normalize_carrier) == ["FDX", "FDX", "FDX", None]
    assert one_column(spark, [" BilledWeight ", "Charge Amount", "\tCarrier"], text.normalize_name) == [
        "billedweight", "charge amount", "carrier",
    ]


def test_split_records_dialect(spark):
    # made-up file text: quoted comma, doubled quote, quoted line break, blank line, CRLF, short row
    body = 'a,b,c\r\n1,"x, y",3\r\n\r\n2,"say ""hi""","two\nlines"\n4,5\n'
    got = one_column(spark, [body], text.split_records)[0]
    assert got == [["a", "b", "c"], ["1", "x, y", "3"], ["2", 'say "hi"', "two\nlines"], ["4", "5"]]


def test_csv_line_quotes_only_when_needed(spark):
    df = spark.createDataFrame([(["plain", "a,b", 'q"t', "l\nb", "", None],)], "v array<string>")
    assert df.select(text.csv_line(F.col("v"))).first()[0] == 'plain,"a,b","q""t","l\nb",,'


def test_ledger_time_is_eastern_wall_clock(spark):
    df = spark.range(1).select(naming.ledger_timestamp("2025-01-15 12:00:00", "UTC").alias("t"))
    assert df.first()[0] == dt.datetime(2025, 1, 15, 7, 0, 0)
    summer = spark.range(1).select(naming.ledger_timestamp("2025-07-01 12:00:00.750", "UTC").alias("t"))
    assert summer.first()[0] == dt.datetime(2025, 7, 1, 8, 0, 0)


def test_names(spark):
    df = spark.createDataFrame([("clientG", "EBILL_x.CSV")], "c string, f string")
    row = df.select(
        naming.raw_name(F.col("c"), F.col("f")), naming.staged_name(F.col("c"), F.col("f"), "2025-01-15 12:00:00")
    ).first()
    assert row[0] == "clientg_EBILL_x.CSV"
    assert row[1] == "clientg_transformed_20250115_120000_EBILL_x.CSV"
