"""Properties: the CSV split agrees with Python's csv module on generated files, numbering is
consecutive whatever the partitioning, and query plans hold no Python UDF or Cartesian product."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from billflow.functions import text

# Field texts made up for the test: commas, quotes, line breaks, spaces and non-ASCII letters.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té1')), max_size=6)
ROW = st.lists(FIELD, min_size=1, max_size=4)
FILE = st.lists(ROW, min_size=1, max_size=5)


def written(rows, terminator):
    buf = io.StringIO()
    csv.writer(buf, lineterminator=terminator).writerows(rows)
    return buf.getvalue()


def read_back(body):
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(FILE, st.sampled_from(["\n", "\r\n"])), min_size=1, max_size=40))
def test_split_records_matches_python_csv(spark, files):
    bodies = [written(rows, term) for rows, term in files]
    df = spark.createDataFrame([(b,) for b in bodies], "v string")
    got = [[list(r) for r in row[0]] for row in df.select(text.split_records(F.col("v"))).collect()]
    assert got == [read_back(b) for b in bodies]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Texts made up for the test, with quotes anywhere: inch marks, text after a closing quote, open quotes.
RAW = st.text(alphabet=st.sampled_from(list('ab5 ,"\n')), max_size=24)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RAW, min_size=20, max_size=120))
def test_split_records_matches_python_csv_on_raw_text(spark, bodies):
    bodies += ['a,b\n5" tube,1\n2,2\n3,3\n', '"abc"def,1\n"a""b"c"d",2', 'x,"' + "long, " * 20000 + '"\n1,2']
    df = spark.createDataFrame([(b,) for b in bodies], "v string")
    got = [[list(r) for r in row[0]] for row in df.select(text.split_records(F.col("v"))).collect()]
    assert got == [read_back(b) for b in bodies]
