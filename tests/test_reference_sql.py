"""Each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from billflow import queries
from billflow.sql import reference_sql
from billflow.sources.tables import TABLE_NAMES

from rows import normalized_rows, spark_rows

SQL = reference_sql()


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    return normalized_rows(con.execute(sql).fetchall()), [d[0] for d in con.description]


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, tables_dir, name):
    df = getattr(queries, name)(spark, tables_dir)
    expected, columns = duckdb_rows(tables_dir, SQL[name])
    assert df.columns == columns
    assert spark_rows(df) == expected
