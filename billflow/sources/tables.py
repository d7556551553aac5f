"""Read the state and listing tables the jobs work on.

The jobs work on six tables: the client registry, the landing listing log (with
file bytes), the staged container, the raw archive listing, the ledger and the
fact table. ``InvoiceTables`` bundles them so every operator takes the same input.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.schemas import (
    BLOB_SCHEMA,
    CLIENT_SCHEMA,
    FACT_SCHEMA,
    LANDING_SCHEMA,
    LEDGER_SCHEMA,
    RAW_LISTING_SCHEMA,
)

TABLE_NAMES = (
    "carrier_clients", "landing_files", "staged_blobs", "raw_blobs", "control_master", "ebill_facts",
)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select a table's columns in schema order, cast to the schema's types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read one Parquet table; with a schema, conform it (and give an empty table if absent)."""
    if schema is not None and not path_exists(spark, path):
        return empty(spark, schema)
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class InvoiceTables:
    """The inputs of the ingest and load jobs.

    clients: client registry. landing: listing log of the upload folders, with
    bytes. staged: the staged container (blob_name, length, last_modified, content).
    raw: listing of the raw archive. ledger: the control ledger. facts: loaded lines.

    Each is a DataFrame or a function that opens it, which runs when the table is first used.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("_tables", {})
        if name not in tables:
            raise AttributeError(name)
        if not isinstance(tables[name], DataFrame):
            tables[name] = tables[name]()
        return tables[name]

    def with_(self, **changes: DataFrame) -> "InvoiceTables":
        return InvoiceTables(**{**self._tables, **changes})


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_tables(spark: SparkSession, folder: str) -> InvoiceTables:
    """Read the six tables stored as ``<folder>/<name>.parquet``."""
    opened = lambda name, schema: lambda: read_table(spark, table_path(folder, name), schema)
    return InvoiceTables(
        clients=opened("carrier_clients", CLIENT_SCHEMA),
        landing=opened("landing_files", LANDING_SCHEMA),
        staged=opened("staged_blobs", BLOB_SCHEMA),
        raw=opened("raw_blobs", RAW_LISTING_SCHEMA),
        ledger=opened("control_master", LEDGER_SCHEMA),
        facts=opened("ebill_facts", FACT_SCHEMA),
    )
