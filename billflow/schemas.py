"""Column lists, table schemas and the default parameters of the invoice jobs.

The fact table has 34 columns in a fixed order. Landing files carry the 32
"source" columns (the fact columns without the two keys); staged files add
``controlno``, ``clientid`` (read as ``childid``) and ``carrier``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# The 34 fact-table columns, in insert order.
FACT_COLUMNS = [
    "controlno", "childid", "trackingnumber", "accountnumber", "invoicenumber", "invoicedate",
    "shipdate", "zone", "servicetypecode", "servicetypedescription", "packagecode", "groundservicecode",
    "weightunit", "billedweight", "pieces", "payortype", "shipperstate", "shippercountry",
    "recipientstate", "recipientcountry", "currency", "chargecategory", "chargedescription",
    "chargeamount", "bundleno", "freightamt", "voldiscamt", "earneddiscamt", "autodiscamt",
    "perfpriceamt", "billeddiscountpct", "billeddiscountamt", "billednetfreightcharge", "loadtimestamp",
]

# The two keys the ingest stamps in front of every record.
KEY_COLUMNS = ["controlno", "childid"]

# The 32 columns a landing (source) file must hold: the fact columns without the keys.
SOURCE_COLUMNS = FACT_COLUMNS[2:]

# The ten money and weight measures the load cleans to doubles.
MEASURE_COLUMNS = [
    "billedweight", "chargeamount", "freightamt", "voldiscamt",
    "earneddiscamt", "autodiscamt", "perfpriceamt",
    "billeddiscountpct", "billeddiscountamt", "billednetfreightcharge",
]

DATE_COLUMNS = ["invoicedate", "shipdate"]
TIMESTAMP_COLUMNS = ["loadtimestamp"]
INTEGER_TEXT_COLUMNS = ["pieces"]

# The 18 fact columns that load as text, unchanged apart from missing-value tokens.
TEXT_COLUMNS = [
    c for c in SOURCE_COLUMNS
    if c not in MEASURE_COLUMNS + DATE_COLUMNS + TIMESTAMP_COLUMNS + INTEGER_TEXT_COLUMNS
]

# Columns a staged file needs before any other check (the load's gate).
GATE_COLUMNS = ["controlno", "childid", "carrier"]

# Field texts treated as missing values: the default NA tokens of the pandas CSV reader.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Default parameters of the jobs.
DEFAULT_CARRIER = "FDX"
DEFAULT_CLIENT_IDS = (11816, 11817)
DEFAULT_EXCLUDED_TOKENS = ("clienta", "clientb", "clientc")
FIRST_CONTROLNO = 1000
SOURCE_SYSTEM = "pipeline transfer"
LEDGER_TIME_ZONE = "America/New_York"
DEFAULT_RUN_TS = datetime(2025, 1, 15, 12, 0, 0, tzinfo=timezone.utc)

FACT_TYPES = {
    "controlno": T.LongType(),
    "childid": T.IntegerType(),
    "invoicedate": T.DateType(),
    "shipdate": T.DateType(),
    "pieces": T.IntegerType(),
    "loadtimestamp": T.TimestampNTZType(),
    **{c: T.DoubleType() for c in MEASURE_COLUMNS},
}

FACT_SCHEMA = T.StructType(
    [T.StructField(c, FACT_TYPES.get(c, T.StringType()), True) for c in FACT_COLUMNS]
)

LEDGER_COLUMNS = [
    "controlno", "clientid", "filename", "recordcount", "loadtimestamp",
    "sourcesystem", "filehash", "carrier",
]

LEDGER_SCHEMA = T.StructType([
    T.StructField("controlno", T.LongType(), True),
    T.StructField("clientid", T.IntegerType(), True),
    T.StructField("filename", T.StringType(), True),
    T.StructField("recordcount", T.LongType(), True),
    T.StructField("loadtimestamp", T.TimestampNTZType(), True),
    T.StructField("sourcesystem", T.StringType(), True),
    T.StructField("filehash", T.StringType(), True),
    T.StructField("carrier", T.StringType(), True),
])

# Blob containers (staged and raw zones) share one listing shape.
BLOB_SCHEMA = T.StructType([
    T.StructField("blob_name", T.StringType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("last_modified", T.TimestampType(), True),
    T.StructField("content", T.BinaryType(), True),
])

RAW_LISTING_SCHEMA = T.StructType(BLOB_SCHEMA.fields[:3])

LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("client_folder", T.StringType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("listed_at", T.TimestampType(), True),
    T.StructField("content", T.BinaryType(), True),
])

CLIENT_SCHEMA = T.StructType([
    T.StructField("client_name", T.StringType(), True),
    T.StructField("clientid", T.IntegerType(), True),
    T.StructField("carrier", T.StringType(), True),
    T.StructField("client_order", T.IntegerType(), True),
])
