"""Landing folders: the listing log, current versions and their bytes.

The landing table is a log of listing observations: a path can be listed many
times, and a re-upload lists it again with new bytes. The current version of a
path is its latest modification (then latest listing, then greatest content in
byte order); exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LANDING_META = ["path", "client_folder", "file_name", "length", "modified_at"]


def current_versions(landing: DataFrame) -> DataFrame:
    """One row per path: the current version, with its bytes and listing time.

    A ranking window keyed by path keeps one row per path; Spark plans it as a
    single shuffle by path followed by a sort within each partition.
    """
    w = Window.partitionBy("path").orderBy(
        F.col("modified_at").desc(), F.col("listed_at").desc(), F.col("content").desc()
    )
    return (
        landing.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def list_landing_files(landing: DataFrame) -> DataFrame:
    """Current files: path, client_folder, file_name, length, modified_at.

    The listing times decide almost every path, so the files' bytes are neither read nor
    moved. Only paths with unlike rows at their latest times are decided by their bytes.
    """
    listed = landing.select(*LANDING_META, "listed_at").distinct()
    latest = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col("listed_at").desc())
    top = listed.withColumn("_rank", F.rank().over(latest)).where(F.col("_rank") == 1)
    top = top.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("path")))
    tied = top.where(F.col("_rows") > 1).select("path").distinct()
    decided = top.where(F.col("_rows") == 1).select(*LANDING_META)
    if tied.isEmpty():
        return decided
    by_bytes = current_versions(landing.join(tied, "path", "left_semi")).select(*LANDING_META)
    return decided.unionByName(by_bytes)


def read_file_bytes(landing: DataFrame) -> DataFrame:
    """Current files' exact bytes: path, content, length (the byte count of content)."""
    cur = current_versions(landing)
    content = F.coalesce(F.col("content"), F.lit(b""))
    return cur.select("path", content.alias("content"), F.length(content).cast("bigint").alias("length"))


def registered_files(landing: DataFrame, clients: DataFrame) -> DataFrame:
    """Current files whose folder is exactly a registered client name, with the client."""
    cur = current_versions(landing)
    reg = clients.select(
        F.col("client_name"), F.col("clientid"), F.col("client_order")
    )
    return cur.join(reg, cur.client_folder == reg.client_name, "inner")


def as_listing(files: DataFrame) -> DataFrame:
    """A landing listing from rows of the binary-file source, for paths that end in ``<client>/uploads/<file>``."""
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    return files.select(
        F.col("path"),
        F.element_at(parts, n - 2).alias("client_folder"),
        F.url_decode(F.replace(F.element_at(parts, n), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("length"),
        F.col("modificationTime").alias("modified_at"),
        F.current_timestamp().alias("listed_at"),
        F.col("content"),
    )


def upload_paths(root: str) -> str:
    return f"{root.rstrip('/')}/*/uploads/*"


def landing_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Build a landing listing from real folders laid out as ``<root>/<client>/uploads/<file>``.

    Uses Spark's binary-file source. It skips zero-byte files and names starting
    with '_' or '.', as Hadoop input formats do.
    """
    return as_listing(spark.read.format("binaryFile").load(upload_paths(root)))


def arriving_files(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The same listing as a stream: each batch holds the files that are new in the folders.

    A path is read once, so a file uploaded again under its name is not listed again. Files
    must appear whole, by a rename for example.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return as_listing(reader.load(upload_paths(root)))
