"""From raw documents to token ids: quality rules, near duplicates, secrets, source mixture, encoding.

Each stage is a function of (spark, documents, tables_dir). All but the last return the
columns of ``documents``, so stages can be left out or run alone.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm.encoding import encode_texts
from billflow.llm.mixing import mix_sources
from billflow.llm.near_duplicates import drop_near_duplicates
from billflow.llm.quality import apply_quality_rules
from billflow.llm.queries import RANKS, tokenizer_file
from billflow.llm.secret_scan import redact_secrets
from billflow.session import checkpoint_dir
from billflow.sources.tables import table_path


def measured(documents: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts now are; a null text keeps its value."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def quality_rules(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Rejected documents go; lines that a source repeats across its documents go from the others."""
    return measured(apply_quality_rules(documents))


def near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(documents)


def secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Secrets are masked; every document stays."""
    return measured(redact_secrets(documents))


def source_mixture(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of small sources are repeated until the sources have their target weights; none is lost."""
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    return mix_sources(rows).select("document.*")


def encoding(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, lang, source, token_ids."""
    return encode_texts(documents, tokenizer_file(RANKS), keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("source_mixture", source_mixture),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's result is written as Parquet to a new folder under the session's
    checkpoint folder, where it stays, and is read again as the next one's input.
    """
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
