"""The corpus operators as queries over a folder of tables, each a function of (spark, tables_dir).

Encoders read their vocabulary from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm.encoding import encoding_digests
from billflow.llm.language import identify_languages, train_language_model
from billflow.llm.licenses import find_licenses
from billflow.llm.mixing import mix_sources
from billflow.llm.near_duplicates import near_duplicate_groups
from billflow.llm.quality import judge_documents
from billflow.llm.secret_scan import secret_digests
from billflow.llm.token_alignment import align_tokens
from billflow.llm.token_counts import count_tokens
from billflow.llm.vectors import link_vectors
from billflow.sources.tables import table_path

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: Tokens that fit into one training sequence.
SEQUENCE = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, digest and places of each document's secrets."""
    return secret_digests(table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    return encoding_digests(table(spark, tables_dir, "documents"), tokenizer_file(RANKS))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents each pass over a source takes when sources are mixed to even weights."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_block", "mix_order", "mix_weight")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of each document, with the part of the template they cover and their place."""
    return find_licenses(table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of each embedding at a cosine of 0.95 or more."""
    return link_vectors(table(spark, tables_dir, "embeddings"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds one training sequence."""
    documents = table(spark, tables_dir, "documents")
    sized = documents.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(sized, tokenizer_file(TOKENIZER), keep=("doc_id", "n_bytes"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    judged = judge_documents(table(spark, tables_dir, "documents"))
    return judged.drop("host", "key", "removed_lines")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document by shingles of three words at a similarity of 0.85 or more."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), words=3, percent=85).drop("key")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte vocabulary and of a piece vocabulary lie over each document."""
    return align_tokens(table(spark, tables_dir, "documents"), tokenizer_file(TOKENIZER), tokenizer_file(PIECES))
