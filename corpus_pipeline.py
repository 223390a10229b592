"""Prepares a table of documents for training a language model, stage by stage.

Each stage takes the documents that the stage before it kept, and works on all of them.
Between stages the documents are written as Parquet, so a stage that fails can start
again from its input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundops.llm.bpe import BytePairEncoder
from fundops.llm.mixture import mix_sources
from fundops.llm.queries import language_detector, table, vocabulary_path, word_count
from fundops.llm.secrets import find_secrets, redacted
from fundops.llm.similar import one_of_each
from fundops.sources.store import checkpoint_root

#: A document whose best language has a smaller share of the likelihood is of no known language.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters (missing and empty texts too), and those that no known language explains."""
    return docs.where(language_detector(docs).predict("text").getField("score") >= LEAST_SCORE)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; documents without words all stay."""
    return one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; the documents stay, and a missing text stays missing."""
    given = docs.select(F.struct("*").alias("given"), "text")
    clean = find_secrets(given).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[changed.get(name, F.col("given")[name]).alias(name) for name in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, until the sources have their target weights.

    Documents without a source are a source of their own; every document stays at least once.
    """
    given = docs.select(F.struct("*").alias("given"), "doc_id", "source", "text")
    return mix_sources(given, "source", word_count("text"), ["doc_id", "text"], max_repeats=2.0).rows.select("given.*")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document; none for a missing or empty text."""
    return docs.select("doc_id", "lang", "source", BytePairEncoder(spark, vocabulary_path()).ids("text").alias("ids"))


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_secrets", without_secrets),
    ("mixed", mixed),
    ("encoded", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the encoded documents."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
