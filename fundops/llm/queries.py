"""The operators of this package over whole tables of a folder, as jobs of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundops.llm.bpe import BytePairEncoder
from fundops.llm.divergence import source_divergence
from fundops.llm.language import LanguageDetector
from fundops.llm.lines import without_repeated_lines
from fundops.llm.mixture import mix_sources
from fundops.llm.multi_index import approximate_top
from fundops.llm.ngrams import score_texts
from fundops.llm.pivots import exact_top
from fundops.llm.quality import QualityModel
from fundops.llm.rows import fold
from fundops.llm.secrets import find_secrets, listed
from fundops.llm.shards import deal_into_shards
from fundops.llm.similar import similar_components
from fundops.llm.vectors import usable
from fundops.llm.whitening import whiten

#: The vocabulary for encoding: a file in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of near copies: five-word shingles, Jaccard similarity 0.8 or more."""
    return similar_components(table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard (0 to 7) and slot after a reproducible global shuffle."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.when(F.col("text").isNull(), 0).otherwise(F.octet_length("text")) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    dealt = deal_into_shards(docs, ["doc_id", "text_crc32", "size"], shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def word_count(text: str):
    """Words of a text: runs of characters other than white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, none more than twice as often as the largest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, "source", word_count("text"), ["doc_id", "text"], max_repeats=2.0)
    return mixed.rows.select("doc_id", "source", "epoch", "position", "weight")


def language_detector(docs: DataFrame) -> LanguageDetector:
    """A detector fitted on two thirds of the documents, so that the last third can test it."""
    return LanguageDetector.fit(docs.where(fold("doc_id", 3) != 1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, and whether the document was held out of the fit."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), language_detector(docs).predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, and whether its label was held out of the fit."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = QualityModel.fit(docs, labels.where(fold("doc_id", 4) != 2))
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of the text decoded from them."""
    encoder = BytePairEncoder(spark, vocabulary_path())
    docs = table(spark, data_dir, "documents").select("doc_id", encoder.digests("text").alias("x"))
    return docs.select("doc_id", "x.n_tokens", "x.ids_sha256", "x.decoded_sha256")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: counts of the known forms, a digest of their places, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda x: x["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every 50th vector, in 256ths rounded down."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256))
    finite = ~F.exists(F.col("embedding"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = usable(table(spark, data_dir, "embeddings").where(finite), "vec_id", steps)
    return exact_top(rows, F.col("vec_id") % 50 == 0, k=5).withColumn("score", F.col("score").cast("long"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty largest inner products of every 20th vector."""
    rows = usable(table(spark, data_dir, "embeddings"), "vec_id", F.col("embedding"), zero=False)
    return approximate_top(rows, F.col("vec_id") % 20 == 0, k=20)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a model of the other nine tenths' n-grams, and under single words."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 10) != 0).alias("learn"))
    return score_texts(docs).withColumn("held_out", ~F.col("learn")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 32 uncorrelated components of every vector, in 64ths rounded down; a million is added to keep entries positive."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 64) + 1_000_000)
    return whiten(table(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector")), components=32)


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language, and its most overused terms."""
    return source_divergence(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's lines, how many of them earlier documents have, and a digest of the rest."""
    rows = without_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
