"""The text-preparation operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.conversations import rendered_conversations
from cartlens.llm.decontamination import contaminations
from cartlens.llm.exact_dedup import exact_copies
from cartlens.llm.factorization import held_out
from cartlens.llm.hard_negatives import hard_negatives
from cartlens.llm.language_mixture import languages, learned_languages
from cartlens.llm.license_scan import license_labels
from cartlens.llm.near_dedup import near_duplicates
from cartlens.llm.nearest_vectors import nearest_vectors
from cartlens.llm.packing import packed_sequences
from cartlens.llm.quality import quality, quality_model
from cartlens.llm.ranked_search import ranked_documents
from cartlens.llm.token_counts import token_counts
from cartlens.llm.toxicity import toxicity, toxicity_model
from cartlens.sources.tables import read_table

#: File name of the tokenizer, in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document."""
    return license_labels(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each document's text stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences."""
    return packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 5, 0)
    labels = read_table(spark, data_dir, "labels").where(~out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity(docs.select("doc_id", "text"), toxicity_model(docs, labels))
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    labels = read_table(spark, data_dir, "labels").where(~out).select("doc_id", F.col("quality").alias("label"))
    scores = quality(docs.select("doc_id", "text"), quality_model(docs, labels))
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    found = languages(docs, learned_languages(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "lang_set")


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat conversations as training text, without snapshots of longer ones."""
    return rendered_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place of each."""
    return contaminations(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def vector_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def vector_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for each vector whose id is divisible by 50.

    Where an id is divisible by 7, the label first moves on by one, so that
    close vectors of different labels occur.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
