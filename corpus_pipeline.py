"""From raw documents to training sequences.

Each stage works on the documents that the one before it kept.  Its result is
written as Parquet and read again, so a lost executor never repeats earlier
stages.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.decontamination import decontaminated
from cartlens.llm.exact_dedup import exact_copies
from cartlens.llm.near_dedup import near_duplicates
from cartlens.llm.packing import packed_sequences
from cartlens.llm.queries import tokenizer_file
from cartlens.llm.selection import kept_by
from cartlens.llm.toxicity import toxicity, toxicity_model
from cartlens.sources.tables import read_table
from cartlens.storage import new_run_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.5."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity_model(read_table(spark, data_dir, "documents"), labels)
    score = "toxicity"
    while score in {name.lower() for name in docs.columns}:
        score += "_"
    return toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return kept_by(exact_copies, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return kept_by(near_duplicates, docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' place in training sequences."""
    return packed_sequences(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
