"""Token counts of documents without producing their token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.pieces import PieceCounts
from cartlens.workers import ship_package


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has more than `limit` tokens.

    The tokens of each distinct piece of text are counted once per task; a
    text's count is the sum over its pieces.  Counts equal the tokenizer's own,
    without special tokens added.  NULL counts as empty, with 0 tokens; a
    repeated row is counted again.

    Columns: doc_id, n_bytes, n_tokens, over_limit.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceCounts(tokenizer_file)
        for batch in batches:
            counts = np.fromiter((table.count(text.as_py()) for text in batch.column("text")), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    counted = read.mapInArrow(count, f"doc_id {doc_id}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
