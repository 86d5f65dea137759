"""Exact de-duplication by a tree merge of digest runs.

Each scan partition is a run of text digests.  In every round the runs of
`fan_in` neighbours are merged and keep, per digest, the best copy seen so
far.  The last round leaves one winner per text.  Winners then travel back
down the same tree, so that no step ever brings more than `fan_in` rows, or
one partition's copies, of a text together, however often it is repeated.
Only digests move; the texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.storage import new_run_dir, write_table

#: White space that does not tell texts apart.
IGNORED = r"[\x20\x09-\x0D]+"


def normalized_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), IGNORED, "")


def exact_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per row of `docs`, saying which copy of its text stays.

    Texts are equal when they are identical without ASCII white space; NULL
    counts as empty.  The copy with the most characters stays, then the one
    with the smallest doc_id (NULL last), then the first of repeated rows.

    Columns: doc_id, keep_id (doc_id of the copy that stays), group_size, kept
    and text_sha256 (of the text without white space).
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact-copies")
    plain = normalized_text(F.col("text"))
    rows = write_table(
        docs.select("doc_id", plain.alias("plain"), F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars")).select(
            "doc_id",
            F.spark_partition_id().cast("long").alias("run"),
            F.monotonically_increasing_id().alias("row_id"),
            "n_chars",
            F.unhex(F.sha2("plain", 256)).alias("digest"),
            # A second, independent hash: equal digests of different texts would stay apart.
            F.xxhash64("plain").alias("proof"),
        ),
        f"{folder}/rows",
    )
    text = ["digest", "proof"]
    # The greatest of these is the copy that stays; ~x reverses the order of ids.
    copy = F.struct(
        "n_chars",
        F.bitwise_not("doc_id").alias("id_order"),
        F.bitwise_not("row_id").alias("row_order"),
    )
    runs = rows.agg(F.max("run")).first()[0] or 0
    merged = rows.groupBy("run", *text).agg(F.max(copy).alias("best"), F.count("*").alias("size"))
    levels = [write_table(merged, f"{folder}/level-0")]
    while runs:
        runs //= fan_in
        merged = (
            levels[-1]
            .groupBy(F.floor(F.col("run") / fan_in).alias("run"), *text)
            .agg(F.max("best").alias("best"), F.sum("size").alias("size"))
        )
        levels.append(write_table(merged, f"{folder}/level-{len(levels)}"))

    winners = levels.pop()
    while levels:
        below = levels.pop().select("run", *text, F.floor(F.col("run") / fan_in).alias("parent"))
        winners = below.join(winners.withColumnRenamed("run", "parent"), ["parent", *text]).drop("parent")
    return rows.join(winners, ["run", *text]).select(
        "doc_id",
        F.bitwise_not("best.id_order").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.bitwise_not("best.row_order") == F.col("row_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
