"""Taking documents out of a corpus by decisions on their ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.storage import new_run_dir, write_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `dropped`.

    Rows with a NULL doc_id cannot be named by a decision and stay.
    """
    ids = dropped.select(F.col("doc_id").alias("_dropped")).where("_dropped IS NOT NULL").distinct()
    return docs.join(ids, docs["doc_id"] == ids["_dropped"], "left_anti")


def kept_by(decision: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `decision` keeps.

    `decision` takes a table of doc_id and text and returns one with doc_id and
    kept.  Rows that repeat both doc_id and text count as one document.  Where
    different texts share a doc_id, each is decided on by itself, under a number
    above all ids.  Rows with a NULL doc_id all stay.
    """
    number = "_number"
    while number in {name.lower() for name in docs.columns}:
        number += "_"
    ids = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    repeated = ids.where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return without(docs, decision(docs.select("doc_id", "text")).where("NOT kept"))
    above = ids.agg(F.max("doc_id")).first()[0] + 1
    again = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    folder = new_run_dir(docs.sparkSession, "repeated-ids")
    again = write_table(again.withColumn(number, F.monotonically_increasing_id() + above), folder)
    every = without(docs, repeated).withColumn(number, F.col("doc_id")).unionByName(again)
    dropped = decision(every.select(F.col(number).alias("doc_id"), "text")).where("NOT kept").select(F.col("doc_id").alias("_dropped"))
    dropped = dropped.where("_dropped IS NOT NULL").distinct()
    return every.join(dropped, every[number] == dropped["_dropped"], "left_anti").select(*docs.columns)
