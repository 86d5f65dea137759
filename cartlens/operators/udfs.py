"""Running user-written Python inside a plan.

These are the only operators that leave the JVM.  Row functions run through
Arrow-batched Python UDFs; group functions receive each group whole as a
pandas DataFrame, so a group must fit in one Python worker's memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cartlens.workers import ship_package


def apply_scalar(
    df: DataFrame,
    out_col: str,
    fn: Callable[..., object],
    cols: list[str],
    return_type: DataType | str,
) -> DataFrame:
    """Adds ``out_col = fn(*cols)`` evaluated row by row in Python, with rows
    shipped to the Python workers in Arrow batches."""
    ship_package(df.sparkSession)
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out_col, udf(*[F.col(f"`{c}`") for c in cols]))


def apply_grouped(
    df: DataFrame,
    keys: list[str],
    fn: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Runs ``fn(pandas.DataFrame) -> pandas.DataFrame`` on every group of
    ``keys`` and returns the rows it produces, typed by ``schema``.

    The rows are hash-partitioned on the keys into a fixed number of
    partitions first.  Python time per row is far above the shuffle cost, and
    adaptive execution would otherwise coalesce a small shuffle into a few
    partitions and run every group's Python call in one task.  The grouping
    reuses this partitioning, so no second shuffle is added.
    """
    spark = df.sparkSession
    ship_package(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    cols = [F.col(f"`{k}`") for k in keys]
    return df.repartition(parts, *cols).groupBy(*cols).applyInPandas(fn, schema)
