"""Searching large tables of vectors in parts.

A search first cuts the table into cells and decides, per query, which cells to
visit.  :func:`met` then brings each cell's vectors and visitors together in
groups of bounded size, whatever the sizes of the cells.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether the array column holds numbers, all of them finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Measures(NamedTuple):
    """Number of vectors of the table's most frequent dimension, and the greatest squared length of one."""

    dimension: int
    count: int
    longest: float


def measured(vectors: DataFrame, column: str) -> Measures:
    """Measures of finite vectors."""

    def measure(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column(0))
            for size in pc.unique(sizes).to_pylist():
                same = matrix(batch.column(0).filter(pc.equal(sizes, size)))
                yield pa.RecordBatch.from_pydict({"dimension": [size], "n": [len(same)], "longest": [float(np.einsum("ij,ij->i", same, same).max())]})

    found = vectors.select(column).mapInArrow(measure, "dimension long, n long, longest double")
    top = found.groupBy("dimension").agg(F.sum("n").alias("n"), F.max("longest").alias("longest")).orderBy(F.desc("n"), "dimension").first()
    return Measures(*top) if top else Measures(0, 0, 0.0)


def met(points: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str, page: int = 4096, block: int = 256) -> DataFrame:
    """The rows that `compare` returns for the points of each cell and the queries that visit it.

    `points` has the columns cell and row, a number that differs between rows;
    `queries` has query_id and cells, the list of cells to visit.  A large cell
    is compared in pages of about `page` points with blocks of about `block`
    queries.  The number of cells must be bounded, as their sizes are
    collected; both tables are read several times.
    """
    spark = points.sparkSession
    visits = queries.withColumn("cell", F.explode("cells")).drop("cells")
    pages = points.groupBy("cell").agg(F.ceil(F.count("*") / page).alias("pages"))
    layout = pages.join(visits.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("blocks")), "cell").toArrow()
    groups = pc.sum(pc.multiply(layout["pages"], layout["blocks"])).as_py() or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), groups // 16)
    layout = F.broadcast(spark.createDataFrame(layout))

    def number(upto: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(upto) - 1))

    keys = ["cell", "page", "block"]
    left = points.join(layout, "cell").withColumns({"page": F.pmod(F.xxhash64("row"), "pages"), "block": number("blocks")})
    right = visits.join(layout, "cell").withColumns({"block": F.pmod(F.xxhash64("query_id"), "blocks"), "page": number("pages")})
    # A fixed number of tasks: merging small partitions would leave the work to a few.
    left, right = (side.drop("pages", "blocks").repartition(tasks, *keys).groupBy(*keys) for side in (left, right))
    return left.cogroup(right).applyInArrow(lambda a, b: compare(a, b) if a.num_rows and b.num_rows else _empty(schema), schema)


def _empty(schema: str) -> pa.Table:
    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    return pa.table({name: pa.array([], types[kind]) for name, kind in (column.split() for column in schema.split(", "))})
