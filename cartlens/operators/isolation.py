"""Rows whose numbers are odd together, by an isolation forest.

Random cuts separate an odd row from a random sample sooner than a usual one.  The
trees are grown from a bounded random part of the table; every row is then scored in
the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartlens.workers import ship_package

#: Stands in for infinite values, so that differences stay finite.
_LARGEST = 1e300
_ROWS_AT_ONCE = 2048


def usual_depth(rows: np.ndarray) -> np.ndarray:
    """Average number of cuts that separate one of so many rows from the others."""
    rows = np.asarray(rows, np.int64)
    harmonic = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, max(2, rows.max(initial=1))))])
    return np.where(rows > 1, 2 * harmonic[np.maximum(rows, 1) - 1] - 2 * (rows - 1) / np.maximum(rows, 1), 0.0)


def grow(samples: np.ndarray, cuts: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trees of random cuts, all grown at once, level by level.

    ``samples`` is (trees, rows, columns).  Node i has the children 2i + 1 and 2i + 2.
    Returns, per tree and node, the column cut (-1 at an end), the value cut at, and
    the depth of rows that end there.
    """
    trees, size, width = samples.shape
    nodes = 2 ** (cuts + 1) - 1
    column, value, depth = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    rows, tree = samples.reshape(-1, width), np.repeat(np.arange(trees), size)
    at = np.zeros(len(rows), np.int64)
    for level in range(cuts + 1):
        order = np.argsort(tree * nodes + at, kind="stable")
        rows, tree, at = rows[order], tree[order], at[order]
        groups, start, member, count = np.unique(tree * nodes + at, return_index=True, return_inverse=True, return_counts=True)
        owner, node = groups // nodes, groups % nodes
        depth[owner, node] = level + usual_depth(count)
        if level == cuts:
            break
        low, high = np.minimum.reduceat(rows, start), np.maximum.reduceat(rows, start)
        chosen = np.where(low < high, rng.random(low.shape), -1.0).argmax(1)
        each = np.arange(len(groups))
        low, high = low[each, chosen], high[each, chosen]
        varies = low < high
        cut = np.maximum(high - rng.random(len(groups)) * (high - low), np.nextafter(low, np.inf))
        column[owner[varies], node[varies]], value[owner[varies], node[varies]] = chosen[varies], cut[varies]
        right = rows[np.arange(len(rows)), chosen[member]] >= cut[member]
        on = varies[member]
        rows, tree, at = rows[on], tree[on], (2 * at + 1 + right)[on]
        if not len(rows):
            break
    return column, value, depth


def mean_depth(rows: np.ndarray, column: np.ndarray, value: np.ndarray, depth: np.ndarray, cuts: int) -> np.ndarray:
    """Average depth over the trees at which each row ends."""
    trees = np.arange(len(column))
    at = np.zeros((len(rows), len(trees)), np.int64)
    for _ in range(cuts):
        chosen = column[trees, at]
        right = np.take_along_axis(rows, np.maximum(chosen, 0), 1) >= value[trees, at]
        at = np.where(chosen < 0, at, 2 * at + 1 + right)
    return depth[trees, at].mean(1)


def oddness(df: DataFrame, columns: list[str], out_col: str = "score", sample: int = 256, trees: int = 256, seed: int = 1) -> DataFrame:
    """Adds a score from 0 to 1, greater for rows that are odder in ``columns`` together.

    Each tree makes up to log2(``sample``) cuts through ``sample`` random rows (all, if
    there are fewer), drawn from a random part of about ``trees * sample`` rows that the
    driver holds, whatever the table's size.  Rows with a NULL or NaN in one of the
    columns take no part and get NULL, as does a single complete row.  The average over
    256 trees leaves a random error of about 0.01 in a score.
    """
    if out_col.lower() in {name.lower() for name in df.columns}:
        raise ValueError(f"the table already has a column {out_col}")
    spark = df.sparkSession
    numbers = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)) for c in columns]
    complete = df.select(*[c.alias(str(i)) for i, c in enumerate(numbers)]).dropna()
    share = trees * sample / max(1, complete.count())
    part = (complete.sample(share, seed) if share < 1 else complete).toPandas().to_numpy(float).clip(-_LARGEST, _LARGEST)
    if len(part) < 2:
        return df.withColumn(out_col, F.lit(None).cast("double"))
    rng = np.random.default_rng(seed)
    size, cuts = min(sample, len(part)), int(np.log2(sample))
    forest = grow(np.stack([part[rng.choice(len(part), size, replace=False)] for _ in range(trees)]), cuts, rng)
    usual = float(usual_depth(np.array([size]))[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                piece = batch.slice(start, _ROWS_AT_ONCE)
                rows = np.column_stack([piece[c].cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False) for c in columns])
                known = ~np.isnan(rows).any(1)
                depths = mean_depth(rows.clip(-_LARGEST, _LARGEST), *forest, cuts)
                scores = pa.array(2 ** (-depths / usual), mask=~known)
                yield pa.RecordBatch.from_arrays([*piece.columns, scores], [*piece.schema.names, out_col])

    ship_package(spark)
    return df.mapInArrow(score, StructType([*df.schema.fields, StructField(out_col, DoubleType())]))
