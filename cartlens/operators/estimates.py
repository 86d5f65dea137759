"""Missing numbers estimated from the other columns of their row.

The estimate of a column is a linear function of the others that keeps the sum of
absolute errors small, so impossible values in the table hardly move it.  It is found
by weighted least squares, repeated: every task adds up its rows' share of the normal
equations, and only those sums, whose number depends on the columns alone, are solved
on the driver.  Rows far from the last estimate weigh less in the next round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cartlens.operators.profiling import balanced_sum, nan_to_null
from cartlens.storage import new_run_dir, write_table
from cartlens.workers import ship_package

#: In quartile distances: the smallest error that still lowers a row's weight, and the change that ends the rounds.
_SMALLEST_ERROR, _STABLE = 0.02, 0.005


def _finite(value: Column) -> Column:
    """The value as double; NULL if it is missing, NaN or infinite."""
    value = value.cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def _quartiles(df: DataFrame, numbers: dict[str, Column]) -> dict[str, tuple[float, float]]:
    """Median and quartile distance (1 if there is none) of the columns that have values."""
    found = df.agg(*[F.percentile_approx(_finite(c), [0.25, 0.5, 0.75], 10000).alias(str(i)) for i, c in enumerate(numbers.values())]).first()
    return {name: (q[1], (q[2] - q[0]) or 1.0) for name, q in zip(numbers, found) if q}


def _levels(df: DataFrame, category: Column, most: int) -> list[str]:
    """The most frequent values of a category; the others count as none of them."""
    counted = df.groupBy(category.alias("level")).count().where("level IS NOT NULL")
    return [row["level"] for row in counted.orderBy(F.desc("count"), "level").limit(most).collect()]


def _fit(rows: DataFrame, usable: list[np.ndarray], rounds: int) -> np.ndarray:
    """Coefficients per target; ``rows`` has the features x and the targets y, and
    ``usable`` says which features each target may use."""
    targets, width = len(usable), len(usable[0])

    def equations(coefficients: np.ndarray):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((targets, width, width + 1))
            for batch in batches:
                x = batch["x"].flatten().to_numpy().reshape(-1, width)
                y = batch["y"].flatten().to_numpy(zero_copy_only=False).reshape(-1, targets)
                for i in range(targets):
                    known = np.isfinite(y[:, i])
                    a, b = x[known], y[known, i]
                    weights = 1 / np.maximum(np.abs(b - a @ coefficients[i]), _SMALLEST_ERROR)
                    sums[i] += (a * weights[:, None]).T @ np.column_stack([a, b])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "value"])

        return add_up

    coefficients = np.zeros((targets, width))
    for _ in range(rounds):
        total = np.zeros(targets * width * (width + 1))
        for cell, value in rows.mapInArrow(equations(coefficients), "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
            total[cell] = value
        before, coefficients = coefficients, np.zeros_like(coefficients)
        for i, sums in enumerate(total.reshape(targets, width, width + 1)):
            use = np.flatnonzero(usable[i])
            # The small addition keeps features that never vary, or repeat others, at zero.
            left = sums[np.ix_(use, use)] + np.eye(len(use)) * (1e-6 * sums[0, 0] + 1e-9)
            coefficients[i, use] = np.linalg.solve(left, sums[use, width])
        if np.abs(coefficients - before).max() < _STABLE:
            break
    return coefficients


def impute_by_prediction(
    df: DataFrame,
    targets: list[str],
    numbers: dict[str, Column] | None = None,
    categories: dict[str, Column] | None = None,
    levels: int = 10,
    rounds: int = 25,
) -> DataFrame:
    """Fills NULL and NaN cells of the number columns ``targets`` with estimates
    learned from all rows.

    An estimate uses the other targets, the further ``numbers``, and the ``levels``
    most frequent values of each of the ``categories``, given as expressions by name.
    Missing predictors count as the column's median, together with a sign that they
    are missing, so every row gets an estimate.  Estimates stay within two quartile
    distances of the median; whole-number columns get the nearest whole number.
    All other cells, the column types and the number of rows are unchanged.  A column
    without any finite value stays as it is.
    """
    spark = df.sparkSession
    types = {field.name: field.dataType for field in df.schema.fields}
    numbers = {c: F.col(f"`{c}`") for c in targets} | (numbers or {})
    spread = _quartiles(df, numbers)
    targets = [c for c in targets if c in spread]
    if not targets:
        return df
    scaled = {c: (_finite(numbers[c]) - F.lit(middle)) / F.lit(width) for c, (middle, width) in spread.items()}
    features, source = [F.lit(1.0)], [None]
    for c, value in scaled.items():
        features += [F.coalesce(F.greatest(F.lit(-2.0), F.least(F.lit(2.0), value)), F.lit(0.0)), value.isNull().cast("double")]
        source += [c, c]
    for c, value in (categories or {}).items():
        for level in _levels(df, value, levels):
            features.append(F.coalesce((value == F.lit(level)).cast("double"), F.lit(0.0)))
            source.append(c)

    ship_package(spark)
    learned_from = df.select(F.array(*features).alias("x"), F.array(*[scaled[c] for c in targets]).alias("y"))
    rows = write_table(learned_from, new_run_dir(spark, "estimates"))
    coefficients = _fit(rows, [np.array([name != c for name in source]) for c in targets], rounds)

    filled = {}
    for c, of_target in zip(targets, coefficients):
        estimate = balanced_sum([F.lit(float(k)) * feature for k, feature in zip(of_target, features)])
        middle, width = spread[c]
        value = F.lit(middle) + F.lit(width) * F.greatest(F.lit(-2.0), F.least(F.lit(2.0), estimate))
        if not isinstance(types[c], (FloatType, DoubleType)):
            value = F.round(value)
        filled[c] = F.coalesce(nan_to_null(F.col(f"`{c}`"), types[c]), value.cast(types[c]))
    return df.withColumns(filled)
