"""Quartiles, Tukey fences and outlier flags.

Two quantile flavours:

* :func:`approx_quantiles` uses Spark's mergeable quantile sketch
  (``percentile_approx``).  One pass, bounded memory, a rank error of at most
  ``relative_error * n``.  Results may differ with partitioning.
* :func:`exact_quantiles` returns ``v_k`` with ``k = max(1, ceil(p * n))`` over
  the sorted non-NULL values, always a value present in the column.  It counts
  each distinct value (combined map-side) into a histogram written once, then
  finds the value whose running count first reaches ``k`` with
  :func:`running_total`, which works range by range, so no task ever holds a
  whole column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cartlens.operators.profiling import nan_to_null
from cartlens.operators.windows import running_total
from cartlens.storage import shared_dir


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _prob_name(p: float) -> str:
    return {0.25: "q1", 0.5: "median", 0.75: "q3"}.get(p, f"p{round(p * 100):02d}")


def _column_list(df: DataFrame, cols: list[str]) -> DataFrame:
    """A tiny ``(column_name, ordinal)`` table, one row per column."""
    names = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ordinal")) for i, c in enumerate(cols)]
    )
    return df.sparkSession.range(1).select(F.inline(names))


def long_values(df: DataFrame, cols: list[str], id_cols: list[str] | None = None) -> DataFrame:
    """``(ids..., column_name, ordinal, value)``: one row per cell of ``cols``
    (NaN as NULL), read in a single scan.  Values are bigint if all of ``cols``
    are whole numbers, so that large ones stay exact, else double."""
    types = {f.name: f.dataType for f in df.schema.fields}
    value_type = "long" if all(isinstance(types[c], IntegralType) for c in cols) else "double"
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("ordinal"),
                nan_to_null(_q(c), types[c]).cast(value_type).alias("value"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return df.select(*[_q(c) for c in (id_cols or [])], F.inline(cells))


def approx_quantiles(
    df: DataFrame,
    cols: list[str],
    probs: tuple[float, ...] = (0.25, 0.75),
    relative_error: float = 0.05,
) -> DataFrame:
    """``(column_name, q1, q3)`` (names follow ``probs``) from one aggregate
    holding one sketch per column."""
    if not 0 < relative_error <= 1:
        raise ValueError("relative_error must be in (0, 1]")
    accuracy = math.ceil(1 / relative_error)
    types = {f.name: f.dataType for f in df.schema.fields}
    parr = F.array(*[F.lit(p) for p in probs])
    aggs = [
        F.percentile_approx(nan_to_null(_q(c), types[c]).cast("double"), parr, accuracy).alias(f"s{i}")
        for i, c in enumerate(cols)
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"s{i}")[j].alias(_prob_name(p)) for j, p in enumerate(probs)],
            )
            for i, c in enumerate(cols)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def exact_quantiles(
    df: DataFrame,
    cols: list[str],
    probs: tuple[float, ...] = (0.25, 0.75),
) -> DataFrame:
    """``(column_name, q1, q3)``: ``v_k`` with ``k = max(1, ceil(p * n))``
    over the sorted non-NULL values of each column; NULL for a column with no
    values.  Rows come out in the order of ``cols``."""
    cells = long_values(df, cols).where(F.col("value").isNotNull())
    # The histogram (one row per distinct value) is written once: the running
    # counts and the column sizes both read it, so the input is scanned a
    # single time.
    shared_dir(df.sparkSession)
    hist = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")).checkpoint(eager=True)
    cum = running_total(hist, ["value"], ["cnt"], partition_cols=["column_name"])
    sizes = hist.groupBy("column_name").agg(F.sum("cnt").alias("n"))
    picked = cum.join(sizes, "column_name")
    aggs = []
    for p in probs:
        k = F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("n")))
        hit = (F.col("cum_cnt") - F.col("cnt") < k) & (k <= F.col("cum_cnt"))
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(_prob_name(p)))
    found = picked.groupBy("column_name").agg(*aggs)
    return (
        _column_list(df, cols)
        .join(found, "column_name", "left")
        .orderBy("ordinal")
        .drop("ordinal")
    )


def quartiles(df: DataFrame, cols: list[str], relative_error: float = 0.05) -> DataFrame:
    """``(column_name, q1, q3)``: sketch quartiles at ``relative_error``, or
    exact quartiles when it is 0."""
    if relative_error == 0:
        return exact_quantiles(df, cols)
    return approx_quantiles(df, cols, relative_error=relative_error)


def iqr_bounds(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Adds Tukey fences ``lower = q1 - k * iqr`` and ``upper = q3 + k * iqr``
    to a ``(column_name, q1, q3)`` table.  Fences are doubles: those of large
    whole numbers may lie beyond 64 bits."""
    iqr = F.col("q3").cast("double") - F.col("q1").cast("double")
    return quartiles.withColumns(
        {"lower": F.col("q1") - F.lit(k) * iqr, "upper": F.col("q3") + F.lit(k) * iqr}
    )


def _fences_struct(bounds: DataFrame, cols: list[str]) -> Column:
    """The fences of every column as one struct-valued scalar subquery, so the
    bound table (one row per column) is evaluated once and used as a
    constant."""
    one_row = bounds.agg(
        *[
            F.max(F.when(F.col("column_name") == c, F.col(side))).alias(f"{i}_{side}")
            for i, c in enumerate(cols)
            for side in ("lower", "upper")
        ]
    )
    return one_row.select(F.struct(*one_row.columns)).scalar()


def outlier_flags(
    df: DataFrame, bounds: DataFrame, cols: list[str], keep: list[str] | None = None
) -> DataFrame:
    """Adds ``<c>_outlier`` for each of ``cols``: true strictly outside the
    fences in ``bounds`` (``column_name, lower, upper``), false inside or on
    them, NULL for a NULL value.  Keeps the columns in ``keep`` (default: all
    of ``df``) and every row."""
    keep = keep if keep is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    fenced = df.withColumn("__fences", _fences_struct(bounds, cols))
    flags = []
    for i, c in enumerate(cols):
        v = nan_to_null(_q(c), types[c]).cast("double")
        lo, hi = F.col(f"__fences.`{i}_lower`"), F.col(f"__fences.`{i}_upper`")
        flags.append((~v.between(lo, hi)).alias(f"{c}_outlier"))
    return fenced.select(*[_q(c) for c in keep], *flags)


def outlier_values(
    df: DataFrame, bounds: DataFrame, cols: list[str], id_cols: list[str]
) -> DataFrame:
    """``(ids..., column_name, value)``: one row per cell strictly outside its
    fences, read in a single scan of ``df``; NULL cells never appear."""
    cells = long_values(df, cols, id_cols).withColumn("__fences", _fences_struct(bounds, cols))
    lo = F.element_at(
        F.array(*[F.col(f"__fences.`{i}_lower`") for i in range(len(cols))]), F.col("ordinal") + 1
    )
    hi = F.element_at(
        F.array(*[F.col(f"__fences.`{i}_upper`") for i in range(len(cols))]), F.col("ordinal") + 1
    )
    out = cells.where((F.col("value") < lo) | (F.col("value") > hi))
    return out.select(*[_q(c) for c in id_cols], "column_name", "value")


def attach_flags(df: DataFrame, flags: DataFrame, on: str) -> DataFrame:
    """Inner equi-join of rows to a flag table on ``on``; the key appears
    once.  A repeated key multiplies rows and a NULL key finds no partner,
    as an equi-join does."""
    return df.join(flags, on=on, how="inner")
