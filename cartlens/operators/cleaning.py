"""Cleaning: dropping columns and sparse rows, imputation, de-duplication and
surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from cartlens.operators.profiling import balanced_sum, nan_to_null

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def drop_features(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every column except ``cols``, in the original order."""
    return df.drop(*cols)


def present_count(df: DataFrame, nan_is_missing: bool = True) -> Column:
    """Number of present cells of a row: NULL (and, by default, floating
    NaN) is missing; empty strings and spaces are present."""
    flags = []
    for field in df.schema.fields:
        c = _q(field.name)
        ok = c.isNotNull()
        if nan_is_missing and isinstance(field.dataType, (FloatType, DoubleType)):
            ok = ok & ~F.isnan(c)
        flags.append(ok.cast("int"))
    return balanced_sum(flags) if flags else F.lit(0)


def drop_sparse_rows(df: DataFrame, min_present: int = 3, nan_is_missing: bool = True) -> DataFrame:
    """Rows with at least ``min_present`` present cells; NULL (and, by
    default, floating NaN) is missing, empty strings are present."""
    return df.where(present_count(df, nan_is_missing) >= F.lit(min_present))


def column_means(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row of column means over non-NULL, non-NaN values (NULL when a
    column has none); single-precision inputs are averaged in double."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.agg(
        *[F.avg(nan_to_null(_q(c), types[c]).cast("double")).alias(c) for c in cols]
    )


def _fill_value(mean: Column, data_type) -> Column:
    """The mean in the column's own type: integral columns truncate toward
    zero, single-precision columns round to float."""
    if isinstance(data_type, _INTEGRAL):
        return F.when(mean.isNotNull(), mean.cast(data_type))
    if isinstance(data_type, (FloatType, DoubleType, DecimalType)):
        return mean.cast(data_type)
    raise TypeError(f"cannot impute a mean into {data_type.simpleString()}")


def impute_missing(
    df: DataFrame,
    mean_cols: list[str],
    constants: dict[str, object] | None = None,
    means: DataFrame | None = None,
) -> DataFrame:
    """Fill NULL cells of ``mean_cols`` with the column mean (taken from
    ``means``, one row, or computed over ``df``) and NULL cells of other
    columns with ``constants``.  Column types and every non-NULL value are
    kept.

    The means are one aggregated row, evaluated once as a scalar subquery and
    used as a constant by every task; no join is involved.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    means = means if means is not None else column_means(df, mean_cols)
    filled = {}
    for c in mean_cols:
        mean = means.select(F.col(f"`{c}`").cast("double")).scalar()
        filled[c] = F.coalesce(_q(c), _fill_value(mean, types[c]))
    for c, value in (constants or {}).items():
        filled[c] = F.coalesce(_q(c), F.lit(value).cast(types[c]))
    return df.withColumns(filled).select(*[_q(c) for c in df.columns])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows; two NULLs in a column are equal.

    Planned as an aggregate over all columns with a map-side partial step, so
    many copies of one row collapse before the shuffle.
    """
    return df.dropDuplicates()


def dedup_except(df: DataFrame, ignore: list[str]) -> DataFrame:
    """One row per combination of the columns other than ``ignore``, keeping
    the smallest ``ignore`` values (compared as a struct, in order).

    ``min`` is combined map-side, so a large group of copies is reduced in the
    tasks that read it rather than in the one task that owns its key.
    """
    rest = [c for c in df.columns if c not in set(ignore)]
    if len(ignore) == 1:  # a plain minimum keeps the hash aggregate
        out = df.groupBy(*[_q(c) for c in rest]).agg(F.min(_q(ignore[0])).alias(ignore[0]))
        return out.select(*[_q(c) for c in df.columns])
    kept = F.min(F.struct(*[_q(c) for c in ignore])).alias("__kept")
    out = df.groupBy(*[_q(c) for c in rest]).agg(kept)
    return out.select(
        *[F.col(f"__kept.`{c}`").alias(c) if c in ignore else _q(c) for c in df.columns]
    )


def add_surrogate_id(df: DataFrame, name: str = "new_id") -> DataFrame:
    """Adds a unique, non-NULL 64-bit id; values are not consecutive and
    depend on partitioning.  No row is removed."""
    return df.withColumn(name, F.monotonically_increasing_id())
