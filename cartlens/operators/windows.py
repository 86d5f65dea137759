"""Per-group transforms and running totals that stay parallel under skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.profiling import nan_to_null
from cartlens.storage import shared_dir


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def center_by_group(
    df: DataFrame, keys: list[str], value_col: str, out_col: str | None = None
) -> DataFrame:
    """Each value minus the mean of its group; every row is kept, NULL keys
    form a group.  NaN is treated as missing: skipped in the mean and NULL
    in the output, as a pandas group function returns it.

    Means come from a grouped aggregate (combined map-side) joined back on the
    keys, not from a window: a window would put all rows of a hot key into one
    task, while the join lets adaptive execution split a skewed key.
    """
    out_col = out_col or value_col
    types = {f.name: f.dataType for f in df.schema.fields}
    clean = nan_to_null(_q(value_col), types[value_col]).cast("double")
    means = df.groupBy(*[_q(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(
        F.avg(clean).alias("__mean")
    )
    on = [_q(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    joined = df.join(means, on=on, how="inner")
    return joined.select(
        *[_q(c) for c in df.columns if c != out_col],
        (clean - F.col("__mean")).alias(out_col),
    )


def running_total(
    df: DataFrame,
    order_cols: list[str],
    value_cols: list[str],
    partition_cols: list[str] | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Adds ``<prefix><v>``, the running sum of each value column in ascending
    order of ``order_cols`` within ``partition_cols``.  The order must be a
    total order (unique keys per partition) for the running sums to be
    well defined.

    A plain window would pull each partition into a single task.  Instead the
    rows are range-partitioned by partition and order columns and written once
    with the number of their range.  Each range is summed on its own, and the
    totals of the ranges before it are added back.  Only a partition value that
    crosses a border between ranges needs such an offset, so there are fewer
    offsets than ranges, however many partition values there are; that bound
    makes them safe to broadcast.
    """
    partition_cols = partition_cols or []
    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*[_q(c) for c in [*partition_cols, *order_cols]])
        .withColumn("__range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    by_partition = Window.partitionBy(*[_q(p) for p in partition_cols])
    before = by_partition.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*[_q(p) for p in partition_cols], "__range").agg(
        *[F.sum(_q(v)).alias(f"__tot{i}") for i, v in enumerate(value_cols)]
    )
    offsets = totals.select(
        *[_q(p).alias(f"__p{i}") for i, p in enumerate(partition_cols)],
        F.col("__range").alias("__r"),
        F.count(F.lit(1)).over(before).alias("__earlier"),
        *[F.sum(f"__tot{i}").over(before).alias(f"__off{i}") for i in range(len(value_cols))],
    ).where("__earlier > 0")

    within = (
        Window.partitionBy(*[_q(p) for p in partition_cols], "__range")
        .orderBy(*[_q(o) for o in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = ranged.select("*", *[F.sum(_q(v)).over(within).alias(f"__sum{i}") for i, v in enumerate(value_cols)])
    on = [_q(p).eqNullSafe(F.col(f"__p{i}")) for i, p in enumerate(partition_cols)]
    out = summed.join(F.broadcast(offsets), [*on, F.col("__range") == F.col("__r")], "left")
    return out.select(
        *[_q(c) for c in df.columns],
        *[
            F.coalesce(F.col(f"__sum{i}") + F.col(f"__off{i}"), F.col(f"__sum{i}"), F.col(f"__off{i}")).alias(
                f"{prefix}{v}"
            )
            for i, v in enumerate(value_cols)
        ],
    )


def numbered_values(df: DataFrame, value_col: str, order_by: list[str]) -> DataFrame:
    """``(position, <value_col>)``: a whole column as one list, numbered from 1 in
    ascending order of ``order_by``, then of the value.

    Repeated values are kept, NULL too.  Equal entries are counted before they are
    numbered by ranges, so neither the list nor any repeated entry has to fit in a
    task; ``position BETWEEN a AND b`` reads a page.
    """
    keys = [f"k{i}" for i in range(len(order_by))]
    counted = df.groupBy(*[_q(c).alias(k) for c, k in zip(order_by, keys)], _q(value_col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    last = running_total(counted, [*keys, "v"], ["n"])
    return last.select(F.explode(F.sequence(F.col("cum_n") - F.col("n") + 1, "cum_n")).alias("position"), F.col("v").alias(value_col))
