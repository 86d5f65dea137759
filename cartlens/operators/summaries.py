"""Distinct counts and quartiles of any range of days, from stored daily summaries.

Each day is kept as two sketches of bounded size, one of its distinct ids and one of
its values.  Sketches of several days merge into that of the whole range, which counts
or sums of daily results could not give, so no range needs the raw rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct counts are off by about 0.8% (one standard deviation), quartile ranks by less than 1%.
_ID_BITS, _VALUE_SIZE = 14, 400


def daily_summaries(df: DataFrame, day: Column, ids: Column, values: Column) -> DataFrame:
    """``(day, ids, values)``: one row per day with the sketches of its ids and
    values.  NULL ids, and NULL or NaN values, are left out of the sketches."""
    rows = df.select(day.alias("day"), ids.alias("id"), F.nanvl(values.cast("double"), F.lit(None)).alias("value"))
    return rows.groupBy("day").agg(
        F.hll_sketch_agg("id", _ID_BITS).alias("ids"), F.kll_sketch_agg_double("value", _VALUE_SIZE).alias("values")
    )


def summarize_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(first_day, last_day, n_ids, q1, q3)`` for each range of days in ``ranges``
    (``first_day``, ``last_day``, both included) with at least one stored day.
    The quartiles are values that occur; NULL where the range has none."""
    days = ranges.select("first_day", "last_day").distinct()
    days = days.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_double("values").alias("values")
    )
    some = F.kll_sketch_get_n_double("values") > 0
    q1, q3 = (F.when(some, F.kll_sketch_get_quantile_double("values", F.lit(p))) for p in (0.25, 0.75))
    return merged.select("first_day", "last_day", F.hll_sketch_estimate("ids").alias("n_ids"), q1.alias("q1"), q3.alias("q3"))
