"""Periods in which a share stays the same, and so the days on which it changed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.workers import ship_package


def period_starts(rows: np.ndarray, hits: np.ndarray) -> list[int]:
    """The days, by their places, that begin a period in the best split of successive days.

    A period's cost is minus twice the log-likelihood of its share, plus three
    times the logarithm of all rows, so that a split must be worth its
    parameters.  All splits are considered; of equally good ones, the one with
    fewer periods counts.
    """
    upto, hit_upto = (np.concatenate([[0], np.cumsum(x)]).astype(np.float64) for x in (rows, hits))
    price = 3 * np.log(upto[-1])
    best, periods, start_of = np.zeros(len(rows) + 1), np.zeros(len(rows) + 1, np.int64), np.zeros(len(rows) + 1, np.int64)
    for end in range(1, len(rows) + 1):
        n, m = upto[end] - upto[:end], hit_upto[end] - hit_upto[:end]
        with np.errstate(divide="ignore", invalid="ignore"):
            fit = np.where(m > 0, m * np.log(m / n), 0) + np.where(m < n, (n - m) * np.log((n - m) / n), 0)
        total = best[:end] + price - 2 * fit
        good = np.flatnonzero(total <= total.min() + 1e-9 * (1 + abs(total.min())))
        start_of[end] = start = good[np.argmin(periods[good])]
        best[end], periods[end] = total[start], periods[start] + 1
    starts, end = [], len(rows)
    while end:
        end = int(start_of[end])
        starts.append(end)
    return starts[::-1]


def share_periods(daily: DataFrame) -> DataFrame:
    """``(column_name, first_day, last_day, n_rows, share)`` of each period.

    ``daily`` has column_name, day, n_rows and hits, one row per column and day;
    the days of one column are handled by one task.
    """
    ship_package(daily.sparkSession)

    def split(days: pa.Table) -> pa.Table:
        days = days.sort_by("day")
        rows, hits = days["n_rows"].to_numpy(), days["hits"].to_numpy()
        starts = period_starts(rows, hits)
        n, m = np.add.reduceat(rows, starts), np.add.reduceat(hits, starts)
        ends = [*(start - 1 for start in starts[1:]), len(rows) - 1]
        return pa.table({"column_name": days["column_name"].take(starts), "first_day": days["day"].take(starts), "last_day": days["day"].take(ends), "n_rows": n, "share": m / n})

    columns = daily.select("column_name", "day", F.col("n_rows").cast("long"), F.col("hits").cast("long"))
    return columns.groupBy("column_name").applyInArrow(split, "column_name string, first_day date, last_day date, n_rows long, share double")
