"""Periods of equal share: the best of all splits, and days on which gaps made up for the test begin and end."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pytest

from cartlens.operators.periods import period_starts
from cartlens.plans import actions as A
from cartlens.sources.tables import SHOP_ACTION_COLUMNS


def plain_cost(rows, hits, starts):
    cost = 0.0
    for a, b in zip(starts, [*starts[1:], len(rows)]):
        n, m = sum(rows[a:b]), sum(hits[a:b])
        cost += 3 * math.log(sum(rows)) - 2 * sum(x * math.log(x / n) for x in (m, n - m) if x)
    return cost


@pytest.mark.parametrize("seed", range(6))
def test_no_other_split_costs_less(seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(1, 200, 9)
    hits = rng.binomial(rows, np.repeat(rng.choice([0, 0.05, 0.4, 1], 3), 3))
    splits = [[0, *(i for i in range(1, 9) if mask >> i & 1)] for mask in range(0, 512, 2)]
    costs = {tuple(starts): plain_cost(rows.tolist(), hits.tolist(), starts) for starts in splits}
    found = period_starts(rows, hits)
    assert costs[tuple(found)] <= min(costs.values()) + 1e-6


def test_faulty_release_is_found_and_quiet_columns_stay_silent(spark, tmp_path):
    first, rows = datetime.datetime(2026, 3, 1, 12, tzinfo=datetime.timezone.utc), []
    for day in range(30):
        for i in range(200):
            gap = i % 10 == 0 or (10 <= day < 17 and i % 3 == 0)
            rows.append((day * 200 + i, i, 5, "" if i % 50 == 0 else "pv", 1, first + datetime.timedelta(days=day), None if gap else "u"))
    schema = "action_id long, user_id long, item_id long, action_type string, create_time long, received_at timestamp, url string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/shop_actions.parquet")
    found = A.missing_share_periods(spark, str(tmp_path)).orderBy("first_day").collect()
    periods = {c: [(r["first_day"].isoformat(), r["last_day"].isoformat(), r["n_rows"]) for r in found if r["column_name"] == c] for c in SHOP_ACTION_COLUMNS}
    assert periods.pop("url") == [("2026-03-01", "2026-03-10", 2000), ("2026-03-11", "2026-03-17", 1400), ("2026-03-18", "2026-03-30", 2600)]
    assert set(map(tuple, periods.values())) == {(("2026-03-01", "2026-03-30", 6000),)}


def test_periods_cover_every_row(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    total = duckdb.sql(f"SELECT count(*), count(*) FILTER (url IS NULL OR url = '') FROM '{data_dir}/shop_actions.parquet'").fetchall()[0]
    found = A.missing_share_periods(spark, data_dir).collect()
    for column in SHOP_ACTION_COLUMNS:
        assert sum(r["n_rows"] for r in found if r["column_name"] == column) == total[0]
    assert round(sum(r["n_rows"] * r["missing_share"] for r in found if r["column_name"] == "url")) == total[1]
