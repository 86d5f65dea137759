"""Ranges of days answered from stored summaries stay within their stated error."""

from __future__ import annotations

import math
import os

from cartlens.plans import actions as A

from tests.conftest import duckdb_for

EXACT = """
WITH a AS (SELECT DISTINCT ON (action_id) *, make_timestamp(create_time * 1000000)::DATE AS day FROM shop_actions),
days AS (SELECT DISTINCT day FROM a)
SELECT d.day, count(DISTINCT a.user_id),
       list(c.price ORDER BY c.price) FILTER (lower(trim(a.action_type, ' ')) = 'buy' AND c.price IS NOT NULL AND NOT isnan(c.price))
FROM days d JOIN a ON a.day BETWEEN d.day - 27 AND d.day LEFT JOIN item_catalog c ON c.item_id = a.item_id
GROUP BY d.day
"""


def test_rolling_summary_against_all_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = {r["last_day"]: r for r in A.rolling_shop_summary(spark, data_dir).collect()}
    exact = duckdb_for(data_dir).sql(EXACT).fetchall()
    assert len(found) == len(exact)
    for day, n_users, prices in exact:
        row = found[day]
        assert abs(row["n_users"] - n_users) <= max(1, 0.05 * n_users)
        if not prices:
            assert row["q1_price"] is None and row["q3_price"] is None
            continue
        for p, value in ((0.25, row["q1_price"]), (0.75, row["q3_price"])):
            ranks = [i for i, price in enumerate(prices, 1) if price == value]
            target, allowed = max(1, math.ceil(p * len(prices))), math.ceil(0.05 * len(prices))
            assert ranks and ranks[0] - allowed <= target <= ranks[-1] + allowed
