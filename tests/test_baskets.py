"""Items bought together, against pairs counted one by one."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlens.operators import baskets


@pytest.mark.parametrize("block_items,chunk_purchases", [(1024, 10**6), (4, 50)])
def test_partners_equal_counted_pairs(spark, monkeypatch, block_items, chunk_purchases):
    monkeypatch.setattr(baskets, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(baskets, "CHUNK_PURCHASES", chunk_purchases)
    rng = np.random.default_rng(3)
    rows = [(int(u), int(i)) for u, i in zip(rng.integers(0, 40, 300), rng.integers(0, 30, 300))]
    rows += [(99, i) for i in range(30)] + [(100, 500), (None, 1), (1, None)]  # a shopper who buys everything, a lone item
    pairs = Counter()
    for user in {u for u, _ in rows if u is not None}:
        pairs.update(itertools.permutations({i for u, i in rows if u == user and i is not None}, 2))
    expected = set()
    for item in range(30):
        partners = sorted((-n, other) for (one, other), n in pairs.items() if one == item)[:3]
        expected |= {(item, rank, other, -n) for rank, (n, other) in enumerate(partners, 1)}
    found = baskets.bought_together(spark.createDataFrame(rows, "user_id long, item_id long"), 3).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_no_purchases(spark):
    assert baskets.bought_together(spark.createDataFrame([], "user_id long, item_id long")).count() == 0


def test_only_the_best_partners_leave_a_task():
    """A shopper who buys the whole catalog makes every pair of items; few of them matter."""
    low, high = np.triu_indices(200, 1)
    best = baskets._best_partners(pa.table({"low": low, "high": high, "n": np.where(low + high == 150, 2, 1)}), 3)
    assert best.num_rows == 600
    rows = [row for row in zip(*(best[name].to_pylist() for name in best.column_names)) if row[0] in (50, 199)]
    assert rows == [(50, 100, 2), (50, 0, 1), (50, 1, 1), (199, 0, 1), (199, 1, 1), (199, 2, 1)]
