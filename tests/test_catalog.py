"""Catalog price fences: sketch quartiles within their rank error, fences
exactly consistent with them."""

from __future__ import annotations

import math
import os

from cartlens.plans import catalog
from tests.conftest import duckdb_for


def test_price_fences_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = catalog.approx_item_price_fences(spark, data_dir).first()
    prices = sorted(
        r[0] for r in duckdb_for(data_dir).execute("SELECT price FROM item_catalog WHERE price IS NOT NULL").fetchall()
    )
    n, slack = len(prices), math.ceil(0.05 * len(prices))
    for p, q in ((0.25, got["q1"]), (0.75, got["q3"])):
        k = max(1, math.ceil(p * n))
        ranks = [i + 1 for i, v in enumerate(prices) if v == q]
        assert ranks and min(abs(r - k) for r in ranks) <= slack
    iqr = got["q3"] - got["q1"]
    assert got["lower"] == got["q1"] - 1.5 * iqr
    assert got["upper"] == got["q3"] + 1.5 * iqr
