"""Odd combinations of usual values are found; the scores follow a plain simulation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cartlens.operators.isolation import oddness, usual_depth


def _plain_score(rows: np.ndarray, one: np.ndarray, repeats: int, rng: np.random.Generator) -> float:
    """Cuts around one row at a time, without trees."""
    size, total = min(256, len(rows)), 0.0
    for _ in range(repeats):
        left, depth = rows[rng.choice(len(rows), size, replace=False)], 0
        while depth < 8 and len(varying := np.flatnonzero(left.min(0) < left.max(0))):
            c = rng.choice(varying)
            cut = rng.uniform(left[:, c].min(), left[:, c].max())
            left, depth = left[(left[:, c] >= cut) == (one[c] >= cut)], depth + 1
        total += depth + float(usual_depth(np.array([len(left)]))[0])
    return 2 ** (-total / repeats / float(usual_depth(np.array([size]))[0]))


def test_scores_follow_the_definition_and_find_odd_pairs(spark):
    # Made up for the test: b follows a, but for one row whose values are usual by themselves.
    rng = np.random.default_rng(3)
    a = rng.normal(0, 1, 900)
    rows = np.column_stack([a, a + rng.normal(0, 0.05, 900)])
    rows[0] = (1.7, -1.7)
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(rows)], "id long, a double, b double")
    found = {r["id"]: r["score"] for r in oddness(df, ["a", "b"]).collect()}
    usual = [found[i] for i in range(1, 900) if abs(rows[i]).max() < 1.7]
    assert found[0] > np.quantile(usual, 0.99)
    for i in (0, 1, 2, int(a.argmax())):
        assert found[i] == pytest.approx(_plain_score(rows, rows[i], 400, rng), abs=0.05)


def test_missing_infinite_and_few_rows(spark):
    schema = "id long, a long, b float"
    rows = [(1, 5, 1.0), (2, None, 1.0), (3, 5, math.nan), (4, 5, math.inf), (5, 5, 1.0), (5, 5, 1.0)]
    found = sorted((tuple(r)[0], r["score"]) for r in oddness(spark.createDataFrame(rows, schema), ["a", "b"]).collect() if r["id"] not in (2, 3))
    assert len(found) == 4 and found[1][0] == 4 and found[1][1] > found[0][1] == found[2][1]
    missing = oddness(spark.createDataFrame(rows, schema), ["a", "b"]).where("id IN (2, 3)").collect()
    assert [r["score"] for r in missing] == [None, None]
    assert [r["score"] for r in oddness(spark.createDataFrame(rows[:3], schema), ["a", "b"]).collect()] == [None] * 3
    assert oddness(spark.createDataFrame([], schema), ["a", "b"]).count() == 0
