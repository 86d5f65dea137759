"""Property tests: operators against brute-force versions on random small
tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartlens.functions.text import token_overlap
from cartlens.operators.cleaning import dedup_except
from cartlens.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _disc(values, p):
    v = sorted(values)
    return v[max(1, math.ceil(p * len(v))) - 1]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 30)), min_size=1, max_size=60))
def test_exact_quantiles_match_sorted_ranks(spark, values):
    df = spark.createDataFrame([(x,) for x in values], "v long")
    got = exact_quantiles(df, ["v"]).first()
    present = [x for x in values if x is not None]
    if not present:
        assert got["q1"] is None and got["q3"] is None
    else:
        assert (got["q1"], got["q3"]) == (_disc(present, 0.25), _disc(present, 0.75))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", None]), st.integers(0, 2)), max_size=30))
def test_dedup_except_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "id long, a string, b long")
    once = dedup_except(df, ["id"])
    twice = dedup_except(once, ["id"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == len({(a, b) for _, a, b in rows})


@SETTINGS
@given(st.lists(st.tuples(st.text("ab,", max_size=6), st.text("ab,", max_size=6)), min_size=1, max_size=10))
def test_token_overlap_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "l string, r string")
    got = [r[0] for r in df.select(token_overlap("l", "r")).collect()]
    expected = [sum(1 for t in r.split(",") if t in set(l.split(","))) for l, r in pairs]
    assert got == expected
