"""Keys and dependencies equal those found by grouping the rows for every set of columns."""

from __future__ import annotations

import math
import os
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartlens.operators import dependencies
from cartlens.operators.dependencies import keys_and_dependencies
from cartlens.plans import profiles as P


def plain_search(names, rows):
    rows = {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in rows}
    n = {}
    for size in range(len(names) + 1):
        for chosen in combinations(range(len(names)), size):
            n[chosen] = len({tuple(row[i] for i in chosen) for row in rows})
    holds = [(c, None) for c in n if n[c] == len(rows)]
    holds += [(c, i) for c in n for i in range(len(names)) if i not in c and n[c] == n[tuple(sorted((*c, i)))]]
    minimal = [(c, goal) for c, goal in holds if not any(goal == other and set(s) < set(c) for s, other in holds)]
    return {(",".join(names[i] for i in c), None if goal is None else names[goal]) for c, goal in minimal}


@pytest.mark.parametrize("sample_rows", [5, 20_000])
def test_small_tables(spark, sample_rows):
    rng = np.random.default_rng(1)
    rows = [(int(a), None if a == 2 else f"s{a // 2}", [0.0, -0.0, math.nan, 1.5][int(b)], None if b else "x", 7) for a, b in rng.integers(0, 4, (30, 2))]
    rows += [(9, None, 1.5, "y", 7), (9, "y", 1.5, None, 7)]
    df = spark.createDataFrame(rows, "a long, b string, `c.d` double, e string, f int")
    found = keys_and_dependencies(df, sample_rows)
    assert len(found) == len(set(found)) and set(found) == plain_search(df.columns, rows)


def test_rows_with_a_value_of_their_own_are_not_compared(spark, monkeypatch):
    """Only rows 0 to 5 share an id, a size or both with another row; NULLs and NaNs are shared too."""
    ids, sizes = [None, None, 2, 2, 4, 5, *range(6, 60)], [0.5, 1.5, 2.5, 2.5, math.nan, math.nan, *map(float, range(6, 60))]
    rows = [(a, b, i % 3, i % 2) for i, (a, b) in enumerate(zip(ids, sizes))]
    df = spark.createDataFrame(rows, "id long, `s.ize` double, c int, d int")
    compared, combinations_of = [], dependencies._combinations

    def counting(table, sets):
        compared.append(table.count())
        return combinations_of(table, sets)

    monkeypatch.setattr(dependencies, "_combinations", counting)
    for sample_rows in (5, 20_000):
        assert set(keys_and_dependencies(df, sample_rows)) == plain_search(df.columns, rows)
    assert 6 in compared and set(compared) <= {6, 60}


def test_tables_of_no_and_one_row(spark):
    df = spark.createDataFrame([(1, None)], "a long, b string")
    for table in (df, df.union(df), df.limit(0)):
        assert set(keys_and_dependencies(table)) == {("", None), ("", "a"), ("", "b")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_and_catalog(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = set()
    for name in ("shoppers", "item_catalog"):
        table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
        want |= {(name, *one) for one in plain_search(table.column_names, zip(*(c.to_pylist() for c in table.columns)))}
    found = list(map(tuple, P.table_keys_and_dependencies(spark, data_dir).collect()))
    assert len(found) == len(want) and set(found) == want
