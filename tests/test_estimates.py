"""Missing numbers are estimated from the other columns better than by one constant."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cartlens.operators.estimates import impute_by_prediction
from cartlens.plans import profiles as P


@pytest.mark.parametrize("column, most", [("height", 1.0), ("weight", 1.0), ("age", 1.05)])
def test_hidden_cells_against_the_median(spark, data_root, tmp_path, column, most):
    table = pq.read_table(os.path.join(data_root, "sf0.1", "shoppers.parquet"))
    values = table[column].to_pandas().to_numpy(float)
    hidden = ~np.isnan(values) & (np.random.default_rng(5).random(len(values)) < 0.1)
    kept = pc.if_else(pa.array(hidden), pa.scalar(None, table.schema.field(column).type), table[column])
    at = table.schema.get_field_index(column)
    table = table.set_column(at, column, kept)
    # The row's number stands in for the id, which no estimate uses.
    table = table.set_column(0, "user_id", pa.array(range(len(table)), pa.int64()))
    pq.write_table(table, f"{tmp_path}/shoppers.parquet")
    out = P.impute_profiles_by_prediction(spark, str(tmp_path)).toPandas().set_index("user_id").sort_index()
    assert len(out) == len(table) and out[column].notna().all()
    known = kept.to_pandas().to_numpy(float)
    same = ~np.isnan(known)
    assert (out[column].to_numpy(float)[same] == known[same]).all()
    error = np.abs(out[column].to_numpy(float) - values)[hidden].mean()
    constant = np.abs(np.nanmedian(known) - values)[hidden].mean()
    assert error < most * constant


def test_exact_relation_despite_impossible_values(spark):
    # Made up for the test: b is 3a + 10 for kind x and 3a for kind y, but for a few wild values.
    rows = [(a, 3.0 * a + (10 if a % 2 else 0), "x" if a % 2 else "y", i) for i, a in enumerate(list(range(40)) * 5)]
    rows[7] = (7, 1e9, "x", 7)
    rows[8] = (8, math.inf, "y", 8)
    rows += [(21, None, "x", 1000), (20, math.nan, "y", 1001), (None, None, None, 1002)]
    df = spark.createDataFrame(rows, "`a.n` long, b double, kind string, `row` long").repartition(5)
    out = {r["row"]: r for r in impute_by_prediction(df, ["a.n", "b"], categories={"kind": df["kind"]}).collect()}
    assert out[1000]["b"] == pytest.approx(73, abs=1.5)
    assert out[1001]["b"] == pytest.approx(60, abs=1.5)
    assert out[1002]["a.n"] is not None and math.isfinite(out[1002]["b"])
    assert out[7]["b"] == 1e9 and out[8]["b"] == math.inf and len(out) == len(rows)


def test_empty_columns_and_tables_stay(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, None, None)], "id long, a long, b double")
    assert [tuple(r) for r in impute_by_prediction(df, ["a", "b"]).orderBy("id").collect()] == [(1, None, 2.0), (2, None, 2.0)]
    assert impute_by_prediction(df.limit(0), ["a", "b"]).count() == 0
