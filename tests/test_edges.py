"""Odd schemas and empty inputs: names with dots and spaces, tables with no
rows, and all-NULL columns."""

from __future__ import annotations

from cartlens.operators.cleaning import dedup_except, drop_sparse_rows, impute_missing
from cartlens.operators.profiling import (
    describe_columns,
    distinct_count_except,
    duplicate_audit,
    missing_ranking,
    missing_ratio,
    pearson_corr,
    row_missing_count,
)
from cartlens.operators.quantiles import approx_quantiles, exact_quantiles, iqr_bounds, outlier_flags
from cartlens.operators.windows import center_by_group

ODD_SCHEMA = "`user.id` long, `first name` string, `w.kg` double"
ODD_ROWS = [(1, "a", 1.0), (2, None, None), (2, "", 3.0), (3, "a", 1.0), (1, "a", 1.0)]


def test_names_with_dots_and_spaces(spark):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    ranking = {r["column_name"]: r["n_missing"] for r in missing_ranking(df).collect()}
    assert ranking == {"user.id": 0, "first name": 2, "w.kg": 1}
    assert [round(x, 9) for x in missing_ratio(df).first()] == [0.0, 0.2, 0.2]
    assert sorted(r["n_missing"] for r in row_missing_count(df, "user.id").collect()) == [0, 0, 0, 0, 2]
    assert tuple(duplicate_audit(df).first()) == (5, 4)
    assert distinct_count_except(df, ["user.id"]).first()[0] == 3
    assert sorted(r["user.id"] for r in dedup_except(df, ["user.id"]).collect()) == [1, 2, 2]
    filled = impute_missing(df, ["w.kg"], {"first name": "missing"})
    assert filled.columns == df.columns
    assert sorted(r["w.kg"] for r in filled.collect()) == [1.0, 1.0, 1.0, 1.5, 3.0]
    q = exact_quantiles(df, ["w.kg"]).first()
    assert (q["q1"], q["q3"]) == (1.0, 1.0)
    flags = outlier_flags(df, iqr_bounds(exact_quantiles(df, ["w.kg"])), ["w.kg"])
    assert sorted(str(r["w.kg_outlier"]) for r in flags.collect()) == ["False", "False", "False", "None", "True"]
    centered = center_by_group(df, ["first name"], "w.kg")
    assert centered.count() == 5
    assert describe_columns(df, ["w.kg"]).first()["n"] == 4
    assert drop_sparse_rows(df, 3).count() == 4


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "id long, s string, v double")
    assert [r["n_missing"] for r in missing_ranking(empty).collect()] == [0, 0, 0]
    assert tuple(duplicate_audit(empty).first()) == (0, 0)
    assert pearson_corr(empty, "id", "v").first()[0] is None
    assert [tuple(r) for r in exact_quantiles(empty, ["v"]).collect()] == [("v", None, None)]
    assert [tuple(r) for r in approx_quantiles(empty, ["v"]).collect()] == [("v", None, None)]
    stats = describe_columns(empty, ["v"]).first()
    assert stats["n"] == 0 and stats["mean"] is None and stats["stddev"] is None
    assert impute_missing(empty, ["v"]).count() == 0
