"""Operators on small hand-built tables with known answers, including odd
rows (NULLs, blanks, spaces, ties, repeated ids)."""

from __future__ import annotations

import itertools
import math

import pandas as pd
import pytest

from cartlens.functions.calendar import calendar_parts, period_label
from cartlens.functions.text import contains_flag, normalized_token
from cartlens.operators.cleaning import (
    add_surrogate_id,
    column_means,
    dedup_except,
    dedup_rows,
    drop_features,
    drop_sparse_rows,
    impute_missing,
)
from cartlens.operators.profiling import (
    column_to_list,
    describe_columns,
    distinct_count_except,
    duplicate_audit,
    id_uniqueness,
    missing_ranking,
    missing_ratio,
    pearson_corr,
    row_missing_count,
    value_counts,
)
from cartlens.operators.quantiles import (
    approx_quantiles,
    attach_flags,
    exact_quantiles,
    iqr_bounds,
    outlier_flags,
    outlier_values,
)
from cartlens.operators.udfs import apply_grouped, apply_scalar
from cartlens.operators.windows import center_by_group, numbered_values, running_total


def test_calendar_fields_in_utc(spark):
    rows = [(1, 1700000000), (2, 1709210096), (3, 0)]
    df = calendar_parts(spark.createDataFrame(rows, "id long, t long"), "t")
    got = {r["id"]: r for r in df.collect()}
    assert got[1]["hour"] == 22 and got[2]["hour"] == 12
    assert str(got[2]["event_date"]) == "2024-02-29"
    assert got[1]["iso_weekday"] == "2" and got[1]["year_month"] == "2023-11"
    assert (got[2]["year"], got[2]["month"]) == (2024, 2)
    assert got[3]["iso_weekday"] == "4" and got[3]["year_month"] == "1970-01"
    minutes = spark.createDataFrame(rows, "id long, t long").select(period_label("t", "yyyy-mm").alias("p"))
    assert sorted(r["p"] for r in minutes.collect()) == ["1970-00", "2023-13", "2024-34"]


def test_calendar_fields_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = calendar_parts(spark.createDataFrame([(1, 1709210096)], "id long, t long"), "t")
        r = df.first()
        assert r["hour"] == 12 and r["iso_weekday"] == "4" and str(r["event_date"]) == "2024-02-29"
        minute = spark.createDataFrame([(1700000000,)], "t long").select(period_label("t", "yyyy-mm HH"))
        assert minute.first()[0] == "2023-13 22"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flags_and_normalised_labels(spark):
    marker = "https://shop.example.com/item/"
    df = spark.createDataFrame(
        [(marker + "1",), ("https://r.example/?u=" + marker + "2",), ("https://shop.example.com/cart",), ("",), (None,)],
        "url string",
    )
    assert [r[0] for r in df.select(contains_flag("url", marker)).collect()] == [1, 1, 0, 0, None]
    labels = spark.createDataFrame([(" PV",), ("Buy ",), ("cart",), (None,), ("ÉTÉ",)], "t string")
    assert [r[0] for r in labels.select(normalized_token("t")).collect()] == ["pv", "buy", "cart", None, "ÉtÉ"]


# Invented delivery notes with gaps.
GAPS = [
    ("north", None, "", 4, None),
    ("south", "van", None, None, None),
    ("", "bike", " ", 9, None),
]
GAPS_SCHEMA = "depot string, vehicle string, remark string, parcels long, signature string"


def test_missing_ranking_counts_blanks_and_breaks_ties_by_position(spark):
    df = spark.createDataFrame(GAPS, GAPS_SCHEMA)
    got = {r["column_name"]: (r["n_null"], r["n_blank"], r["n_missing"], r["rank"]) for r in missing_ranking(df).collect()}
    assert got == {
        "signature": (3, 0, 3, 1),
        "remark": (1, 1, 2, 2),
        "depot": (0, 1, 1, 3),
        "vehicle": (1, 0, 1, 4),
        "parcels": (1, 0, 1, 5),
    }


# Invented sensor readings; the third row is nearly empty.
READINGS = [
    (11, 20.5, 1.0, 3, "roof", None),
    (12, None, 3.0, 6, "yard", "late"),
    (13, None, 2.0, None, None, None),
    (14, 23.5, 5.0, None, None, None),
]
READINGS_SCHEMA = "id long, heat float, wind float, hours long, site string, note string"


def test_missing_audit_and_repair(spark):
    df = spark.createDataFrame(READINGS, READINGS_SCHEMA)
    counts = {r["id"]: r["n_missing"] for r in row_missing_count(df, "id").collect()}
    assert counts == {11: 1, 12: 1, 13: 4, 14: 3}
    assert list(missing_ratio(df).first()) == [0.0, 0.5, 0.0, 0.5, 0.5, 0.75]
    kept = drop_sparse_rows(drop_features(df, ["note"]), 3)
    assert sorted(r["id"] for r in kept.collect()) == [11, 12, 14]
    means = column_means(kept, ["heat", "wind", "hours"]).first()
    assert (means["heat"], means["wind"], means["hours"]) == (22.0, 3.0, 4.5)
    repaired = impute_missing(kept, ["heat", "wind", "hours"], {"site": "missing"})
    assert repaired.dtypes == kept.dtypes
    by_id = {r["id"]: r for r in repaired.collect()}
    assert by_id[12]["heat"] == 22.0 and by_id[14]["hours"] == 4 and by_id[14]["site"] == "missing"


def test_missing_ratio_on_empty_table_is_null(spark):
    empty = spark.createDataFrame([], "a long, b string")
    assert list(missing_ratio(empty).first()) == [None, None]


def test_impute_keeps_nan_free_means_and_all_null_columns(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, 2.0, None), (3, None, None)], "id long, x double, y long")
    out = {r["id"]: (r["x"], r["y"]) for r in impute_missing(df, ["x", "y"]).collect()}
    assert out[3] == (2.0, None)
    assert math.isnan(out[1][0])


# Invented plant labels: 21 is printed twice, and 22 and 24 describe the same plant.
PLANTS = [(21, "fern", 30), (21, "fern", 30), (22, "moss", 2), (24, "moss", 2), (23, "reed", 90), (23, "iris", 60)]


def test_duplicate_audit_and_removal(spark):
    df = spark.createDataFrame(PLANTS, "id long, plant string, height long")
    assert tuple(duplicate_audit(df).first()) == (6, 5)
    assert distinct_count_except(df, ["id"]).first()[0] == 4
    assert dedup_rows(df).count() == 5
    plants = dedup_except(dedup_rows(df), ["id"])
    assert sorted(r["id"] for r in plants.collect()) == [21, 22, 23, 23]
    assert plants.columns == df.columns
    assert tuple(id_uniqueness(plants, "id").first()) == (4, 3)
    ids = add_surrogate_id(plants).select("new_id").collect()
    assert len({r[0] for r in ids}) == 4


def test_duplicates_with_nulls_are_counted(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, "a"), (3, "x", None), (3, "x", None)], "id long, a string, b string")
    assert tuple(duplicate_audit(df).first()) == (4, 3)
    assert distinct_count_except(df, ["id"]).first()[0] == 2
    assert sorted(r["id"] for r in dedup_except(df, ["id"]).collect()) == [1, 3]


# Invented parcel sizes; the last parcel is far too heavy.
PARCELS = [(1, 10.0, 4), (2, 12.0, 5), (3, 14.0, 6), (4, 16.0, 7), (5, 90.0, None)]
PARCELS_SCHEMA = "id long, weight float, items long"


def test_quartiles_fences_and_flags(spark):
    df = spark.createDataFrame(PARCELS, PARCELS_SCHEMA)
    cols = ["weight", "items"]
    exact = {r["column_name"]: (r["q1"], r["q3"]) for r in exact_quantiles(df, cols).collect()}
    assert exact == {"weight": (12.0, 16.0), "items": (4.0, 6.0)}
    approx = {r["column_name"]: (r["q1"], r["q3"]) for r in approx_quantiles(df, cols).collect()}
    assert approx == exact
    bounds = iqr_bounds(exact_quantiles(df, cols))
    assert {r["column_name"]: (r["lower"], r["upper"]) for r in bounds.collect()} == {"weight": (6.0, 22.0), "items": (1.0, 9.0)}
    flags = outlier_flags(df, bounds, cols)
    got = {r["id"]: (r["weight_outlier"], r["items_outlier"]) for r in flags.collect()}
    assert got == {1: (False, False), 2: (False, False), 3: (False, False), 4: (False, False), 5: (True, None)}
    assert [tuple(r) for r in outlier_values(df, bounds, cols, ["id"]).collect()] == [(5, "weight", 90.0)]
    twice = df.union(df.where("id = 5"))
    assert attach_flags(twice, outlier_flags(twice, bounds, cols, ["id"]), "id").count() == 8


def test_large_whole_numbers_stay_exact_as_outliers(spark):
    large = 2**53 + 1
    df = spark.createDataFrame([(i, 5) for i in range(9)] + [(9, large)], "id long, balance long")
    bounds = iqr_bounds(exact_quantiles(df, ["balance"]))
    assert [tuple(r) for r in outlier_values(df, bounds, ["balance"], ["id"]).collect()] == [(9, "balance", large)]


@pytest.mark.parametrize("rows", [98, 103])
def test_correlation_with_a_constant_column_is_null(spark, rows):
    df = spark.range(0, 4 * rows, 1, 4).selectExpr("1 AS one", "id * 0.1 AS x")
    assert pearson_corr(df, "one", "x").first()[0] is None and pearson_corr(df, "x", "one").first()[0] is None


def test_fence_edges_nulls_and_repeated_ids(spark):
    # ten values: q1 = v3 = 3, q3 = v8 = 8, fences -4.5 and 15.5
    rows = [(i, float(i)) for i in range(1, 9)] + [(9, 15.5), (10, 20.0), (5, None)]
    df = spark.createDataFrame(rows, "id long, v double")
    q = exact_quantiles(df, ["v"]).first()
    assert (q["q1"], q["q3"]) == (3.0, 8.0)
    bounds = iqr_bounds(exact_quantiles(df, ["v"]))
    assert tuple(bounds.select("lower", "upper").first()) == (-4.5, 15.5)
    flags = outlier_flags(df, bounds, ["v"])
    got = [(r["id"], r["v_outlier"]) for r in flags.collect()]
    assert (9, False) in got and (10, True) in got
    assert sorted(str(x) for i, x in got if i == 5) == ["False", "None"]
    assert attach_flags(df, flags.select("id", "v_outlier"), "id").count() == 13
    empty = exact_quantiles(spark.createDataFrame([(1, None)], "id long, v double"), ["v"]).first()
    assert (empty["q1"], empty["q3"]) == (None, None)


def test_statistics_and_correlation(spark):
    df = spark.createDataFrame([(1, 1, 1000), (2, 1, 0), (2, 2, 3000), (1, 2, 4000)], "gender long, cardholder long, balance long")
    stats = describe_columns(df, ["balance"]).first()
    assert (stats["n"], stats["mean"], stats["min"], stats["max"]) == (4, 2000.0, 0, 4000)
    assert stats["stddev"] == pytest.approx(1825.741858, abs=1e-6)
    assert pearson_corr(df, "cardholder", "balance").first()[0] == pytest.approx(0.948683, abs=1e-6)
    constant = spark.createDataFrame([(1, 5), (1, 6)], "a long, b long")
    assert pearson_corr(constant, "a", "b").first()[0] is None
    counts = {r["gender"]: r["count"] for r in value_counts(df, ["gender"]).collect()}
    assert counts == {1: 2, 2: 2}


def test_column_to_list_keeps_order_and_duplicates(spark):
    df = spark.createDataFrame([("2", "b", 1), ("1", "a", 1), ("3", "a", 2), ("4", "a", 1)], "id string, s string, g long")
    with pytest.raises(ValueError):
        column_to_list(df, "s", ["id"], by=[])
    by = {r["g"]: r["values"] for r in column_to_list(df, "s", ["id"], by=["g"]).collect()}
    assert by == {1: ["a", "b", "a"], 2: ["a"]}


def test_centering_by_group(spark):
    rows = [(7, 4.0), (7, 10.0), (8, 1.5), (None, 6.0), (None, 2.0), (9, math.nan), (9, 3.0)]
    centered = center_by_group(spark.createDataFrame(rows, "id long, v double"), ["id"], "v").collect()
    want = [(7, -3.0), (7, 3.0), (8, 0.0), (9, None), (9, 0.0), (None, -2.0), (None, 2.0)]
    assert sorted(map(tuple, centered), key=str) == sorted(want, key=str)


def test_grouped_python_function_sees_whole_groups(spark):
    def places(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": group["id"], "place": group["v"].rank(ascending=False).astype(int), "of": len(group)})

    df = spark.createDataFrame([(1, 0.5), (2, 9.0), (1, 7.0), (1, 2.5), (None, 1.0)], "id long, v double").repartition(4)
    found = apply_grouped(df, ["id"], places, "id long, place int, of int").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 3), (1, 2, 3), (1, 3, 3), (2, 1, 1), (None, 1, 1)]


def test_fences_of_the_largest_whole_numbers(spark):
    rows = [(i, v) for i, v in enumerate([-9 * 10**18, -9 * 10**18, 0, 9 * 10**18, 9 * 10**18])]
    df = spark.createDataFrame(rows, "id long, v long")
    fences = iqr_bounds(exact_quantiles(df, ["v"]))
    assert fences.first()["upper"] == 9e18 + 1.5 * 18e18
    assert outlier_values(df, fences, ["v"], ["id"]).count() == 0


def test_whole_column_as_numbered_list(spark):
    rows = [(2, "b"), (1, "z"), (3, None), (2, "b"), (4, ""), (2, "b")]
    df = spark.createDataFrame(rows, "id long, url string").repartition(3)
    listed = numbered_values(df, "url", ["id"]).orderBy("position").collect()
    assert [tuple(r) for r in listed] == list(enumerate(["z", "b", "b", "b", None, ""], 1))
    assert numbered_values(df.limit(0), "url", ["id"]).count() == 0


def test_scalar_python_function(spark):
    df = spark.createDataFrame([("a",), (None,)], "s string")
    out = apply_scalar(df, "n", lambda s: None if s is None else len(s), ["s"], "int")
    assert [r["n"] for r in out.collect()] == [1, None]


@pytest.mark.parametrize("partitions", [1, 8, 2000])
def test_running_total_with_and_without_partitions(spark, partitions):
    rows = [(p, i, float(i % 7)) for p in ("a", "b", None) for i in range(200)]
    rows += [(f"only{i}", 0, 2.0) for i in range(50)] + [("a", 200, None)]
    df = spark.createDataFrame(rows, "p string, i long, v double")
    expected = {(f"only{i}", 0): 2.0 for i in range(50)}
    for p in ("a", "b", None):
        expected |= {(p, i): total for i, total in enumerate(itertools.accumulate(float(i % 7) for i in range(200)))}
    expected["a", 200] = expected["a", 199]
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        # Without adaptive execution small ranges stay apart, so totals cross many of them.
        spark.conf.set("spark.sql.adaptive.enabled", partitions != 8)
        out = running_total(df, ["i"], ["v"], partition_cols=["p"]).collect()
        single = running_total(df.where("p = 'a'"), ["i"], ["v"]).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(out) == len(rows) and {(r["p"], r["i"]): r["cum_v"] for r in out} == expected
    assert len(single) == 201 and all(expected["a", r["i"]] == r["cum_v"] for r in single)


def test_scale_conf_sizes_partitions_from_input():
    from cartlens.session import scale_conf

    conf = scale_conf(100 * 2**40, executor_cores=8, executors=1000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    small = scale_conf(10 * 2**20, executor_cores=4, executors=2)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_hits_per_url_with_flags(spark):
    from cartlens.operators.profiling import value_counts

    marker = "https://shop.example.com/item/"
    df = spark.createDataFrame([(f"{marker}kettle",)] * 3 + [(f"{marker}lamp",), ("/cart",)], "url string")
    hits = {r["url"].rsplit("/", 1)[-1]: r["count"] for r in value_counts(df, ["url"]).collect()}
    assert hits == {"kettle": 3, "lamp": 1, "cart": 1}
    assert sorted(r[0] for r in df.select(contains_flag("url", marker)).collect()) == [0, 1, 1, 1, 1]
