"""Shopper-profile jobs against their reference SQL, plus laws for the jobs
whose output is partly arbitrary (surrogate ids, sketches)."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cartlens.plans import profiles as P
from tests.compare import assert_same_rows, check_against_sql, rows_of_spark
from tests.conftest import duckdb_for

CASES = [
    ("missing_value_report", P.missing_value_report, P.MISSING_VALUE_REPORT_SQL),
    ("row_missing_counts", P.row_missing_counts, P.ROW_MISSING_COUNTS_SQL),
    ("missing_ratios", P.missing_ratios, P.MISSING_RATIOS_SQL),
    ("drop_sparse_profiles", P.drop_sparse_profiles, P.DROP_SPARSE_PROFILES_SQL),
    ("profile_column_means", P.profile_column_means, P.PROFILE_COLUMN_MEANS_SQL),
    ("impute_profiles", P.impute_profiles, P.IMPUTE_PROFILES_SQL),
    ("profile_repair", P.profile_repair, P.PROFILE_REPAIR_SQL),
    ("duplicate_audit", P.duplicate_audit_report, P.DUPLICATE_AUDIT_SQL),
    ("distinct_count_except_id", P.distinct_count_except_id, P.DISTINCT_COUNT_EXCEPT_ID_SQL),
    ("id_uniqueness", P.id_uniqueness_report, P.ID_UNIQUENESS_SQL),
    ("profile_quartiles", P.profile_quartiles, P.PROFILE_QUARTILES_SQL),
    ("profile_iqr_bounds", P.profile_iqr_bounds, P.PROFILE_IQR_BOUNDS_SQL),
    ("outlier_listing", P.outlier_listing, P.OUTLIER_LISTING_SQL),
    ("outlier_rows_joined", P.outlier_rows_joined, P.OUTLIER_ROWS_JOINED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), duckdb_for(data_dir), sql)


PROFILE_DEDUP_SQL = """
SELECT min(user_id) AS user_id, gender, age, height, weight, income, city, signup_time
FROM shoppers GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_dedup_keeps_one_row_per_person(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = P.profile_dedup(spark, data_dir)
    ids = out.agg(F.count("new_id"), F.count_distinct("new_id"), F.count(F.lit(1))).first()
    assert ids[0] == ids[1] == ids[2]
    con = duckdb_for(data_dir)
    columns = [c for c in out.columns if c != "new_id"]
    assert_same_rows(rows_of_spark(out, columns), con.sql(PROFILE_DEDUP_SQL).fetchall())
    n_distinct = P.distinct_count_except_id(spark, data_dir).first()[0]
    assert ids[2] == n_distinct
    # running the grouping again on the output changes nothing
    again = out.drop("new_id").groupBy(*columns[1:]).agg(F.min("user_id")).count()
    assert again == ids[2]


def _ranks(values, q):
    return [i + 1 for i, v in enumerate(values) if v == q]


def test_approx_quartiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = {r["column_name"]: r for r in P.approx_profile_quartiles(spark, data_dir).collect()}
    con = duckdb_for(data_dir)
    for c in P.BODY_COLUMNS:
        values = sorted(
            r[0] for r in con.sql(f"SELECT CAST({c} AS DOUBLE) FROM shoppers WHERE {c} IS NOT NULL").fetchall()
        )
        n, slack = len(values), math.ceil(0.05 * len(values))
        for p, name in ((0.25, "q1"), (0.75, "q3")):
            k = max(1, math.ceil(p * n))
            ranks = _ranks(values, got[c][name])
            assert ranks and any(abs(r - k) <= slack for r in ranks), (c, name)


def test_outlier_screen_flags_follow_reported_fences(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    df = P.shoppers(spark, data_dir)
    run = P.screen_outliers(df, str(tmp_path / "screen"))
    fences = {r["column_name"]: r for r in run["fences"].collect()}
    flags = run["flags"]
    assert flags.count() == df.count()
    for c in P.OUTLIER_COLUMNS:
        lo, hi = fences[c]["lower"], fences[c]["upper"]
        for r in flags.select(c, f"{c}_outlier").collect():
            v = r[0]
            if v is None:
                assert r[1] is None
            else:
                assert r[1] == (float(v) < lo or float(v) > hi)
    assert run["weight_outliers"].count() == flags.where("weight_outlier").count()
