"""Ad-request jobs against their reference SQL, plus the overlap measure on
hand-made lists."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartlens.functions.text import token_overlap
from cartlens.plans import ads as D
from tests.compare import check_against_sql
from tests.conftest import duckdb_for

CASES = [
    ("ad_category_overlap", D.ad_category_overlap, D.AD_CATEGORY_OVERLAP_SQL),
    ("python_function_overlap", D.python_function_overlap, D.PYTHON_FUNCTION_OVERLAP_SQL),
    ("overlap_click_rate", D.overlap_click_rate, D.OVERLAP_CLICK_RATE_SQL),
    ("slot_click_counts", D.slot_click_counts, D.SLOT_CLICK_COUNTS_SQL),
    ("hourly_click_counts", D.hourly_click_counts, D.HOURLY_CLICK_COUNTS_SQL),
    ("ad_request_missing_report", D.ad_request_missing_report, D.AD_REQUEST_MISSING_REPORT_SQL),
    ("ad_request_dedup", D.ad_request_dedup, D.AD_REQUEST_DEDUP_SQL),
    ("ad_click_conversions", D.ad_click_conversions, D.AD_CLICK_CONVERSIONS_SQL),
    ("ad_request_features", D.ad_request_features, D.AD_REQUEST_FEATURES_SQL),
    ("slot_overlap_click_rate", D.slot_overlap_click_rate, D.SLOT_OVERLAP_CLICK_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), duckdb_for(data_dir), sql)


LISTS = [
    ("a", "8,9,11", "11,8,20,8", 3),
    ("b", "1,2,3,4,5", "1,3,5,3,2", 5),
    ("c", "", "", 1),
    ("d", "1,", "2,", 1),
    ("e", "1, 2", "2", 0),
    ("f", None, "1", None),
    ("g", "1", None, None),
]


def test_token_overlap_counts_repeats_and_keeps_empty_tokens(spark):
    df = spark.createDataFrame([r[:3] for r in LISTS], "id string, v1 string, v2 string")
    got = {r["id"]: r["n"] for r in df.select("id", token_overlap("v1", "v2").alias("n")).collect()}
    assert got == {r[0]: r[3] for r in LISTS}


def test_python_overlap_function_agrees_with_expression():
    for _, left, right, expected in LISTS:
        assert D.count_overlap(left, right) == expected


def test_overlap_with_regex_character_separator(spark):
    df = spark.createDataFrame([("a|b|a", "a|c|a")], "l string, r string")
    assert df.select(token_overlap("l", "r", sep="|")).first()[0] == 2
    assert df.select(F.lit(1)).count() == 1
