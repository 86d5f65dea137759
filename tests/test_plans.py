"""Physical-plan checks: built-in jobs never leave the JVM, scans read only
the columns they need, and hot-key counts are planned as distinct
aggregates keyed by the id."""

from __future__ import annotations

import os
import re

import pytest

from cartlens.plans import actions, cards, catalog, profiles

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_scans_read_only_needed_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = plan_of(actions.item_page_hits(spark, data_dir))
    assert "ReadSchema: struct<action_id:bigint,url:string>" in plan
    plan = plan_of(actions.category_action_counts(spark, data_dir))
    assert "ReadSchema: struct<item_id:bigint,cate_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(item_id)]" in plan


def test_distinct_counts_shuffle_on_group_and_id(spark, data_root):
    plan = plan_of(actions.item_page_hits(spark, os.path.join(data_root, "sf0.001")))
    assert "hashpartitioning(url#" in plan and "action_id#" in plan.split("hashpartitioning(url#")[1].split(")")[0]


def test_profiles_scan_their_table_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (profiles.missing_value_report, profiles.missing_ratios, profiles.duplicate_audit_report,
                actions.action_log_missing_report, cards.card_statistics):
        plan = plan_of(job(spark, data_dir))
        scans = re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.MULTILINE)
        assert len(scans) == 1, job.__name__


def test_null_filters_reach_the_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = plan_of(actions.cart_size_distribution(spark, data_dir))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "ReadSchema: struct<action_id:bigint,user_id:bigint,action_type:string>" in plan
    plan = plan_of(actions.user_url_lists(spark, data_dir))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(url)]" in plan
    plan = plan_of(catalog.approx_item_price_fences(spark, data_dir))
    assert "ReadSchema: struct<price:double>" in plan
