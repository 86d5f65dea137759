"""Action-log jobs against their reference SQL on the small scale and on the
odd-rows copy (NULLs, copies, repeated keys)."""

from __future__ import annotations

import os

import pytest

from cartlens.plans import actions as A
from tests.compare import check_against_sql
from tests.conftest import duckdb_for

CASES = [
    ("action_calendar_features", A.action_calendar_features, A.ACTION_CALENDAR_FEATURES_SQL),
    ("item_page_hits", A.item_page_hits, A.ITEM_PAGE_HITS_SQL),
    ("url_column_list", A.url_column_list, A.URL_COLUMN_LIST_SQL),
    ("python_function_item_flag", A.python_function_item_flag, A.PYTHON_FUNCTION_ITEM_FLAG_SQL),
    ("daily_item_page_share", A.daily_item_page_share, A.DAILY_ITEM_PAGE_SHARE_SQL),
    ("user_url_lists", A.user_url_lists, A.USER_URL_LISTS_SQL),
    ("action_type_counts", A.action_type_counts, A.ACTION_TYPE_COUNTS_SQL),
    ("cart_size_distribution", A.cart_size_distribution, A.CART_SIZE_DISTRIBUTION_SQL),
    ("hourly_action_counts", A.hourly_action_counts, A.HOURLY_ACTION_COUNTS_SQL),
    ("weekday_action_counts", A.weekday_action_counts, A.WEEKDAY_ACTION_COUNTS_SQL),
    ("monthly_active_users", A.monthly_active_users, A.MONTHLY_ACTIVE_USERS_SQL),
    ("item_action_funnel", A.item_action_funnel, A.ITEM_ACTION_FUNNEL_SQL),
    ("category_action_counts", A.category_action_counts, A.CATEGORY_ACTION_COUNTS_SQL),
    ("action_log_missing_report", A.action_log_missing_report, A.ACTION_LOG_MISSING_REPORT_SQL),
    ("exact_dedup_actions", A.exact_dedup_actions, A.EXACT_DEDUP_ACTIONS_SQL),
    ("bot_user_screen", A.bot_user_screen, A.BOT_USER_SCREEN_SQL),
    ("item_popularity_outliers", A.item_popularity_outliers, A.ITEM_POPULARITY_OUTLIERS_SQL),
    ("category_conversion_rates", A.category_conversion_rates, A.CATEGORY_CONVERSION_RATES_SQL),
    ("items_bought_together", A.items_bought_together, A.ITEMS_BOUGHT_TOGETHER_SQL),
    ("user_behavior_features", A.user_behavior_features, A.USER_BEHAVIOR_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), duckdb_for(data_dir), sql)


def test_approx_user_activity_quartiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = A.approx_user_activity_quartiles(spark, data_dir).collect()[0]
    con = duckdb_for(data_dir)
    values = sorted(
        r[0]
        for r in con.sql(
            "SELECT count(DISTINCT action_id) FROM shop_actions WHERE user_id IS NOT NULL GROUP BY user_id"
        ).fetchall()
    )
    n = len(values)
    import math

    slack = math.ceil(0.05 * n)
    for p, q in ((0.25, got["q1"]), (0.75, got["q3"])):
        k = max(1, math.ceil(p * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == q]
        assert ranks, f"{q} is not an activity value"
        assert any(abs(r - k) <= slack for r in ranks)


def test_item_flag_function_handles_null_and_blank():
    assert A.is_item_page(None) is None
    assert A.is_item_page("") == 0
    assert A.is_item_page("https://r.example/?to=https://m.shopdemo.example/item/5") == 1
    assert A.is_item_page("https://www.shopdemo.example/item/5.htm") == 0
