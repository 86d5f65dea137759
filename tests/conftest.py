"""Shared fixtures: one local Spark session for the whole run, the test-data
folder (from TEST_DATA_DIR) and a DuckDB connection with the raw tables
registered as views, used to check jobs against their reference SQL."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "shop_actions",
    "shoppers",
    "item_catalog",
    "ad_requests",
    "rating_sheet",
    "card_export_lines",
    "recommend_targets",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from cartlens.session import build_session

    session = build_session(
        app_name="cartlens-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartlens-tests-"))
    yield session
    session.stop()


def duckdb_for(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
