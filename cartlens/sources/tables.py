"""Reading the raw tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Reading goes through ``spark.read.parquet`` so that Catalyst prunes columns and
pushes filters into the scan of every job built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SHOP_ACTIONS = "shop_actions"
SHOPPERS = "shoppers"
ITEM_CATALOG = "item_catalog"
AD_REQUESTS = "ad_requests"
RATING_SHEET = "rating_sheet"
CARD_EXPORT_LINES = "card_export_lines"
RECOMMEND_TARGETS = "recommend_targets"

# Column order of the raw tables, as exported.
SHOP_ACTION_COLUMNS = [
    "action_id", "user_id", "item_id", "action_type", "create_time", "received_at", "url",
]
SHOPPER_COLUMNS = [
    "user_id", "gender", "age", "height", "weight", "income", "city", "signup_time",
]
AD_REQUEST_COLUMNS = [
    "request_id", "user_id", "ad_id", "slot", "request_time", "user_cates", "ad_cates", "clicked",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# Schemas of the tables that also arrive as streams (a streaming file source
# needs its schema up front).
SHOP_ACTION_SCHEMA = StructType(
    [
        StructField("action_id", LongType()),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("action_type", StringType()),
        StructField("create_time", LongType()),
        StructField("received_at", TimestampType()),
        StructField("url", StringType()),
    ]
)
AD_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", LongType()),
        StructField("ad_id", LongType()),
        StructField("slot", StringType()),
        StructField("request_time", LongType()),
        StructField("user_cates", StringType()),
        StructField("ad_cates", StringType()),
        StructField("clicked", IntegerType()),
    ]
)
CARD_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
