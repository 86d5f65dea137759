"""Jobs over the ad request log (``ad_requests``).

About 1% of requests are delivered twice as identical rows, so click and
request counts fold copies by ``request_id`` first.  The category overlap
between a shopper's interests and an ad's targets is a built-in array
expression; a Python version of the same function shows the user-function
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.calendar import epoch_hour, iso_weekday
from cartlens.functions.text import contains_flag, normalized_token, split_tokens, token_overlap
from cartlens.operators.profiling import missing_ranking
from cartlens.operators.udfs import apply_scalar
from cartlens.operators.windows import running_total
from cartlens.plans.actions import ITEM_PAGE_MARKER
from cartlens.sources.tables import AD_REQUESTS, ITEM_CATALOG, SHOP_ACTIONS, read_table
from cartlens.storage import new_run_dir, write_table


def ad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_REQUESTS)


def ad_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every delivered request, how many of the ad's target category
    tokens occur among the shopper's interest tokens (repeats counted,
    tokens untrimmed, NULL when either list is NULL)."""
    df = ad_requests(spark, data_dir).select("request_id", "user_cates", "ad_cates")
    return df.withColumn("overlap", token_overlap("user_cates", "ad_cates"))


_OVERLAP_EXPR = """CASE WHEN user_cates IS NULL OR ad_cates IS NULL THEN NULL ELSE
  CAST(len(list_filter(string_split(ad_cates, ','),
       lambda x: list_contains(string_split(user_cates, ','), x))) AS BIGINT) END"""

AD_CATEGORY_OVERLAP_SQL = f"""
SELECT request_id, user_cates, ad_cates, {_OVERLAP_EXPR} AS overlap FROM ad_requests
"""


def count_overlap(left: str | None, right: str | None) -> int | None:
    """The overlap measure as a plain Python function of two comma-joined
    lists: right-hand tokens found among left-hand tokens, repeats counted."""
    if left is None or right is None:
        return None
    left_tokens = set(left.split(","))
    return sum(1 for token in right.split(",") if token in left_tokens)


def python_function_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category overlap of every delivered request computed by a
    user-written Python function (:func:`count_overlap`) through an
    Arrow-batched UDF; equal to :func:`ad_category_overlap`."""
    df = ad_requests(spark, data_dir).select("request_id", "user_cates", "ad_cates")
    return apply_scalar(df, "overlap", count_overlap, ["user_cates", "ad_cates"], "long")


PYTHON_FUNCTION_OVERLAP_SQL = AD_CATEGORY_OVERLAP_SQL


def overlap_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clicks and click rate per overlap value (NULL a group of its
    own), each request counted once."""
    df = ad_requests(spark, data_dir)
    per_request = df.select(
        "request_id", token_overlap("user_cates", "ad_cates").alias("overlap"), "clicked"
    ).distinct()
    return _click_totals(per_request, "overlap")


OVERLAP_CLICK_RATE_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, {_OVERLAP_EXPR} AS overlap, clicked FROM ad_requests)
SELECT overlap, count(*) AS n_requests, CAST(sum(clicked) AS BIGINT) AS n_clicks,
       sum(clicked) / count(*) AS click_rate
FROM r GROUP BY overlap
"""


def _click_totals(per_request: DataFrame, key: str, rate: bool = True) -> DataFrame:
    out = per_request.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("clicked").cast("long").alias("n_clicks"),
    )
    if rate:
        out = out.withColumn("click_rate", F.col("n_clicks") / F.col("n_requests"))
    return out


def slot_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clicks and click rate per ad slot, each request counted
    once.  Copies are folded by an aggregate keyed by (request, slot,
    clicked) and the slot totals are partial sums."""
    per_request = ad_requests(spark, data_dir).select("request_id", "slot", "clicked").distinct()
    return _click_totals(per_request, "slot")


SLOT_CLICK_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, slot, clicked FROM ad_requests)
SELECT slot, count(*) AS n_requests, CAST(sum(clicked) AS BIGINT) AS n_clicks,
       sum(clicked) / count(*) AS click_rate
FROM r GROUP BY slot
"""


def hourly_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and clicks per UTC hour of day of the request time, each
    request counted once."""
    per_request = ad_requests(spark, data_dir).select(
        "request_id", epoch_hour("request_time").alias("hour"), "clicked"
    ).distinct()
    return _click_totals(per_request, "hour", rate=False)


HOURLY_CLICK_COUNTS_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, CAST(hour(make_timestamp(request_time * 1000000)) AS INTEGER) AS hour, clicked
  FROM ad_requests
)
SELECT hour, count(*) AS n_requests, CAST(sum(clicked) AS BIGINT) AS n_clicks FROM r GROUP BY hour
"""


def ad_request_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and empty-string cells per column of the request log (copies
    included), ranked by total missing.  One aggregate over one scan."""
    return missing_ranking(ad_requests(spark, data_dir))


AD_REQUEST_MISSING_REPORT_SQL = """
WITH c AS (
  SELECT * FROM (VALUES
    ('request_id', 0, (SELECT count(*) FROM ad_requests WHERE request_id IS NULL), 0),
    ('user_id', 1, (SELECT count(*) FROM ad_requests WHERE user_id IS NULL), 0),
    ('ad_id', 2, (SELECT count(*) FROM ad_requests WHERE ad_id IS NULL), 0),
    ('slot', 3, (SELECT count(*) FROM ad_requests WHERE slot IS NULL),
                (SELECT count(*) FROM ad_requests WHERE slot = '')),
    ('request_time', 4, (SELECT count(*) FROM ad_requests WHERE request_time IS NULL), 0),
    ('user_cates', 5, (SELECT count(*) FROM ad_requests WHERE user_cates IS NULL),
                      (SELECT count(*) FROM ad_requests WHERE user_cates = '')),
    ('ad_cates', 6, (SELECT count(*) FROM ad_requests WHERE ad_cates IS NULL),
                    (SELECT count(*) FROM ad_requests WHERE ad_cates = '')),
    ('clicked', 7, (SELECT count(*) FROM ad_requests WHERE clicked IS NULL), 0)
  ) AS t(column_name, ordinal, n_null, n_blank)
)
SELECT column_name, CAST(n_null AS BIGINT) AS n_null, CAST(n_blank AS BIGINT) AS n_blank,
       CAST(n_null + n_blank AS BIGINT) AS n_missing,
       CAST(row_number() OVER (ORDER BY n_null + n_blank DESC, ordinal) AS INTEGER) AS rank
FROM c
"""


def ad_request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with replayed copies removed (distinct rows, all
    columns), written as a clean table and returned from what was written."""
    clean = ad_requests(spark, data_dir).dropDuplicates()
    return write_table(clean, f"{new_run_dir(spark, 'clean_ad_requests')}/ad_requests")


AD_REQUEST_DEDUP_SQL = "SELECT DISTINCT * FROM ad_requests"


def slot_overlap_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clicks and click rate per placement slot and category
    overlap value (NULL overlap a group of its own), each request counted
    once: shows whether interest targeting pays off differently per slot."""
    df = ad_requests(spark, data_dir)
    per_request = df.select(
        "request_id", "slot", token_overlap("user_cates", "ad_cates").alias("overlap"), "clicked"
    ).distinct()
    return per_request.groupBy("slot", "overlap").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("clicked").cast("long").alias("n_clicks"),
    ).withColumn("click_rate", F.col("n_clicks") / F.col("n_requests"))


SLOT_OVERLAP_CLICK_RATE_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, slot, {_OVERLAP_EXPR} AS overlap, clicked FROM ad_requests)
SELECT slot, overlap, count(*) AS n_requests, CAST(sum(clicked) AS BIGINT) AS n_clicks,
       sum(clicked) / count(*) AS click_rate
FROM r GROUP BY slot, overlap
"""


#: Seconds after a click in which a purchase counts as its result (30 days).
CONVERSION_SPAN = 2_592_000


def ad_click_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad with at least one click: its clicks, how many of them were followed
    within 30 days by a purchase of the same shopper in one of the ad's target
    categories, and their share.

    Purchases are reduced to the first and last time per shopper, category and
    30-day period.  A span of 30 days that starts at a click reaches into two
    periods: in the first it holds a purchase if the last one is not before the
    click, in the second if the first one is before the span's end.  So no click
    is compared with single purchases, however many a shopper makes.
    """
    bought = read_table(spark, data_dir, SHOP_ACTIONS).where(
        (normalized_token("action_type") == "buy") & F.col("user_id").isNotNull()
    )
    categories = read_table(spark, data_dir, ITEM_CATALOG).select("item_id", F.col("cate_id").cast("string").alias("cate"))
    period = F.floor(F.col("create_time") / CONVERSION_SPAN)
    purchases = (
        bought.select("user_id", "item_id", "create_time")
        .join(categories, "item_id")
        .groupBy("user_id", "cate", period.alias("period"))
        .agg(F.min("create_time").alias("first"), F.max("create_time").alias("last"))
    )
    clicks = ad_requests(spark, data_dir).where("clicked = 1")
    clicked_at = F.floor(F.col("request_time") / CONVERSION_SPAN)
    wanted = clicks.select(
        "request_id", "ad_id", "user_id", "request_time", F.explode(F.array_distinct(split_tokens("ad_cates"))).alias("cate")
    ).select("*", F.explode(F.array(clicked_at, clicked_at + 1)).alias("period"))
    converted = wanted.join(purchases, ["user_id", "cate", "period"]).where(
        (F.col("last") >= F.col("request_time")) & (F.col("first") < F.col("request_time") + CONVERSION_SPAN)
    )
    marks = clicks.select("request_id", "ad_id", F.lit(0).alias("hit")).unionByName(
        converted.select("request_id", "ad_id", F.lit(1).alias("hit"))
    )
    per_click = marks.groupBy("request_id", "ad_id").agg(F.max("hit").alias("hit"))
    return per_click.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("n_clicks"), F.sum("hit").alias("n_converted"), F.avg("hit").alias("conversion_rate")
    )


AD_CLICK_CONVERSIONS_SQL = f"""
WITH clicks AS (SELECT DISTINCT request_id, ad_id, user_id, request_time, ad_cates FROM ad_requests WHERE clicked = 1),
buys AS (
  SELECT DISTINCT a.user_id, a.create_time, CAST(i.cate_id AS VARCHAR) AS cate
  FROM shop_actions a JOIN item_catalog i USING (item_id) WHERE lower(trim(a.action_type, ' ')) = 'buy'
),
converted AS (
  SELECT DISTINCT c.request_id FROM clicks c JOIN buys b ON b.user_id = c.user_id
    AND b.create_time >= c.request_time AND b.create_time < c.request_time + {CONVERSION_SPAN}
    AND list_contains(string_split(c.ad_cates, ','), b.cate)
)
SELECT ad_id, count(*) AS n_clicks, count(v.request_id) AS n_converted, count(v.request_id) / count(*) AS conversion_rate
FROM clicks c LEFT JOIN converted v USING (request_id) GROUP BY ad_id
"""


def ad_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ad request: slot, click, hour and weekday (UTC), category
    overlap, and how many item pages, cart actions and purchases of the shopper
    had arrived before it (NULL for an unknown shopper).

    Requests and actions are put in one order per shopper and time, with
    requests first at equal times, and counted by a running total, so that one
    very busy shopper is still spread over many tasks.
    """
    names = ["n_item_page", "n_cart", "n_buy"]
    action = normalized_token("action_type")
    flags = [contains_flag("url", ITEM_PAGE_MARKER), (action == "cart").cast("int"), (action == "buy").cast("int")]
    acted = (
        read_table(spark, data_dir, SHOP_ACTIONS)
        .where("user_id IS NOT NULL AND received_at IS NOT NULL")
        .select(
            "user_id",
            F.unix_micros("received_at").alias("at"),
            F.lit(1).alias("kind"),
            F.col("action_id").alias("id"),
            *[F.coalesce(flag, F.lit(0)).alias(name) for flag, name in zip(flags, names)],
        )
        .where(" + ".join(names) + " > 0")
        .distinct()
    )
    requests = ad_requests(spark, data_dir).select(
        "request_id",
        "user_id",
        "slot",
        "clicked",
        "request_time",
        token_overlap("user_cates", "ad_cates").alias("overlap"),
    ).distinct()
    details = ["slot", "clicked", "request_time", "overlap"]
    asked = requests.select(
        "user_id",
        (F.col("request_time") * 1_000_000).alias("at"),
        F.lit(0).alias("kind"),
        F.col("request_id").alias("id"),
        *[F.lit(0).alias(name) for name in names],
        *details,
    )
    known = asked.where("user_id IS NOT NULL").unionByName(acted, allowMissingColumns=True)
    counted = running_total(known, ["at", "kind", "id"], names, ["user_id"]).where("kind = 0")
    unknown = asked.where("user_id IS NULL").select("*", *[F.lit(None).cast("long").alias(f"cum_{name}") for name in names])
    return counted.unionByName(unknown).select(
        F.col("id").alias("request_id"),
        "slot",
        "clicked",
        epoch_hour("request_time").alias("hour"),
        iso_weekday("request_time").alias("iso_weekday"),
        "overlap",
        *[F.col(f"cum_{name}").alias(name) for name in names],
    )


AD_REQUEST_FEATURES_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, user_id, slot, clicked, request_time, {_OVERLAP_EXPR} AS overlap FROM ad_requests),
a AS (
  SELECT DISTINCT action_id, user_id, received_at, lower(trim(action_type, ' ')) AS action_type,
         contains(url, '{ITEM_PAGE_MARKER}') AS on_item
  FROM shop_actions
),
n AS (
  SELECT r.request_id, count(*) FILTER (on_item) AS pages, count(*) FILTER (action_type = 'cart') AS carts,
         count(*) FILTER (action_type = 'buy') AS buys
  FROM r JOIN a ON a.user_id = r.user_id AND epoch_us(a.received_at) < r.request_time * 1000000
  GROUP BY r.request_id
)
SELECT r.request_id, slot, clicked, CAST(hour(make_timestamp(request_time * 1000000)) AS INTEGER) AS hour,
       CAST(isodow(make_timestamp(request_time * 1000000)) AS VARCHAR) AS iso_weekday, overlap,
       CASE WHEN user_id IS NOT NULL THEN coalesce(pages, 0) END AS n_item_page,
       CASE WHEN user_id IS NOT NULL THEN coalesce(carts, 0) END AS n_cart,
       CASE WHEN user_id IS NOT NULL THEN coalesce(buys, 0) END AS n_buy
FROM r LEFT JOIN n USING (request_id)
"""
