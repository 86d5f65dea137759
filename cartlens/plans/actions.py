"""Jobs over the click-and-cart log (``shop_actions``).

The log is delivered at least once: a replayed action is an identical copy of
its row.  Jobs that count actions therefore count distinct ``action_id``
values.  Spark plans a distinct count keyed by the group *and* the action id,
so a hot group (the crawler account, the most popular item, a common URL) is
spread over many tasks before its partial counts are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.calendar import (
    calendar_parts,
    epoch_date,
    epoch_hour,
    iso_weekday,
    period_label,
)
from cartlens.functions.text import contains_flag, normalized_token
from cartlens.operators.profiling import (
    distinct_value_counts,
    missing_ranking,
    size_distribution,
    value_counts,
)
from cartlens.operators.baskets import bought_together
from cartlens.operators.periods import share_periods
from cartlens.operators.quantiles import approx_quantiles, exact_quantiles, iqr_bounds
from cartlens.operators.summaries import daily_summaries, summarize_ranges
from cartlens.operators.udfs import apply_scalar
from cartlens.operators.windows import numbered_values
from cartlens.sources.tables import ITEM_CATALOG, SHOP_ACTIONS, read_table
from cartlens.storage import new_run_dir, shared_dir, write_table

# Mobile item pages start with this prefix; redirect links embed it mid-string.
ITEM_PAGE_MARKER = "https://m.shopdemo.example/item/"

# The four action types of the log, after trimming and lower-casing.
ACTION_TYPES = ["pv", "fav", "cart", "buy"]


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOP_ACTIONS)


# --------------------------------------------------------------------------
# calendar and URL features


def action_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of every action's event time (UTC): timestamp, year,
    month, hour, date, ISO weekday and year-month label.  One row per
    delivered row; a map-only job."""
    df = actions(spark, data_dir).select("action_id", "create_time")
    return calendar_parts(df, "create_time")


ACTION_CALENDAR_FEATURES_SQL = """
SELECT action_id, create_time,
       make_timestamp(create_time * 1000000) AS event_ts,
       CAST(year(make_timestamp(create_time * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(create_time * 1000000)) AS INTEGER) AS month,
       CAST(hour(make_timestamp(create_time * 1000000)) AS INTEGER) AS hour,
       CAST(make_timestamp(create_time * 1000000) AS DATE) AS event_date,
       CAST(isodow(make_timestamp(create_time * 1000000)) AS VARCHAR) AS iso_weekday,
       strftime(make_timestamp(create_time * 1000000), '%Y-%m') AS year_month
FROM shop_actions
"""


def item_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actions per URL, with the URL flagged 1 when it is (or embeds)
    a mobile item page.  The flag is computed once per distinct URL, after
    the aggregate."""
    hits = distinct_value_counts(actions(spark, data_dir), ["url"], "action_id", "hits")
    return hits.select("url", contains_flag("url", ITEM_PAGE_MARKER).alias("is_item_page"), "hits")


ITEM_PAGE_HITS_SQL = """
SELECT url,
       CAST(contains(url, 'https://m.shopdemo.example/item/') AS INTEGER) AS is_item_page,
       count(DISTINCT action_id) AS hits
FROM shop_actions
GROUP BY url
"""


def is_item_page(url: str | None) -> int | None:
    """The item-page check as a plain Python function of one URL."""
    if url is None:
        return None
    return 1 if ITEM_PAGE_MARKER in url else 0


def python_function_item_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item-page flag of every delivered row, computed by a user-written
    Python function (:func:`is_item_page`) run through an Arrow-batched UDF.
    Same answer as the built-in flag, on the slow path."""
    df = actions(spark, data_dir).select("action_id", "url")
    return apply_scalar(df, "is_item_page", is_item_page, ["url"], "int")


PYTHON_FUNCTION_ITEM_FLAG_SQL = """
SELECT action_id, url,
       CAST(contains(url, 'https://m.shopdemo.example/item/') AS INTEGER) AS is_item_page
FROM shop_actions
"""


def daily_item_page_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date: distinct actions, those on mobile item pages and
    their share.

    Copies are folded first with an aggregate keyed by (date, action_id),
    which spreads every date over many tasks; the per-date totals are then
    plain partial sums.
    """
    df = actions(spark, data_dir)
    per_action = df.groupBy(epoch_date("create_time").alias("event_date"), "action_id").agg(
        F.max(F.coalesce(contains_flag("url", ITEM_PAGE_MARKER), F.lit(0))).alias("on_item")
    )
    return per_action.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.sum("on_item").cast("long").alias("n_item_page"),
    ).withColumn("share", F.col("n_item_page") / F.col("n_actions"))


DAILY_ITEM_PAGE_SHARE_SQL = """
SELECT CAST(make_timestamp(create_time * 1000000) AS DATE) AS event_date,
       count(DISTINCT action_id) AS n_actions,
       count(DISTINCT CASE WHEN contains(url, 'https://m.shopdemo.example/item/') THEN action_id END) AS n_item_page,
       count(DISTINCT CASE WHEN contains(url, 'https://m.shopdemo.example/item/') THEN action_id END)
         / count(DISTINCT action_id) AS share
FROM shop_actions
GROUP BY 1
"""


def user_url_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper, the URLs of their distinct actions ordered by event time,
    then action id; NULL URLs left out, repeated URLs kept.

    One aggregate: each user's entries are gathered as a set, which drops
    replayed copies (identical entries) map-side before the shuffle, then
    sorted once by (create_time, action_id).
    """
    df = actions(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("url").isNotNull())
    entries = F.struct("create_time", "action_id", "url")
    ordered = F.sort_array(F.collect_set(entries))
    return df.groupBy("user_id").agg(F.transform(ordered, lambda e: e["url"]).alias("urls"))


USER_URL_LISTS_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, action_id, create_time, url FROM shop_actions
  WHERE user_id IS NOT NULL AND url IS NOT NULL
)
SELECT user_id, list(url ORDER BY create_time, action_id) AS urls
FROM a GROUP BY user_id
"""


# --------------------------------------------------------------------------
# counts by type, time and item


def action_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw ``action_type`` value as delivered (copies included), so
    case and spacing variants show up as separate rows."""
    return value_counts(actions(spark, data_dir), ["action_type"], "n_rows")


ACTION_TYPE_COUNTS_SQL = """
SELECT action_type, count(*) AS n_rows FROM shop_actions GROUP BY action_type
"""


def cart_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shoppers have each cart size, a shopper's cart size being
    their number of distinct add-to-cart actions."""
    df = actions(spark, data_dir).where(
        F.col("user_id").isNotNull() & (normalized_token("action_type") == F.lit("cart"))
    )
    sizes = distinct_value_counts(df, ["user_id"], "action_id", "cart_size")
    return size_distribution(sizes, "cart_size", "goods_sum", "user_num")


CART_SIZE_DISTRIBUTION_SQL = """
WITH carts AS (
  SELECT user_id, count(DISTINCT action_id) AS goods_sum FROM shop_actions
  WHERE user_id IS NOT NULL AND lower(trim(action_type, ' ')) = 'cart'
  GROUP BY user_id
)
SELECT goods_sum, count(*) AS user_num FROM carts GROUP BY goods_sum
"""


def hourly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actions per UTC hour of day and normalised action type."""
    df = actions(spark, data_dir).select(
        epoch_hour("create_time").alias("hour"),
        normalized_token("action_type").alias("action_type"),
        "action_id",
    )
    return distinct_value_counts(df, ["hour", "action_type"], "action_id", "n_actions")


HOURLY_ACTION_COUNTS_SQL = """
SELECT CAST(hour(make_timestamp(create_time * 1000000)) AS INTEGER) AS hour,
       lower(trim(action_type, ' ')) AS action_type,
       count(DISTINCT action_id) AS n_actions
FROM shop_actions GROUP BY 1, 2
"""


def _distinct_actions_and_users(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: distinct actions and distinct non-NULL shoppers.

    Copies are folded with one aggregate keyed by (key, action_id, user_id);
    the per-key totals then need a single distinct count (users).
    """
    folded = df.select(key, "action_id", "user_id").distinct()
    return folded.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.count_distinct("user_id").alias("n_users"),
    )


def weekday_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actions and distinct shoppers per ISO weekday of the event
    time (UTC)."""
    df = actions(spark, data_dir).withColumn("iso_weekday", iso_weekday("create_time"))
    return _distinct_actions_and_users(df, "iso_weekday").select("iso_weekday", "n_actions", "n_users")


WEEKDAY_ACTION_COUNTS_SQL = """
SELECT CAST(isodow(make_timestamp(create_time * 1000000)) AS VARCHAR) AS iso_weekday,
       count(DISTINCT action_id) AS n_actions,
       count(DISTINCT user_id) AS n_users
FROM shop_actions GROUP BY 1
"""


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active shoppers and distinct actions per calendar month of
    the event time (UTC)."""
    df = actions(spark, data_dir).withColumn("year_month", period_label("create_time"))
    return _distinct_actions_and_users(df, "year_month").select("year_month", "n_users", "n_actions")


MONTHLY_ACTIVE_USERS_SQL = """
SELECT strftime(make_timestamp(create_time * 1000000), '%Y-%m') AS year_month,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT action_id) AS n_actions
FROM shop_actions GROUP BY 1
"""


def item_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: distinct views, favourites, add-to-carts and purchases.

    Copies are folded by an aggregate keyed by (item, action, type), which
    spreads the hottest item over many tasks; the per-item counts are then
    partial sums combined map-side.
    """
    typed = actions(spark, data_dir).select(
        "item_id", "action_id", normalized_token("action_type").alias("t")
    )
    folded = typed.where(F.col("item_id").isNotNull() & F.col("t").isin(ACTION_TYPES)).distinct()
    return folded.groupBy("item_id").agg(
        *[F.count_if(F.col("t") == F.lit(t)).alias(f"n_{t}") for t in ACTION_TYPES]
    )


ITEM_ACTION_FUNNEL_SQL = """
WITH t AS (
  SELECT item_id, action_id, lower(trim(action_type, ' ')) AS t FROM shop_actions
  WHERE item_id IS NOT NULL AND lower(trim(action_type, ' ')) IN ('pv', 'fav', 'cart', 'buy')
)
SELECT item_id,
       count(DISTINCT CASE WHEN t = 'pv' THEN action_id END) AS n_pv,
       count(DISTINCT CASE WHEN t = 'fav' THEN action_id END) AS n_fav,
       count(DISTINCT CASE WHEN t = 'cart' THEN action_id END) AS n_cart,
       count(DISTINCT CASE WHEN t = 'buy' THEN action_id END) AS n_buy
FROM t GROUP BY item_id
"""


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category: distinct actions, distinct shoppers and
    distinct purchases.

    The catalog is cut to (item_id, cate_id) before the join, so Spark's own
    size estimate decides whether it is broadcast; otherwise adaptive
    execution splits the hot item's partition of the shuffle join.
    """
    acts = actions(spark, data_dir).select(
        "item_id",
        "action_id",
        "user_id",
        (normalized_token("action_type") == F.lit("buy")).alias("is_buy"),
    )
    catalog = read_table(spark, data_dir, ITEM_CATALOG).select("item_id", "cate_id")
    joined = acts.join(catalog, "item_id", "inner")
    folded = joined.select("cate_id", "action_id", "user_id", "is_buy").distinct()
    return folded.groupBy("cate_id").agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(F.col("is_buy")).alias("n_buy"),
    )


CATEGORY_ACTION_COUNTS_SQL = """
SELECT c.cate_id,
       count(DISTINCT a.action_id) AS n_actions,
       count(DISTINCT a.user_id) AS n_users,
       count(DISTINCT CASE WHEN lower(trim(a.action_type, ' ')) = 'buy' THEN a.action_id END) AS n_buy
FROM shop_actions a JOIN item_catalog c ON a.item_id = c.item_id
GROUP BY c.cate_id
"""


# --------------------------------------------------------------------------
# data quality and cleaning


def url_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL of every delivered action as one numbered list in action order."""
    return numbered_values(actions(spark, data_dir), "url", ["action_id"])


URL_COLUMN_LIST_SQL = "SELECT row_number() OVER (ORDER BY action_id, url NULLS FIRST) AS position, url FROM shop_actions"


def missing_share_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column of the action log, the periods of arrival days in which the
    same share of its cells is missing: a new one begins where, say, a faulty
    client was released or mended.  One aggregate per day precedes the search."""
    log = actions(spark, data_dir)
    missing = {c: F.col(c).isNull() | (F.col(c) == "") if kind == "string" else F.col(c).isNull() for c, kind in log.dtypes}
    daily = log.groupBy(epoch_date(F.unix_seconds("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.coalesce(gap, F.lit(True))).alias(f"gaps_{c}") for c, gap in missing.items()]
    )
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"gaps_{c}").alias("hits")) for c in missing]))
    return share_periods(daily.select("day", "n_rows", cells)).withColumnRenamed("share", "missing_share")


def action_log_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and empty-string cells per column of the action log (copies
    included), ranked by total missing.  One aggregate over one scan."""
    return missing_ranking(actions(spark, data_dir))


ACTION_LOG_MISSING_REPORT_SQL = """
WITH c AS (
  SELECT * FROM (VALUES
    ('action_id', 0, (SELECT count(*) FROM shop_actions WHERE action_id IS NULL), 0),
    ('user_id', 1, (SELECT count(*) FROM shop_actions WHERE user_id IS NULL), 0),
    ('item_id', 2, (SELECT count(*) FROM shop_actions WHERE item_id IS NULL), 0),
    ('action_type', 3, (SELECT count(*) FROM shop_actions WHERE action_type IS NULL),
                       (SELECT count(*) FROM shop_actions WHERE action_type = '')),
    ('create_time', 4, (SELECT count(*) FROM shop_actions WHERE create_time IS NULL), 0),
    ('received_at', 5, (SELECT count(*) FROM shop_actions WHERE received_at IS NULL), 0),
    ('url', 6, (SELECT count(*) FROM shop_actions WHERE url IS NULL),
               (SELECT count(*) FROM shop_actions WHERE url = ''))
  ) AS t(column_name, ordinal, n_null, n_blank)
)
SELECT column_name, CAST(n_null AS BIGINT) AS n_null, CAST(n_blank AS BIGINT) AS n_blank,
       CAST(n_null + n_blank AS BIGINT) AS n_missing,
       CAST(row_number() OVER (ORDER BY n_null + n_blank DESC, ordinal) AS INTEGER) AS rank
FROM c
"""


def exact_dedup_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action log with replayed copies removed (distinct rows, all seven
    columns), written as a clean table and returned from what was written."""
    clean = actions(spark, data_dir).dropDuplicates()
    return write_table(clean, f"{new_run_dir(spark, 'clean_actions')}/shop_actions")


EXACT_DEDUP_ACTIONS_SQL = "SELECT DISTINCT * FROM shop_actions"


# --------------------------------------------------------------------------
# activity outliers


def _activity(df: DataFrame, key: str) -> DataFrame:
    return distinct_value_counts(df.where(F.col(key).isNotNull()), [key], "action_id", "n_actions")


def _activity_outliers(df: DataFrame, key: str) -> DataFrame:
    # One row per key, written once: the quartiles and the final filter both
    # read it instead of each re-reading the whole log.
    shared_dir(df.sparkSession)
    activity = _activity(df, key).checkpoint(eager=True)
    bounds = iqr_bounds(exact_quantiles(activity, ["n_actions"]))
    fences = bounds.select(F.struct("lower", "upper")).scalar()
    v = F.col("n_actions")
    return activity.where((v < fences["lower"]) | (v > fences["upper"]))


def bot_user_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers whose number of distinct actions is strictly outside the
    Tukey fences (exact quartiles, k = 1.5) of per-shopper activity, such as
    crawler accounts."""
    return _activity_outliers(actions(spark, data_dir), "user_id")


_ACTIVITY_OUTLIERS_SQL = """
WITH act AS (
  SELECT {key}, count(DISTINCT action_id) AS n_actions FROM shop_actions
  WHERE {key} IS NOT NULL GROUP BY {key}
), ranked AS (
  SELECT n_actions, row_number() OVER (ORDER BY n_actions) AS r, count(*) OVER () AS n FROM act
), q AS (
  SELECT max(CASE WHEN r = greatest(1, ceil(0.25 * n)) THEN n_actions END) AS q1,
         max(CASE WHEN r = greatest(1, ceil(0.75 * n)) THEN n_actions END) AS q3
  FROM ranked
)
SELECT {key}, n_actions FROM act, q
WHERE n_actions < q1 - 1.5 * (q3 - q1) OR n_actions > q3 + 1.5 * (q3 - q1)
"""

BOT_USER_SCREEN_SQL = _ACTIVITY_OUTLIERS_SQL.format(key="user_id")


def item_popularity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose number of distinct actions is strictly outside the Tukey
    fences (exact quartiles, k = 1.5) of per-item activity."""
    return _activity_outliers(actions(spark, data_dir), "item_id")


ITEM_POPULARITY_OUTLIERS_SQL = _ACTIVITY_OUTLIERS_SQL.format(key="item_id")


def approx_user_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and third quartiles of per-shopper distinct action counts from
    a quantile sketch at a relative rank error of 0.05."""
    activity = _activity(actions(spark, data_dir), "user_id")
    q = approx_quantiles(activity, ["n_actions"], relative_error=0.05)
    return q.select(F.col("q1").cast("long").alias("q1"), F.col("q3").cast("long").alias("q3"))


# --------------------------------------------------------------------------
# behaviour features


def category_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category: distinct views, add-to-carts and purchases, the
    cart rate (carts per view) and the buy rate (purchases per cart); a rate
    is NULL when its denominator is 0.  Copies are folded by an aggregate
    keyed by (category, action, type) after the catalog join."""
    typed = actions(spark, data_dir).select(
        "item_id", "action_id", normalized_token("action_type").alias("t")
    ).where(F.col("t").isin("pv", "cart", "buy"))
    catalog = read_table(spark, data_dir, ITEM_CATALOG).select("item_id", "cate_id")
    folded = typed.join(catalog, "item_id", "inner").select("cate_id", "action_id", "t").distinct()
    counts = folded.groupBy("cate_id").agg(
        *[F.count_if(F.col("t") == F.lit(t)).alias(f"n_{t}") for t in ("pv", "cart", "buy")]
    )
    return counts.withColumns(
        {
            "cart_rate": F.try_divide(F.col("n_cart"), F.col("n_pv").cast("double")),
            "buy_rate": F.try_divide(F.col("n_buy"), F.col("n_cart").cast("double")),
        }
    )


CATEGORY_CONVERSION_RATES_SQL = """
WITH f AS (
  SELECT DISTINCT c.cate_id, a.action_id, lower(trim(a.action_type, ' ')) AS t
  FROM shop_actions a JOIN item_catalog c ON a.item_id = c.item_id
  WHERE lower(trim(a.action_type, ' ')) IN ('pv', 'cart', 'buy')
), n AS (
  SELECT cate_id, count(*) FILTER (WHERE t = 'pv') AS n_pv, count(*) FILTER (WHERE t = 'cart') AS n_cart,
         count(*) FILTER (WHERE t = 'buy') AS n_buy
  FROM f GROUP BY cate_id
)
SELECT cate_id, n_pv, n_cart, n_buy,
       CASE WHEN n_pv > 0 THEN n_cart / n_pv END AS cart_rate,
       CASE WHEN n_cart > 0 THEN n_buy / n_cart END AS buy_rate
FROM n
"""


def user_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per shopper with at least one action: distinct
    actions, distinct actions of each type (after trimming and lower-casing),
    the number of distinct UTC days with an action, and the first and last
    event time.  Event times of 0 (an unset client clock) are left out of
    the day count and the first/last times, which are NULL when no other
    time is known.  Copies are folded first by an aggregate keyed by
    (shopper, action), which spreads the crawler account over many tasks."""
    df = actions(spark, data_dir).where(F.col("user_id").isNotNull())
    folded = df.select(
        "user_id", "action_id", normalized_token("action_type").alias("t"), "create_time"
    ).distinct()
    known = F.col("create_time") > 0
    return folded.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_actions"),
        *[F.count_if(F.col("t") == F.lit(t)).alias(f"n_{t}") for t in ACTION_TYPES],
        F.count_distinct(F.when(known, epoch_date("create_time"))).alias("active_days"),
        F.min(F.when(known, F.col("create_time"))).alias("first_action_time"),
        F.max(F.when(known, F.col("create_time"))).alias("last_action_time"),
    )


USER_BEHAVIOR_FEATURES_SQL = """
WITH f AS (
  SELECT DISTINCT user_id, action_id, lower(trim(action_type, ' ')) AS t, create_time
  FROM shop_actions WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS n_actions,
       count(*) FILTER (WHERE t = 'pv') AS n_pv, count(*) FILTER (WHERE t = 'fav') AS n_fav,
       count(*) FILTER (WHERE t = 'cart') AS n_cart, count(*) FILTER (WHERE t = 'buy') AS n_buy,
       count(DISTINCT CASE WHEN create_time > 0 THEN CAST(make_timestamp(create_time * 1000000) AS DATE) END) AS active_days,
       min(CASE WHEN create_time > 0 THEN create_time END) AS first_action_time,
       max(CASE WHEN create_time > 0 THEN create_time END) AS last_action_time
FROM f GROUP BY user_id
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item the ten items most often bought by the same shoppers, so that
    shoppers without ratings get recommendations too."""
    return bought_together(actions(spark, data_dir).where(normalized_token("action_type") == "buy"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM shop_actions WHERE lower(trim(action_type, ' ')) = 'buy')
SELECT a.item_id, CAST(row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, o.item_id) AS INTEGER) AS rank,
       o.item_id AS other_id, count(*) AS n_shoppers
FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id
GROUP BY a.item_id, o.item_id QUALIFY rank <= 10
"""


def shop_day_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date, summaries of its distinct shoppers and purchase prices,
    ready to be stored and merged over any range of days."""
    is_buy = F.coalesce(normalized_token("action_type") == F.lit("buy"), F.lit(False))
    once = actions(spark, data_dir).select("action_id", "create_time", "user_id", F.when(is_buy, F.col("item_id")).alias("item_id"))
    prices = read_table(spark, data_dir, ITEM_CATALOG).select("item_id", "price")
    priced = once.dropDuplicates(["action_id"]).join(prices, "item_id", "left")
    return daily_summaries(priced, epoch_date("create_time"), F.col("user_id"), F.col("price"))


def rolling_shop_summary(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Distinct shoppers and quartiles of purchase prices over the ``days`` dates that
    end with each active date, answered from stored daily summaries."""
    stored = write_table(shop_day_summaries(spark, data_dir), f"{new_run_dir(spark, 'shop-days')}/summaries")
    ranges = stored.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))
    found = summarize_ranges(stored, ranges)
    return found.select("last_day", F.col("n_ids").alias("n_users"), F.col("q1").alias("q1_price"), F.col("q3").alias("q3_price"))
