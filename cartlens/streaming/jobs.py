"""Streaming jobs over arriving action rows, ad requests and card export
files.

Every job reads a folder of arriving Parquet files with a fixed schema, keeps
its progress in a checkpoint folder and writes to a sink that tolerates
replays, so a job can be stopped and restarted at any point without losing or
double-counting rows:

* de-duplicated logs go to Spark's file sink, which commits each micro-batch
  exactly once through its own log;
* running aggregates go to a changelog (see :mod:`cartlens.streaming.changelog`)
  written per micro-batch, and readers take each key's latest row;
* replayed copies of an action or request are dropped by streaming
  de-duplication on the id (:func:`drop_replays`).  By default the state
  remembers every id seen, exact whatever the replay delay; it grows with
  the number of distinct ids, so run with the RocksDB state store provider.
  Given a ``replay_horizon``, state is bounded by the watermark instead.

``start_*`` functions start a query and return it; ``*_table`` functions read
the current result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StructType

from cartlens.functions.calendar import SECONDS_PER_HOUR, epoch_timestamp
from cartlens.functions.text import contains_flag, normalized_token
from cartlens.operators.profiling import (
    missing_count_aggs,
    missing_counts_long,
    rank_missing,
)
from cartlens.plans.actions import ITEM_PAGE_MARKER
from cartlens.sources.card_csv import (
    CARD_HEADER,
    classified_schema,
    write_classified,
    written_bad_lines,
    written_records,
)
from cartlens.sources.tables import AD_REQUEST_SCHEMA, CARD_LINE_SCHEMA, SHOP_ACTION_SCHEMA
from cartlens.streaming.changelog import changelog_writer, latest_rows, read_batch, read_changelog


def _trigger_kwargs(trigger: dict | None) -> dict:
    return trigger if trigger is not None else {"availableNow": True}


def drop_replays(
    stream: DataFrame, id_col: str, horizon: str | None = None, time_col: str | None = None
) -> DataFrame:
    """Keeps the first row of every id.

    Without ``horizon`` the state remembers every id ever seen, which is
    exact whatever the replay delay.  With ``horizon`` (such as "3 days") and
    an arrival-time column ``time_col``, ids are remembered only until the
    watermark passes them, which bounds the state; a copy arriving later than
    that would be counted again.
    """
    if horizon is None:
        return stream.dropDuplicates([id_col])
    if time_col is None:
        raise ValueError("a replay horizon needs the arrival-time column")
    return stream.withWatermark(time_col, horizon).dropDuplicatesWithinWatermark([id_col])


def read_arrivals(
    spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir``, oldest
    first, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def action_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return read_arrivals(spark, source_dir, SHOP_ACTION_SCHEMA, files_per_batch)


def ad_request_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return read_arrivals(spark, source_dir, AD_REQUEST_SCHEMA, files_per_batch)


def card_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving Parquet tables of raw lines ``(file_name, line_no, line)``."""
    return read_arrivals(spark, source_dir, CARD_LINE_SCHEMA, files_per_batch)


def card_csv_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving CSV export files, each read whole and cut into numbered
    lines ``(file_name, line_no, line)``, so all lines of a file arrive in
    the same micro-batch.  For exports of bounded size (some 50,000 lines a
    file); load larger files with ``cartlens.sources.card_csv.read_integer_csv``."""
    files = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(source_dir, wholetext=True)
        .select(F.input_file_name().alias("file_name"), "value")
    )
    body = F.regexp_replace("value", "(\\r\\n|\\r|\\n)\\z", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\\r\\n|\\r|\\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _start_changelog(
    agg: DataFrame, name: str, checkpoint: str, output: str, trigger: dict | None
) -> StreamingQuery:
    return (
        agg.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(changelog_writer(output))
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger_kwargs(trigger))
        .start()
    )


# --------------------------------------------------------------------------
# de-duplicated action log


def start_action_dedup(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    replay_horizon: str | None = None,
) -> StreamingQuery:
    """Writes each action once, the first time its id is seen, to a Parquet
    log at ``output`` (file sink, exactly once per micro-batch)."""
    return (
        drop_replays(actions, "action_id", replay_horizon, "received_at")
        .writeStream.queryName("action_dedup")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**_trigger_kwargs(trigger))
        .start()
    )


def clean_action_log(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of the de-duplicated action log (the file sink's
    log decides which files are committed)."""
    return spark.read.schema(SHOP_ACTION_SCHEMA).parquet(output)


# --------------------------------------------------------------------------
# running counts over distinct actions

_URL_HITS = StructType().add("url", "string").add("hits", "long")


def start_url_hits(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    replay_horizon: str | None = None,
) -> StreamingQuery:
    """Keeps distinct actions per URL current (see :func:`drop_replays` for
    ``replay_horizon``)."""
    unique = drop_replays(actions, "action_id", replay_horizon, "received_at")
    agg = unique.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return _start_changelog(agg, "url_hits", checkpoint, output, trigger)


def url_hits_table(spark: SparkSession, output: str, marker: str = ITEM_PAGE_MARKER) -> DataFrame:
    """``(url, is_item_page, hits)`` as of the last committed micro-batch."""
    hits = latest_rows(spark, output, _URL_HITS, ["url"])
    return hits.select("url", contains_flag("url", marker).alias("is_item_page"), "hits")


_CART_SIZES = StructType().add("user_id", "long").add("goods_sum", "long")


def start_cart_sizes(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    replay_horizon: str | None = None,
) -> StreamingQuery:
    """Keeps every shopper's number of distinct add-to-cart actions
    current; the size distribution is derived when read."""
    carts = actions.where(
        F.col("user_id").isNotNull() & (normalized_token("action_type") == F.lit("cart"))
    )
    agg = drop_replays(carts, "action_id", replay_horizon, "received_at").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("goods_sum")
    )
    return _start_changelog(agg, "cart_sizes", checkpoint, output, trigger)


def cart_size_distribution_table(spark: SparkSession, output: str) -> DataFrame:
    """``(goods_sum, user_num)`` from every shopper's latest cart size."""
    sizes = latest_rows(spark, output, _CART_SIZES, ["user_id"])
    return sizes.groupBy("goods_sum").agg(F.count(F.lit(1)).alias("user_num"))


_TYPE_COUNTS = StructType().add("action_type", "string").add("n_actions", "long")


def start_action_type_counts(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    replay_horizon: str | None = None,
) -> StreamingQuery:
    """Keeps distinct actions per normalised action type current."""
    typed = drop_replays(actions, "action_id", replay_horizon, "received_at").select(
        normalized_token("action_type").alias("action_type")
    )
    agg = typed.groupBy("action_type").agg(F.count(F.lit(1)).alias("n_actions"))
    return _start_changelog(agg, "action_type_counts", checkpoint, output, trigger)


def action_type_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, _TYPE_COUNTS, ["action_type"])


# --------------------------------------------------------------------------
# missing cells over every delivered row


def start_missing_counts(
    actions: DataFrame, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps NULL and empty-string counts of every column current (copies
    included): one global aggregate row per micro-batch."""
    agg = actions.agg(*missing_count_aggs(actions.schema))
    return _start_changelog(agg, "missing_counts", checkpoint, output, trigger)


def missing_counts_table(
    spark: SparkSession, output: str, schema: StructType = SHOP_ACTION_SCHEMA
) -> DataFrame:
    """``(column_name, n_null, n_blank, n_missing, rank)`` from the latest
    aggregate row; all counts 0 before the first row arrives."""
    wide_schema = StructType()
    for i in range(len(schema.fields)):
        wide_schema = wide_schema.add(f"n{i}", "long").add(f"b{i}", "long")
    log = read_changelog(spark, output, wide_schema)
    latest = log.agg(F.max_by(F.struct(*wide_schema.fieldNames()), "batch_id").alias("v"))
    wide = latest.select(
        *[F.coalesce(F.col(f"v.{n}"), F.lit(0)).alias(n) for n in wide_schema.fieldNames()]
    )
    return rank_missing(missing_counts_long(wide, schema))


# --------------------------------------------------------------------------
# ad requests


_SLOT_COUNTS = StructType().add("slot", "string").add("n_requests", "long").add("n_clicks", "long")


def start_slot_click_counts(
    requests: DataFrame,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
    replay_horizon: str | None = None,
) -> StreamingQuery:
    """Keeps distinct requests and their clicks per slot current; with
    ``replay_horizon`` the serve time bounds the de-duplication state."""
    timed = requests.withColumn("served_at", epoch_timestamp("request_time"))
    agg = drop_replays(timed, "request_id", replay_horizon, "served_at").groupBy("slot").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("clicked").cast("long").alias("n_clicks")
    )
    return _start_changelog(agg, "slot_click_counts", checkpoint, output, trigger)


def slot_click_counts_table(spark: SparkSession, output: str) -> DataFrame:
    counts = latest_rows(spark, output, _SLOT_COUNTS, ["slot"])
    return counts.withColumn("click_rate", F.col("n_clicks") / F.col("n_requests"))


# --------------------------------------------------------------------------
# event-time hours with a lateness allowance


def start_hourly_actions(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    lateness: str = "2 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Counts distinct actions per event-time hour (``create_time``).  An
    hour is final, and written once, when the watermark (latest event time
    seen minus ``lateness``) passes its end; rows whose event time is
    already behind the watermark are dropped (judged, as Spark does for
    chained stateful operators, against the watermark of the previous
    micro-batch).  Copies are counted once; the de-duplication state is
    bounded by the watermark.  Output: Parquet at ``output`` via the file sink."""
    timed = actions.withColumn("event_ts", epoch_timestamp("create_time"))
    # Copies are identical rows, so (id, event time) identifies an action.
    # With the event time in the key the de-duplication drops rows behind
    # the watermark itself and hands the same watermark on to the windows.
    deduped = timed.withWatermark("event_ts", lateness).dropDuplicates(["action_id", "event_ts"])
    hourly = deduped.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_actions")
    )
    out = hourly.select(
        F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "n_actions"
    )
    return (
        out.writeStream.queryName("hourly_actions")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**_trigger_kwargs(trigger))
        .start()
    )


def hourly_actions_table(spark: SparkSession, output: str) -> DataFrame:
    schema = StructType().add("hour_start", "timestamp").add("hour_end", "timestamp").add("n_actions", "long")
    return spark.read.schema(schema).parquet(output)


_HOUR_COUNTS = StructType().add("hour_start", "timestamp").add("n_actions", "long").add("latest", "timestamp")
_CLOSED_HOURS = StructType().add("hour_start", "timestamp").add("n_actions", "long")
_CLOCK = StructType().add("latest", "timestamp")


def _moved_clock(spark: SparkSession, output: str, batch_id: int, arrived: DataFrame):
    """The latest arrival of all earlier batches, and that including ``arrived``
    (one column of times), which is stored for the next batch."""
    earlier = read_batch(spark, f"{output}/clock", batch_id - 1, _CLOCK)
    changelog_writer(f"{output}/clock")(earlier.union(arrived).agg(F.max("latest").alias("latest")).coalesce(1), batch_id)
    before, now = (read_batch(spark, f"{output}/clock", n, _CLOCK).first() for n in (batch_id - 1, batch_id))
    return before and before[0], now[0]


def closed_hours_writer(output: str, lateness_hours: int):
    """A ``foreachBatch`` function for running counts per hour.  It reports the hours
    that closed with this micro-batch: those whose closing time lies after the latest
    arrival of all earlier batches, but not after the latest arrival now.  Counts of
    hours still open are handed from batch to batch, so a batch reads only those.  All
    tables have one folder per micro-batch, so a replayed batch replaces its own output."""
    counts_path, open_path = f"{output}/counts", f"{output}/open"
    closes = F.col("hour_start") + F.make_dt_interval(hours=F.lit(lateness_hours + 1))

    def write(counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        changelog_writer(counts_path)(counts, batch_id)
        changed = read_batch(spark, counts_path, batch_id, _HOUR_COUNTS)
        before, now = _moved_clock(spark, output, batch_id, changed.select("latest"))
        if before is not None:
            changed = changed.where(closes > F.lit(before))
        waiting = read_batch(spark, open_path, batch_id - 1, _CLOSED_HOURS).withColumn("new", F.lit(False))
        both = waiting.unionByName(changed.drop("latest").withColumn("new", F.lit(True)))
        current = both.groupBy("hour_start").agg(F.max_by("n_actions", "new").alias("n_actions"))
        is_closed = F.coalesce(closes <= F.lit(now).cast("timestamp"), F.lit(False))
        changelog_writer(f"{output}/closed")(current.where(is_closed & (F.col("n_actions") > 0)), batch_id)
        changelog_writer(open_path)(current.where(~is_closed), batch_id)

    return write


def start_closed_hours(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    lateness_hours: int = 24,
    trigger: dict | None = None,
    replay_horizon: str | None = None,
) -> StreamingQuery:
    """Counts distinct actions per event-time hour and reports each hour once,
    when it has closed: ``lateness_hours`` after its end, by arrival time.

    An action counts if it arrives before its hour closes.  That depends on the
    action alone, not on how arrivals are cut into micro-batches, so the result
    is the same for any batch size and after any restart.  Actions must arrive
    in the order of ``received_at``; replayed copies may come at any time."""
    hour = epoch_timestamp(F.col("create_time") - F.pmod("create_time", F.lit(SECONDS_PER_HOUR)))
    in_time = F.col("received_at") < hour + F.make_dt_interval(hours=F.lit(lateness_hours + 1))
    counts = (
        drop_replays(actions, "action_id", replay_horizon, "received_at")
        .groupBy(hour.alias("hour_start"))
        .agg(F.count_if(in_time).alias("n_actions"), F.max("received_at").alias("latest"))
    )
    return (
        counts.writeStream.queryName("closed_hours")
        .outputMode("update")
        .foreachBatch(closed_hours_writer(output, lateness_hours))
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger_kwargs(trigger))
        .start()
    )


def closed_hours_table(spark: SparkSession, output: str) -> DataFrame:
    """``(hour_start, n_actions)`` of every hour reported so far."""
    return read_changelog(spark, f"{output}/closed", _CLOSED_HOURS).drop("batch_id")


# --------------------------------------------------------------------------
# abandoned carts

_CARTS = (
    StructType().add("user_id", "long").add("opened_at", "timestamp").add("last_added_at", "timestamp").add("item_ids", ArrayType(LongType()))
)


def abandoned_carts_writer(output: str, hours: int):
    """A ``foreachBatch`` function for distinct actions.  Open carts are handed from
    batch to batch; each batch continues them with its own actions, and reports those
    that have waited ``hours`` by the latest arrival.  All tables have one folder per
    micro-batch, so a replayed batch replaces its own output."""
    wait = F.make_dt_interval(hours=F.lit(hours))
    in_order = Window.partitionBy("user_id").orderBy("at", F.col("action_id").asc_nulls_first())

    def write(actions: DataFrame, batch_id: int) -> None:
        spark = actions.sparkSession
        # Only carts and purchases are kept; all other actions end in one row with their latest arrival.
        kept = {"user_id": F.col("user_id"), "action_id": F.col("action_id"), "type": normalized_token("action_type"), "item_id": F.col("item_id")}
        matters = F.col("user_id").isNotNull() & kept["type"].isin("cart", "buy")
        changelog_writer(f"{output}/arrived")(
            actions.groupBy(*[F.when(matters, column).alias(name) for name, column in kept.items()]).agg(F.max("received_at").alias("at")), batch_id
        )
        arrived = spark.read.schema("user_id long, action_id long, type string, at timestamp, item_id long").parquet(f"{output}/arrived/batch_id={batch_id}")
        _, now = _moved_clock(spark, output, batch_id, arrived.select(F.col("at").alias("latest")))
        # A cart still open stands before the new actions as one more addition to it.
        steps = arrived.where("user_id IS NOT NULL").select(
            "user_id", "action_id", "type", "at", F.col("at").alias("opened_at"), F.array_compact(F.array("item_id")).alias("item_ids")
        )
        steps = steps.unionByName(
            read_batch(spark, f"{output}/open", batch_id - 1, _CARTS)
            .withColumnRenamed("last_added_at", "at")
            .withColumns({"action_id": F.lit(None).cast("long"), "type": F.lit("cart")})
        )
        continues = (F.lag("type").over(in_order) == "cart") & (F.col("at") < F.lag("at").over(in_order) + wait)
        bought = (F.lead("type").over(in_order) == "buy") & (F.lead("at").over(in_order) < F.col("at") + wait)
        marked = steps.withColumns({"opens": (~F.coalesce(continues, F.lit(False))).cast("long"), "bought": F.coalesce(bought, F.lit(False))})
        carts = (
            marked.withColumn("cart", F.sum("opens").over(in_order))
            .where("type = 'cart'")
            .groupBy("user_id", "cart")
            .agg(
                F.min("opened_at").alias("opened_at"),
                F.max("at").alias("last_added_at"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
                F.bool_or("bought").alias("bought"),
            )
            .where("NOT bought")
            .drop("cart", "bought")
            .persist(StorageLevel.DISK_ONLY)  # both tables are taken from it
        )
        is_abandoned = F.col("last_added_at") + wait <= F.lit(now).cast("timestamp")
        try:
            changelog_writer(f"{output}/abandoned")(carts.where(is_abandoned), batch_id)
            changelog_writer(f"{output}/open")(carts.where(~is_abandoned), batch_id)
        finally:
            carts.unpersist()

    return write


def start_abandoned_carts(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    hours: int = 24,
    trigger: dict | None = None,
    replay_horizon: str | None = None,
) -> StreamingQuery:
    """Reports each cart once when ``hours`` have passed since its latest addition
    without a purchase, by arrival time.

    A shopper's first 'cart' action opens a cart, later ones add to it, and any 'buy'
    before the time is up closes it.  Actions must arrive in the order of
    ``received_at``; replayed copies may come at any time.  Neither the size of the
    micro-batches nor a restart changes the result."""
    return (
        drop_replays(actions, "action_id", replay_horizon, "received_at")
        .writeStream.queryName("abandoned_carts")
        .foreachBatch(abandoned_carts_writer(output, hours))
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger_kwargs(trigger))
        .start()
    )


def abandoned_carts_table(spark: SparkSession, output: str) -> DataFrame:
    """``(user_id, opened_at, last_added_at, item_ids)`` of every cart reported so far."""
    return read_changelog(spark, f"{output}/abandoned", _CARTS).drop("batch_id")


# --------------------------------------------------------------------------
# card export files


def card_ingest_writer(output: str, header: str = CARD_HEADER):
    """A ``foreachBatch`` function that classifies the arrived lines and writes
    them in one pass under ``batch_id=<n>``, so a replayed micro-batch replaces
    its own output."""

    def write(lines: DataFrame, batch_id: int) -> None:
        write_classified(lines, f"{output}/batch_id={batch_id}", header, mode="overwrite")

    return write


def start_card_ingest(
    lines: DataFrame,
    checkpoint: str,
    output: str,
    header: str = CARD_HEADER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingests card export lines as their files arrive."""
    return (
        lines.writeStream.queryName("card_ingest")
        .foreachBatch(card_ingest_writer(output, header))
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger_kwargs(trigger))
        .start()
    )


def ingested_cards(spark: SparkSession, output: str, header: str = CARD_HEADER) -> DataFrame:
    return written_records(read_changelog(spark, output, classified_schema(header)), header)


def quarantined_lines(spark: SparkSession, output: str, header: str = CARD_HEADER) -> DataFrame:
    return written_bad_lines(read_changelog(spark, output, classified_schema(header)))
