"""Streaming sinks survive a failure in the middle of a micro-batch: the
batch is replayed on restart and replaces its own output."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartlens.sources.tables import SHOP_ACTION_SCHEMA
from cartlens.streaming import jobs as S
from cartlens.streaming.changelog import changelog_writer, latest_rows


def _actions(spark, rows):
    return spark.createDataFrame(rows, SHOP_ACTION_SCHEMA)


def _row(action_id, url, action_type="pv", user_id=1):
    import datetime

    return (action_id, user_id, 10, action_type, 1772323200 + action_id, datetime.datetime(2026, 3, 1), url)


BATCHES = [
    [_row(1, "a"), _row(2, "b"), _row(2, "b")],
    [_row(2, "b"), _row(3, "a"), _row(4, None)],
    [_row(5, "a"), _row(1, "a")],
]


def _arrive(spark, source, batches):
    for rows in batches:
        _actions(spark, rows).coalesce(1).write.mode("append").parquet(source)


def test_changelog_replay_after_crash_does_not_double_count(spark, tmp_path):
    source, checkpoint, output = (str(tmp_path / p) for p in ("src", "ckpt", "out"))
    _arrive(spark, source, BATCHES)
    agg = (
        S.action_stream(spark, source)
        .dropDuplicates(["action_id"])
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    write = changelog_writer(output)
    crashed = []

    def crash_once(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated failure after the batch was written")

    def start(fn):
        return (
            agg.writeStream.outputMode("update")
            .foreachBatch(fn)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    with pytest.raises(StreamingQueryException):
        start(crash_once).awaitTermination()
    start(write).awaitTermination()
    schema = "url string, hits long"
    from pyspark.sql.types import StructType

    got = {r["url"]: r["hits"] for r in latest_rows(spark, output, StructType.fromDDL(schema), ["url"]).collect()}
    assert got == {"a": 3, "b": 1, None: 1}


def test_dedup_file_sink_survives_restart(spark, tmp_path):
    source, checkpoint, output = (str(tmp_path / p) for p in ("src", "ckpt", "out"))
    _arrive(spark, source, BATCHES[:2])
    S.start_action_dedup(S.action_stream(spark, source), checkpoint, output).awaitTermination()
    _arrive(spark, source, BATCHES[2:])
    S.start_action_dedup(S.action_stream(spark, source), checkpoint, output).awaitTermination()
    ids = sorted(r["action_id"] for r in S.clean_action_log(spark, output).collect())
    assert ids == [1, 2, 3, 4, 5]


def test_cart_sizes_move_between_sizes(spark, tmp_path):
    source, checkpoint, output = (str(tmp_path / p) for p in ("src", "ckpt", "out"))
    rows = [
        [_row(1, "c", "cart", 7), _row(2, "c", " CART", 7), _row(3, "c", "cart", 8)],
        [_row(4, "c", "cart", 7), _row(4, "c", "cart", 7), _row(5, "c", "pv", 8), _row(6, "c", "cart", None)],
    ]
    _arrive(spark, source, rows)
    S.start_cart_sizes(S.action_stream(spark, source), checkpoint, output).awaitTermination()
    got = sorted(tuple(r) for r in S.cart_size_distribution_table(spark, output).collect())
    assert got == [(1, 1), (3, 1)]


def test_missing_counts_before_any_batch_are_zero(spark, tmp_path):
    out = S.missing_counts_table(spark, str(tmp_path / "nothing-yet"))
    assert [r["n_missing"] for r in out.collect()] == [0] * 7


def test_compacted_changelog_reads_the_same(spark, tmp_path):
    from pyspark.sql.types import StructType

    from cartlens.streaming.changelog import compact_changelog

    out = str(tmp_path / "log")
    write = changelog_writer(out)
    schema = StructType.fromDDL("k string, n long")
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [(None, 5)], [("b", 3)]]
    for i, rows in enumerate(batches[:3]):
        write(spark.createDataFrame(rows, schema), i)
    assert compact_changelog(spark, out, schema, ["k"]) == 2
    write(spark.createDataFrame(batches[3], schema), 3)
    got = {r["k"]: r["n"] for r in latest_rows(spark, out, schema, ["k"]).collect()}
    assert got == {"a": 2, "b": 3, None: 5}
    assert compact_changelog(spark, out, schema, ["k"]) == 3
    again = {r["k"]: r["n"] for r in latest_rows(spark, out, schema, ["k"]).collect()}
    assert again == got


def test_bounded_replay_horizon_still_drops_near_copies(spark, tmp_path):
    source, checkpoint, output = (str(tmp_path / p) for p in ("src", "ckpt", "out"))
    _arrive(spark, source, BATCHES)
    S.start_url_hits(S.action_stream(spark, source), checkpoint, output, replay_horizon="3 days").awaitTermination()
    got = {r["url"]: r["hits"] for r in S.url_hits_table(spark, output).collect()}
    assert got == {"a": 3, "b": 1, None: 1}


def test_card_csv_files_stream_into_cards_and_quarantine(spark, tmp_path):
    from cartlens.sources.card_csv import CARD_HEADER

    source = tmp_path / "landing"
    source.mkdir()
    # made-up export files for the test: records, a header copy and broken lines
    (source / "a.csv").write_text(f"{CARD_HEADER}\n1,1,3,1,100,4,0,50,0\n2,2,5,2, 300,9,1,60,1\n{CARD_HEADER}\n3,1,3,1,n/a,4,0,50,0\n")
    checkpoint, output = str(tmp_path / "ckpt"), str(tmp_path / "out")
    S.start_card_ingest(S.card_csv_stream(spark, str(source)), checkpoint, output).awaitTermination()
    (source / "b.csv").write_text(f"{CARD_HEADER}\r\n4,1,3,1,5,4,0,50,0\r\n\r\n")
    S.start_card_ingest(S.card_csv_stream(spark, str(source)), checkpoint, output).awaitTermination()
    cards = sorted((r["custID"], r["balance"]) for r in S.ingested_cards(spark, output).collect())
    assert cards == [(1, 100), (2, 300), (4, 5)]
    bad = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in S.quarantined_lines(spark, output).collect())
    assert bad == [("a.csv", 5, "3,1,3,1,n/a,4,0,50,0"), ("b.csv", 3, "")]


def _at(action_id, hh, mm):
    import datetime

    base = 1772323200  # 2026-03-01 00:00:00 UTC
    return (action_id, 1, 10, "pv", base + hh * 3600 + mm * 60, datetime.datetime(2026, 3, 1), "u")


def test_hourly_counts_drop_rows_later_than_the_allowance(spark, tmp_path):
    source, checkpoint, output = (str(tmp_path / p) for p in ("src", "ckpt", "out"))
    # Late rows are judged against the watermark of the batch before, as
    # Spark does for chained stateful operators.
    batches = [
        [_at(1, 10, 5), _at(2, 11, 15), _at(3, 13, 40)],  # watermark -> 11:40
        [_at(5, 12, 30), _at(3, 13, 40)],  # 12:30 is within the allowance; a copy
        [_at(4, 9, 30), _at(7, 13, 50)],  # 9:30 is behind 11:40 and dropped
        [_at(6, 20, 0)],  # watermark -> 18:00
        [_at(8, 20, 10)],  # hours up to 17:00 are final
    ]
    _arrive(spark, source, batches)
    S.start_hourly_actions(S.action_stream(spark, source), checkpoint, output, lateness="2 hours").awaitTermination()
    got = {r["hour_start"].hour: r["n_actions"] for r in S.hourly_actions_table(spark, output).collect()}
    assert got == {10: 1, 11: 1, 12: 1, 13: 2}


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_hours_are_reported_once_after_closing(spark, tmp_path, files_per_batch):
    """Hour 0 closes at 02:00 with an allowance of one hour."""
    import datetime

    start = datetime.datetime(2026, 3, 1)

    def action(action_id, created, arrived):  # minutes after midnight
        return (action_id, 1, 10, "pv", 1772323200 + 60 * created, start + datetime.timedelta(minutes=arrived), "u")

    source, checkpoint, output = (str(tmp_path / p) for p in ("src", "ckpt", "out"))
    late, unset_clock = action(4, 20, 120), (5, 1, 10, "pv", 0, start + datetime.timedelta(minutes=121), "u")
    batches = [
        [action(1, 5, 5), action(2, 59, 60)],
        [action(1, 5, 5), action(3, 10, 119), action(6, 61, 119)],
        [late, unset_clock, action(3, 10, 119)],
        [action(7, 62, 125), action(8, 190, 190)],
    ]
    for arriving in (batches[:2], batches[2:]):  # stops in between
        _arrive(spark, source, arriving)
        S.start_closed_hours(S.action_stream(spark, source, files_per_batch), checkpoint, output, lateness_hours=1).awaitTermination()
    got = sorted((r["hour_start"].hour, r["n_actions"]) for r in S.closed_hours_table(spark, output).collect())
    assert got == [(0, 3), (1, 2)]
