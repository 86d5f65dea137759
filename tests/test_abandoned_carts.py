"""Abandoned carts are reported once, however the actions are cut into batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cartlens.sources.tables import SHOP_ACTION_SCHEMA
from cartlens.streaming import jobs as S

START, DAY = dt.datetime(2026, 3, 1), dt.timedelta(hours=24)


def _made_up_actions() -> list[tuple]:
    """Actions made up for the test, many of them exactly 24 hours apart."""
    rng, rows, at = random.Random(8), [], START
    for action_id in range(1, 161):
        at += dt.timedelta(hours=rng.choice([0, 0, 1, 3, 6]))
        kind = rng.choice(["cart", " Cart", "cart", "buy", "pv", None])
        rows.append((action_id, rng.choice([1, 2, 3, 4, 5, None]), rng.choice([7, 8, 9, None]), kind, 0, at, None))
    return rows


def _one_by_one(rows: list[tuple]) -> list[tuple]:
    carts, done = {}, []
    for _, user, item, kind, _, at, _ in rows:
        for owner in [u for u, cart in carts.items() if cart[1] + DAY <= at]:
            done.append((owner, *carts.pop(owner)))
        kind = (kind or "").strip().lower()
        if user is not None and kind == "buy":
            carts.pop(user, None)
        elif user is not None and kind == "cart":
            opened, _, items = carts.get(user, (at, at, set()))
            carts[user] = (opened, at, items | ({item} - {None}))
    return sorted((user, opened, last, sorted(items)) for user, opened, last, items in done)


@pytest.mark.parametrize("cuts", [[160], [1, 50, 51, 120, 160]])
def test_carts_against_one_action_at_a_time(spark, tmp_path, cuts):
    rows, begin = _made_up_actions(), 0
    source, checkpoint, output = (str(tmp_path / p) for p in ("src", "ckpt", "out"))
    for end in cuts:
        again = rows[max(0, begin - 20) : begin]  # replayed copies
        spark.createDataFrame(rows[begin:end] + again, SHOP_ACTION_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        S.start_abandoned_carts(S.action_stream(spark, source), checkpoint, output).awaitTermination()
        begin = end
    expected = _one_by_one(rows)
    assert len(expected) > 5
    assert sorted(map(tuple, S.abandoned_carts_table(spark, output).collect())) == expected


def test_carts_are_worked_out_once_from_few_rows(spark, tmp_path, monkeypatch):
    """Both tables of carts are read from one stored result, and of the actions that are
    neither 'cart' nor 'buy' only the latest arrival is kept, which still ends a cart's time."""
    actions = [(1, 1, 7, "cart", 0, START, None), *((i, 1, 7, "pv", 0, START + i * DAY / 50, None) for i in range(2, 51)), (51, None, 7, "cart", 0, START, None)]
    output, plans, writer_of = str(tmp_path), {}, S.changelog_writer

    def noting(path):
        def write(batch, batch_id):
            plans[path.rsplit("/", 1)[-1]] = batch._jdf.queryExecution().executedPlan().toString()
            writer_of(path)(batch, batch_id)

        return write

    monkeypatch.setattr(S, "changelog_writer", noting)
    S.abandoned_carts_writer(output, 24)(spark.createDataFrame(actions, SHOP_ACTION_SCHEMA), 0)
    assert all("InMemoryTableScan" in plans[name] for name in ("abandoned", "open"))
    arrived = spark.read.parquet(f"{output}/arrived/batch_id=0").select("action_id", "at").collect()
    assert sorted(map(tuple, arrived), key=str) == [(1, START), (None, START + DAY)]
    assert list(map(tuple, S.abandoned_carts_table(spark, output).collect())) == [(1, START, START, [7])]
