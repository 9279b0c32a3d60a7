"""Streams on made-up landed files: marks per symbol, restarts and snapshot rounds."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tidemark.sinks import archive as archive_sink, read_archive
from tidemark.streaming import (LANDED_SCHEMAS, archive as archive_stream, incremental_bars_stream, news_archive_stream,
                                quote_snapshot_stream, read_stream_bars, read_stream_snapshot, run_available_now)
from tidemark.streaming.bars import MARK_SCHEMA, RECENT_SCHEMA, new_bars_in_batch

D = dt.datetime


def _bar(symbol, bar_time, fetched_at, close):
    return (symbol, "30m", bar_time, close, close, close, close, close, 100, fetched_at)


def _land(spark, rows, schema, folder, name, stamp):
    """Write one landed file and give it a modification time, as files arriving in order."""
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.utime(os.path.join(path, f), (stamp, stamp))


def test_new_bars_follow_each_symbols_mark(spark):
    schema = LANDED_SCHEMAS["bar_feed"]
    t1, t2, t3 = D(2025, 3, 3, 14, 30), D(2025, 3, 3, 15, 0), D(2025, 3, 3, 15, 30)
    f1, f2, f3 = D(2025, 3, 4, 0, 5), D(2025, 3, 5, 0, 5), D(2025, 3, 6, 0, 5)
    batch = spark.createDataFrame([
        _bar("AAA", t1, f1, 1.0), _bar("AAA", t2, f1, 2.0),
        _bar("AAA", t2, f2, 2.5), _bar("AAA", t3, f2, 3.0),   # t2 corrected late: dropped
        _bar("AAA", t3, f3, 3.5),                              # landed again: dropped
        _bar("BBB", t1, f2, 9.0),                              # below BBB's stored mark: dropped
        _bar("BBB", t3, f2, 9.5),
    ], schema)
    marks = spark.createDataFrame([("BBB", f1, None, t2)], MARK_SCHEMA)
    recent = spark.createDataFrame([], RECENT_SCHEMA)
    got = sorted((r.symbol, r.bar_time, r.close) for r in new_bars_in_batch(batch, marks, recent).collect())
    assert got == [("AAA", t1, 1.0), ("AAA", t2, 2.0), ("AAA", t3, 3.0), ("BBB", t3, 9.5)]


def test_landing_split_over_batches_stores_every_new_bar(spark, workdir):
    landing, target, ckpt = (os.path.join(workdir, n) for n in ("landing", "target", "ckpt"))
    tickers = spark.createDataFrame([("AAA", "us", 0, None), ("AAA", "exchange_map", 1, "NMS")],
                                    "symbol string, list_name string, seq bigint, exchange string")
    zones = spark.createDataFrame([("NMS", "America/New_York")], "exchange string, timezone string")
    schema = LANDED_SCHEMAS["bar_feed"]
    times = [D(2025, 3, 3, 14, 30) + dt.timedelta(minutes=30 * i) for i in range(5)]
    first, second = D(2025, 3, 4), D(2025, 3, 5)
    files = [[_bar("AAA", times[0], first, 1.0)],
             [_bar("AAA", times[3], second, 4.0)],
             [_bar("AAA", times[1], second, 2.0), _bar("AAA", times[3], second, 9.0)],   # lower bars and a repeat of the same landing
             [_bar("AAA", times[2], second, 3.0), _bar("AAA", times[0], second, 9.0)]]   # at the earlier landing's mark: dropped
    base = time.time() - 3600
    for i, rows in enumerate(files):
        _land(spark, rows, schema, landing, f"f{i}", base + i)
        if i != 1:  # one restart per file but for two files that the same start reads in two batches
            run_available_now(incremental_bars_stream(spark, landing, tickers, zones, "us", target, ckpt, 1))
    got = sorted((r.UTCDatetime, r.Close) for r in read_stream_bars(spark, target).collect())
    assert got == [(times[0], 1.0), (times[1], 2.0), (times[2], 3.0), (times[3], 4.0)]


def test_bar_stream_restarts_where_it_stopped(spark, workdir):
    landing, target, ckpt = (os.path.join(workdir, n) for n in ("landing", "target", "ckpt"))
    tickers = spark.createDataFrame([("AAA", "us", 0, None), ("AAA", "exchange_map", 1, "NMS")],
                                    "symbol string, list_name string, seq bigint, exchange string")
    zones = spark.createDataFrame([("NMS", "America/New_York")], "exchange string, timezone string")
    schema = LANDED_SCHEMAS["bar_feed"]
    t1, t2 = D(2025, 3, 3, 14, 30), D(2025, 3, 3, 15, 0)
    base = time.time() - 3600
    _land(spark, [_bar("AAA", t1, D(2025, 3, 4), 1.0)], schema, landing, "a", base)
    run_available_now(incremental_bars_stream(spark, landing, tickers, zones, "us", target, ckpt, 1), 300)
    _land(spark, [_bar("AAA", t1, D(2025, 3, 5), 1.5), _bar("AAA", t2, D(2025, 3, 5), 2.0)],
          schema, landing, "b", base + 10)
    run_available_now(incremental_bars_stream(spark, landing, tickers, zones, "us", target, ckpt, 1), 300)
    got = sorted((r.Symbol, r.UTCDatetime, r.Close, r.Datetime) for r in read_stream_bars(spark, target).collect())
    assert got == [("AAA", t1, 1.0, D(2025, 3, 3, 9, 30)), ("AAA", t2, 2.0, D(2025, 3, 3, 10, 0))]


def test_snapshot_stream_keeps_only_the_newest_round(spark, workdir):
    landing, target, ckpt = (os.path.join(workdir, n) for n in ("landing", "target", "ckpt"))
    schema = LANDED_SCHEMAS["quote_polls"]

    # Made-up quote payloads.
    def quote(symbol, price):
        return ('{"symbol": "%s", "quoteType": "EQUITY", "longName": "%s Co", "currentPrice": %s, '
                '"open": 1, "dayHigh": 2, "dayLow": 0.5, "volume": 10}' % (symbol, symbol, price))

    base = time.time() - 3600
    _land(spark, [("AAA", D(2025, 3, 7, 14, 5), quote("AAA", 1)), ("BBB", D(2025, 3, 7, 14, 6), quote("BBB", 2))],
          schema, landing, "a", base)
    _land(spark, [("AAA", D(2025, 3, 7, 15, 5), quote("AAA", 3))], schema, landing, "b", base + 10)
    _land(spark, [("AAA", D(2025, 3, 7, 15, 50), quote("AAA", 4))], schema, landing, "c", base + 20)
    run_available_now(quote_snapshot_stream(spark, landing, target, ckpt, 1), 300)
    rows = read_stream_snapshot(spark, target).collect()
    assert [(r.Symbol, r.last, r.timestamp) for r in rows] == [("AAA", 4.0, "2025/03/07-11:00:00")]
    assert read_stream_snapshot(spark, target).where(F.col("Symbol") == "BBB").count() == 0


def test_news_stream_stores_items_once_and_looks_stored_keys_up_once_a_batch(spark, workdir, monkeypatch):
    landing, archive, ckpt = (os.path.join(workdir, n) for n in ("landing", "archive", "ckpt"))
    pages = spark.createDataFrame([("http://a", D(2025, 3, 3), "<article><p>Made-up text.</p></article>")], "url string, fetched_at timestamp, html string")
    lookups, keys = [], archive_sink.archived_keys

    def counted(*given):
        lookups.append(given)
        return keys(*given)

    monkeypatch.setattr(archive_sink, "archived_keys", counted)
    monkeypatch.setattr(archive_stream, "archived_keys", counted)
    item = lambda uuid, title, link=None: (uuid, title, link, None, None, None)
    polls = [[item("a", "first", "http://a"), item("a", "again"), item("b", None)],
             [item("a", "late", "http://a"), item("c", "new", "http://none")],
             [item("b", "late"), item("c", "late")]]
    for i, items in enumerate(polls):  # one restart per file; the last has nothing new
        _land(spark, [("AAA", dt.date(2025, 3, 3), D(2025, 3, 3, 10 + i), items)], LANDED_SCHEMAS["news_feed"], landing, f"f{i}", time.time() - 3600 + i)
        run_available_now(news_archive_stream(spark, landing, pages, archive, "src", ckpt, 1))
    stored = read_archive(spark, archive).select(F.from_json("document", "id string, title string, full_text string").alias("d")).select("d.*")
    assert sorted((r.id, r.title, r.full_text) for r in stored.collect()) == [("a", "first", "Made-up text."), ("b", None, ""), ("c", "new", "")]
    assert len(lookups) == len(polls)
