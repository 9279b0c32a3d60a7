"""Replayed daily loads resume from their own tables; rejects are reported."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemark import runs
from tidemark.operators import bars
from tidemark.plans import jobs
from tidemark.sinks import read_snapshot
from tidemark.tables import read_table

UTC = dt.timezone.utc


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


@pytest.fixture()
def tables(spark):
    tickers = spark.createDataFrame(
        [("AA.HK", "asia", 1, None), ("BOTH.HK", "asia", 2, None), ("BOTH.HK", "us", 3, None), ("NONE", "us", 4, None),
         ("US1", "us", 5, None), ("US1", "exchange_map", 6, "NY")], "symbol string, list_name string, seq long, exchange string")
    zones = spark.createDataFrame([("HK", "Asia/Hong_Kong"), ("NY", "America/New_York")], "exchange string, timezone string")
    bars = [("AA.HK", at(2, 3), 1.0, at(2, 9)), ("BOTH.HK", at(2, 3), 2.0, at(2, 9)), ("US1", at(2, 15), 3.0, at(2, 22)),
            ("US1", at(2, 15), 4.0, at(3, 22)),  # lands again with another close: the stored bar stays
            ("US1", at(3, 15), 5.0, at(3, 22)), ("NONE", at(3, 15), 6.0, at(3, 22))]
    feed = spark.createDataFrame([(s, "30m", t, c, c, c, c, c, 1, f) for s, t, c, f in bars],
                                 "symbol string, interval string, bar_time timestamp, open double, high double, low double, "
                                 "close double, adj_close double, volume long, fetched_at timestamp")
    pages = spark.createDataFrame([("https://rates/1", at(4), "<p>no table</p>")], "url string, fetched_at timestamp, html string")
    return tickers, zones, feed, pages


def test_each_load_resumes_from_its_table(spark, tables, workdir):
    paths = [os.path.join(workdir, name) for name in ("bars", "rates", "rejected")]
    result = jobs.daily_loads_job(*tables, "https://rates/", *paths)
    log = {(r.load_date.day, r.load): (r.rows_added, r.rows_stored) for r in result.rows.collect()}
    assert log == {(2, "asia"): (2, 2), (2, "us"): (1, 3), (2, "rates"): (0, 0), (3, "asia"): (0, 3), (3, "us"): (1, 4),
                   (3, "rates"): (0, 0), (4, "asia"): (0, 4), (4, "us"): (0, 4), (4, "rates"): (0, 0)}
    assert {(r.load, r.item) for r in result.side["rejected"].collect()} == {("us", "NONE"), ("rates", "https://rates/1")}
    stored = spark.read.parquet(paths[0])
    assert sorted(r.Close for r in stored.collect()) == [1.0, 2.0, 3.0, 5.0]
    jobs.resumed_bars_load(stored, dt.date(2025, 1, 3), paths[0])
    assert spark.read.parquet(paths[0]).count() == 4


def test_repair_adds_late_bars_and_corrections(spark, tables, workdir):
    tickers, zones, feed, pages = tables
    late = spark.createDataFrame([("US1", "30m", at(2, 14), 9.0, at(4, 1)), ("US1", "30m", at(3, 15), None, at(5, 1)), ("NONE", "30m", at(2, 14), 1.0, at(4, 1)),
                                  ("AA.HK", "30m", at(2, 4), None, at(4, 1))], "symbol string, interval string, bar_time timestamp, close double, fetched_at timestamp")
    feed = feed.unionByName(late, allowMissingColumns=True)
    loaded, repaired = os.path.join(workdir, "bars"), os.path.join(workdir, "repaired")
    jobs.daily_loads_job(tickers, zones, feed, pages, "https://rates/", loaded, workdir + "/rates", workdir + "/rejected")
    repair = lambda stored: jobs.bar_repair_job(tickers, zones, feed, stored, repaired).rows.collect()
    changes = {(r.Symbol, r.UTCDatetime.day, r.UTCDatetime.hour): (r.action, r.old_close, r.new_close) for r in repair(spark.read.parquet(loaded))}
    assert changes == {("US1", 2, 15): ("update", 3.0, 4.0), ("US1", 2, 14): ("insert", None, 9.0)}
    table = read_snapshot(spark, repaired)
    assert sorted((r.Symbol, r.Close) for r in table.collect() if r.Close) == [("AA.HK", 1.0), ("BOTH.HK", 2.0), ("US1", 4.0), ("US1", 5.0), ("US1", 9.0)]
    assert table.columns == list(bars.BARS_COLUMNS) and repair(table) == []


@pytest.mark.parametrize("region, closes", [("asia", [1.0, 2.0]), ("us", [2.0, 4.0, 5.0])])
def test_a_repeated_bar_load_adds_nothing(spark, tables, workdir, region, closes):
    tickers, zones, feed, _ = tables
    load = lambda: jobs.intraday_bars_job(tickers, zones, feed, region, None, "2025-01-04 00:00:00", workdir + "/bars").rows
    assert sorted(r.Close for r in load().collect()) == closes
    assert load().count() == 0
    assert spark.read.parquet(workdir + "/bars").count() == len(closes)


def test_repeated_rate_and_factor_loads_add_nothing(spark, sf001, workdir):
    pages, factors = read_table(spark, sf001, "web_pages"), read_table(spark, sf001, "factor_rows")
    for load in (lambda: jobs.us_rates_job(pages, runs.RATE_SITE, None, workdir + "/rates"),
                 lambda: jobs.factors_job(factors, None, workdir + "/factors")):
        assert load().rows.count() > 0
        assert load().rows.count() == 0
