"""Empty inputs and ties on made-up rows."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import bars, fx, rates

D = dt.date


def test_an_empty_target_keeps_every_source_row(spark):
    source = spark.createDataFrame([(D(2024, 11, 1), 1.0), (D(2024, 12, 1), 2.0)], "d date, v double")
    empty = source.limit(0)
    assert rates.rows_after_watermark(source, empty, "d").count() == 2
    assert [r.d for r in rates.rows_after_watermark(source, source.limit(1), "d").collect()] == [D(2024, 12, 1)]


def test_high_water_mark_of_nothing_stored_is_one_null_row(spark):
    stored = spark.createDataFrame([], "symbol string, bar_time timestamp")
    assert [tuple(r) for r in bars.high_water_mark(stored).collect()] == [(None, None)]


def test_fx_table_of_a_day_without_bars_is_the_identity_row_alone(spark):
    schema = "ticker string, interval string, bar_time timestamp, close double"
    bars_ = spark.createDataFrame([("JPY=X", "5m", dt.datetime(2025, 3, 6, 10, 0), 150.0)], schema)
    rows = fx.fx_snapshot(bars_, "2025-03-07", "2025-03-07 23:00:00").collect()
    assert [(r.base_cur, r.target_cur, r.rate, r.last_updated) for r in rows] == [("USD", "USD", 1.0, None)]


def test_fx_rate_skips_missing_closes_and_stays_null_without_any(spark):
    schema = "ticker string, interval string, bar_time timestamp, close double"
    t = lambda h, m: dt.datetime(2025, 3, 6, h, m)
    bars_ = spark.createDataFrame([("JPY=X", "5m", t(10, 0), 150.0), ("JPY=X", "5m", t(10, 5), None),
                                   ("TWD=X", "5m", t(10, 10), None), ("EUR=X", "5m", t(9, 0), float("nan"))], schema)
    got = {r.ticker: (r.rate, r.last_updated) for r in fx.fx_last_rate(bars_, "2025-03-06").collect()}
    assert got == {"JPY=X": (150.0, t(10, 10)), "TWD=X": (None, t(10, 10)), "EUR=X": (None, t(10, 10))}
