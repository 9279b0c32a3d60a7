"""Scalar functions on made-up rows: rounding, symbols, clocks and gates."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark import functions as fn


def _one(spark, value, ddl, expr):
    return spark.createDataFrame([(value,)], ddl).select(expr).first()[0]


def test_price_2dp_rounds_on_the_binary_value(spark):
    values = [2.675, 0.125, 0.375, 1234.5, 100.003, 1.005, 0.0, 5.0, 99999.995]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in rows.select(fn.price_2dp(F.col("x"))).collect()]
    assert got == [f"{v:.2f}" for v in values]
    assert got[:2] == ["2.67", "0.12"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e7, allow_nan=False), min_size=50, max_size=400))
def test_price_2dp_matches_python_formatting(spark, values):
    rows = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in rows.select(fn.price_2dp(F.col("x"))).collect()]
    assert got == [f"{v:.2f}" for v in values]


def test_ticker_suffix(spark):
    cases = {"ABC": None, "A.B.HK": "HK", "X.": "", ".HK": "HK", "TCS.NSP": "NSP", "7203.T": "T"}
    rows = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(rows.select("s", fn.ticker_suffix(F.col("s"))).collect())
    assert got == cases


def test_ticker_clean_removes_every_white_space(spark):
    lines = [" aapl\t", "   ", "b r k", " msft　", "\n", "nvda\x1f", "Ünï"]
    rows = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [r[0] for r in rows.select(fn.ticker_clean(F.col("s"))).collect()]
    expected = ["".join(s.split()).upper() or None for s in lines]
    assert got == expected


def test_fx_currency(spark):
    rows = spark.createDataFrame([("JPY=X",), ("EUR",), ("A=B=C",)], "t string")
    assert [r[0] for r in rows.select(fn.fx_currency(F.col("t"))).collect()] == ["JPY", "EUR", "A"]


def test_contract_key(spark):
    row = spark.createDataFrame([("XOM", "P", 111.0, dt.date(2024, 10, 18))],
                                "s string, p string, k double, e date")
    key = row.select(fn.contract_key(F.col("s"), F.col("p"), F.col("k"), F.col("e"))).first()[0]
    assert key == "XOM-P-111.00-2024-10-18"


def test_utc_to_local_and_back_with_a_half_hour_zone(spark):
    instants = [dt.datetime(2025, 1, 2, 4, 0), dt.datetime(2025, 3, 7, 10, 0, 0, 123456)]
    rows = spark.createDataFrame([(t, z) for t in instants for z in ("Asia/Kolkata", "America/New_York")],
                                 "t timestamp, z string")
    out = rows.select("t", "z", fn.utc_to_local(F.col("t"), F.col("z")).alias("local"))
    back = out.select("t", "local", fn.local_to_utc(F.col("local"), F.col("z")).alias("back")).collect()
    for r in back:
        assert r.back == r.t
    kolkata = out.where(F.col("z") == "Asia/Kolkata").orderBy("t").first()
    assert kolkata.local == dt.datetime(2025, 1, 2, 9, 30)


def test_fx_business_date_cut_off_at_five_new_york(spark):
    # 21:59 and 22:00 UTC are 16:59 and 17:00 in New York in January; a Sunday is not skipped.
    times = [dt.datetime(2025, 1, 6, 21, 59), dt.datetime(2025, 1, 6, 22, 0), dt.datetime(2025, 1, 5, 15, 0)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r[0] for r in rows.select(fn.fx_business_date(F.col("t"))).collect()]
    assert got == [dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2025, 1, 4)]


def test_calendar_flags(spark):
    # 14:30 and 21:00 UTC in January are 09:30 and 16:00 in New York.
    times = [dt.datetime(2025, 1, 6, 14, 30), dt.datetime(2025, 1, 6, 21, 0),
             dt.datetime(2025, 1, 4, 15, 0), dt.datetime(2025, 4, 1, 3, 0)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp")
    flags = fn.calendar_flags(F.col("t"))
    got = [tuple(r) for r in rows.select(flags["in_session"], flags["weekday"], flags["quarter_start"]).collect()]
    assert got == [(True, True, False), (False, True, False), (True, False, False), (False, True, True)]


def test_run_stamp_drops_the_fraction(spark):
    stamp = _one(spark, "0930", "t string",
                 fn.run_stamp(F.col("t"), dt.datetime(2025, 3, 7, 15, 4, 5, 999999)))
    assert stamp == "0930-2025/03/07-10:04:05"


def test_rate_cells(spark):
    rows = spark.createDataFrame([("4.25", "2025 Jan 6"), ("n.a.", "2025 Jan 16*"), ("", "Instruments"),
                                  ("x", "2024 Dec 31")], "c string, h string")
    got = [tuple(r) for r in rows.select(fn.rate_cell_value(F.col("c")), fn.rate_header_date(F.col("h"))).collect()]
    assert got == [(4.25, dt.date(2025, 1, 6)), (None, None), (None, None), (None, dt.date(2024, 12, 31))]


def test_local_to_utc_reads_a_repeated_hour_as_standard_time(spark):
    cases = [  # New York wall time -> UTC instant
        (dt.datetime(2024, 11, 3, 0, 30), dt.datetime(2024, 11, 3, 4, 30)),
        (dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 6, 30)),   # occurs twice
        (dt.datetime(2024, 11, 3, 2, 30), dt.datetime(2024, 11, 3, 7, 30)),
        (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 7, 30)),   # does not occur
        (dt.datetime(2024, 3, 10, 3, 30), dt.datetime(2024, 3, 10, 7, 30)),
        (dt.datetime(2025, 1, 2, 9, 30), dt.datetime(2025, 1, 2, 14, 30)),
    ]
    rows = spark.createDataFrame([(local,) for local, _ in cases], "local timestamp_ntz")
    got = [r[0] for r in rows.select(fn.local_to_utc(F.col("local"), "America/New_York")).collect()]
    assert got == [want for _, want in cases]
