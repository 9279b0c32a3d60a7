"""Physical plans: filters reach the scans, fixed lookups are broadcast, no Python runs."""

from __future__ import annotations

import inspect

import pytest

from tidemark import runs
from tidemark.operators import bars, quotes
from tidemark.plans.jobs import intraday_bars_rows
from tidemark.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
RUNS = [n for n, f in inspect.getmembers(runs, inspect.isfunction)
        if f.__module__ == runs.__name__ and list(inspect.signature(f).parameters) == ["spark", "base"]]


def plan_text(df) -> str:
    """The formatted physical plan, every node printed in full."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def smallest(spark):
    from .conftest import data_dir
    return f"{data_dir()}/sf0.001"


@pytest.mark.parametrize("name", RUNS)
def test_no_python_in_any_run(spark, smallest, name):
    text = plan_text(getattr(runs, name)(spark, smallest))
    assert not any(node in text for node in PYTHON_NODES)


def test_intraday_load_pushes_filters_and_broadcasts_zones(spark, smallest):
    t = lambda n: read_table(spark, smallest, n)
    rows, _ = intraday_bars_rows(t("tickers"), t("exchange_zones"), t("bar_feed"), "us", runs.LOAD_CUT, runs.LOAD_AS_OF)
    text = plan_text(rows)
    assert "EqualTo(interval,30m)" in text
    assert "GreaterThanOrEqual(fetched_at" in text and "LessThanOrEqual(bar_time" in text
    assert "BroadcastExchange" in text


def test_daily_prices_scan_only_their_dates(spark, smallest):
    for name in ("price_history", "eod_price_range"):
        text = plan_text(getattr(runs, name)(spark, smallest))
        assert "GreaterThanOrEqual(bar_time" in text and "LessThan(bar_time" in text


def test_last_close_scans_only_its_window(spark, smallest):
    text = plan_text(bars.last_close(read_table(spark, smallest, "bar_feed"), runs.OPTION_AS_OF))
    assert "GreaterThanOrEqual(bar_time" in text and "LessThanOrEqual(bar_time" in text


def test_quote_round_is_pruned_at_the_scan(spark, smallest):
    snap, _, _ = quotes.quote_snapshot(read_table(spark, smallest, "quote_polls"), runs.QUOTE_AS_OF)
    assert "GreaterThan(polled_at" in plan_text(snap)
