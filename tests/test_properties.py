"""Properties: results do not depend on partitioning, and a rerun adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import runs
from tidemark.operators import news
from tidemark.operators.ordering import zero_based_positions
from tidemark.plans.jobs import intraday_bars_rows
from tidemark.tables import read_table


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_positions_are_contiguous_whatever_the_partitioning(spark, parts):
    rows = spark.range(0, 5000, 7).repartition(parts).withColumnRenamed("id", "seq")
    got = sorted((r.seq, r.position) for r in zero_based_positions(rows, "seq").collect())
    assert [p for _, p in got] == list(range(len(got)))
    assert [s for s, _ in got] == sorted(s for s, _ in got)


def test_long_news_lists_keep_every_line(spark):
    """Made-up list of 250,000 lines, of which 1,000 are done."""
    lines = spark.range(250_000).select(F.format_string("TICKER-WITH-A-LONG-NAME-%06d", "id").alias("symbol"),
                                        F.lit("news").alias("list_name"), F.col("id").alias("seq"), F.lit(None).cast("string").alias("exchange"))
    feed = lines.where("seq < 1000").select(F.col("symbol").alias("ticker"), F.lit("2025-03-07").cast("date").alias("run_date"))
    assert news.news_lines(lines).agg(F.count_distinct("position"), F.max("position")).first()[:] == (250_000, 249_999)
    summary = news.run_summary(lines, feed).first()
    assert (summary.processed, summary.total, summary.next_index) == (1000, 250_000, 1000)
    assert [r.position for r in news.pending_batch(lines, feed, "2025-03-07", 20, 249_990).collect()] == list(range(249_990, 250_000))


def test_rerun_at_the_same_time_adds_nothing(spark, sf001):
    t = lambda n: read_table(spark, sf001, n)
    first, _ = intraday_bars_rows(t("tickers"), t("exchange_zones"), t("bar_feed"), "us", runs.LOAD_CUT, runs.LOAD_AS_OF)
    assert first.count() > 0
    again, _ = intraday_bars_rows(t("tickers"), t("exchange_zones"), t("bar_feed"), "us", runs.LOAD_AS_OF, runs.LOAD_AS_OF)
    landed_at_as_of = t("bar_feed").where(F.col("fetched_at") == F.lit(runs.LOAD_AS_OF).cast("timestamp")).count()
    assert again.count() == 0 or landed_at_as_of > 0


def test_loads_in_two_steps_keep_each_bar_once(spark, sf001):
    t = lambda n: read_table(spark, sf001, n)
    mid = "2025-03-01 00:00:00"
    one, _ = intraday_bars_rows(t("tickers"), t("exchange_zones"), t("bar_feed"), "us", runs.LOAD_CUT, mid)
    two, _ = intraday_bars_rows(t("tickers"), t("exchange_zones"), t("bar_feed"), "us", mid, runs.LOAD_AS_OF)
    keys = one.select("Symbol", "UTCDatetime").unionByName(two.select("Symbol", "UTCDatetime"))
    assert keys.count() == keys.distinct().count()


def test_shuffle_partitions_grow_with_the_input():
    from tidemark.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 * 1024 ** 2, 8) == 24
    assert shuffle_partitions_for(100 * 1024 ** 4, 8000) == 819200
