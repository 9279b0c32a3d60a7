"""Spot and daily FX against USD from ``fx_bars``.

``fx_bars`` holds ``ticker`` (such as 'JPY=X'), ``interval`` ('1d' or
'5m'), ``bar_time`` and prices.  NaN closes are treated as missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fx_business_date, fx_currency, instant, new_york_stamp, utc_date

BASE = "USD"


def _valid_close() -> F.Column:
    return F.col("close").isNotNull() & ~F.isnan("close")


def fx_last_rate(bars: DataFrame, day) -> DataFrame:
    """Per ticker with '5m' bars on ``day``: its last non-null close of that day.

    Every ticker is stamped with the table-wide last bar time of the day, a
    one-row aggregate that is broadcast to the per-ticker rows.  A ticker
    whose closes are all missing keeps a null rate.
    """
    first = dt.date.fromisoformat(str(day))
    rows = bars.where((F.col("interval") == "5m") & (F.col("bar_time") >= instant(first))
                      & (F.col("bar_time") < instant(first + dt.timedelta(days=1))))
    per_ticker = rows.groupBy("ticker").agg(
        F.max_by("close", F.when(_valid_close(), F.col("bar_time"))).alias("rate"))
    last = rows.agg(F.max("bar_time").alias("last_updated"))
    return per_ticker.crossJoin(F.broadcast(last)).select("ticker", "rate", "last_updated")


def fx_identity_row(rates: DataFrame) -> DataFrame:
    """Rates as (base, target) pairs plus the base-to-base row at 1.0."""
    pairs = rates.select(F.lit(BASE).alias("base_cur"), fx_currency(F.col("ticker")).alias("target_cur"),
                         "rate", "last_updated")
    identity = rates.agg(F.max("last_updated").alias("last_updated")).select(
        F.lit(BASE).alias("base_cur"), F.lit(BASE).alias("target_cur"),
        F.lit(1.0).alias("rate"), "last_updated")
    return pairs.unionByName(identity)


def fx_snapshot(bars: DataFrame, day, as_of) -> DataFrame:
    """The spot FX table: last rates of ``day``, the identity row and the run stamp."""
    rows = fx_identity_row(fx_last_rate(bars, day))
    return rows.select("base_cur", "target_cur", "last_updated", "rate",
                       new_york_stamp(as_of).alias("server_time"))


def fx_bar_normalize(bars: DataFrame, tickers: DataFrame, start, end) -> DataFrame:
    """Daily bars of the listed tickers dated in ``[start, end)``, with base and target currency.

    ``start`` and ``end`` are dates or date columns (such as a one-row mark
    joined in).  A daily bar's date is the UTC date of ``bar_time`` + 12 hours.
    """
    date = utc_date(F.col("bar_time") + F.expr("INTERVAL 12 HOURS"))
    daily = (bars.where(F.col("interval") == "1d")
             .join(tickers.select("ticker").distinct(), "ticker", "left_semi")
             .withColumn("Date", date))
    start_c = start if isinstance(start, F.Column) else F.lit(start).cast("date")
    end_c = end if isinstance(end, F.Column) else F.lit(end).cast("date")
    return daily.where((F.col("Date") >= start_c) & (F.col("Date") < end_c)).select(
        "Date", F.lit(BASE).alias("base_cur"), fx_currency(F.col("ticker")).alias("target_cur"),
        F.col("open").alias("Open"), F.col("high").alias("High"), F.col("low").alias("Low"),
        F.col("close").alias("Close"), F.col("adj_close").alias("AdjClose"), F.col("volume").alias("Volume"))


def fx_history(bars: DataFrame, tickers: DataFrame, stored: DataFrame, as_of, first_date) -> DataFrame:
    """Daily FX rows a history load appends.

    The range starts the day after the stored table's newest date (one mark
    for the whole table), else at ``first_date``, and ends before the FX
    business date of ``as_of``.  The mark is a one-row aggregate broadcast
    to the bars; rows carry the New York run stamp.
    """
    mark = stored.agg(F.max("Date").alias("__mark")).select(
        F.coalesce(F.date_add(F.col("__mark"), 1), F.lit(first_date).cast("date")).alias("__start"))
    end = fx_business_date(instant(as_of))
    picked = fx_bar_normalize(bars.crossJoin(F.broadcast(mark)), tickers, F.col("__start"), end)
    return picked.withColumn("server_time", new_york_stamp(as_of))
