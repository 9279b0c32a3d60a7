"""Price bars: high-water marks, incremental loads, normalization and daily prices.

``bar_feed`` holds one row per bar per landing: ``symbol, interval,
bar_time, open, high, low, close, adj_close, volume, fetched_at``.  Marks
are per-symbol aggregates (one row per symbol) joined back to the landed
rows, so no query runs per symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import instant, price_2dp, utc_date, utc_to_local

BARS_COLUMNS = ("Datetime", "Symbol", "Exchange", "Close", "Open", "High", "Low", "Volume",
                "AdjClose", "UTCDatetime", "timezone")
DAILY_COLUMNS = ("Date", "Symbol", "AdjClose", "Close", "Open", "High", "Low", "Volume")
BACKFILL_DAYS = 59
FIRST_DATE = dt.date(2010, 1, 1)


def _ts(value):
    return instant(value)


def stored_bars(feed: DataFrame, cut, interval: str = "30m") -> DataFrame:
    """Bars of one interval that had landed before ``cut``: the stored table."""
    return feed.where((F.col("interval") == interval) & (F.col("fetched_at") < _ts(cut)))


def symbol_marks(stored: DataFrame, symbol: str = "symbol", time: str = "bar_time") -> DataFrame:
    """Newest stored time per symbol: ``(symbol, max_time)``."""
    return stored.groupBy(F.col(symbol).alias("symbol")).agg(F.max(time).alias("max_time"))


def high_water_mark(stored: DataFrame) -> DataFrame:
    """Per-symbol marks plus one row with a null symbol holding the overall mark."""
    marks = symbol_marks(stored)
    overall = marks.agg(F.max("max_time").alias("max_time")).select(
        F.lit(None).cast("string").alias("symbol"), "max_time")
    return marks.unionByName(overall)


def incremental_bars(feed: DataFrame, cut, now, skip_future_start: bool = True) -> DataFrame:
    """Landed '30m' bars past each symbol's stored mark.

    Stored bars are those landed before ``cut``; the rest are candidates.
    Start is the symbol's mark, else ``now`` minus 59 days.  A bar is kept
    when ``start < bar_time <= now + 1 minute``; a symbol whose start is
    after ``now`` is skipped.  Repeated landings are kept.
    """
    now_c = _ts(now)
    marks = symbol_marks(stored_bars(feed, cut))
    landed = feed.where((F.col("interval") == "30m") & (F.col("fetched_at") >= _ts(cut)))
    start = F.coalesce(F.col("max_time"), now_c - F.expr(f"INTERVAL {BACKFILL_DAYS} DAYS"))
    kept = (landed.join(marks, "symbol", "left")
            .where((F.col("bar_time") > start)
                   & (F.col("bar_time") <= now_c + F.expr("INTERVAL 1 MINUTE"))))
    if skip_future_start:
        kept = kept.where(start <= now_c)
    return kept.drop("max_time")


def latest_landing(feed: DataFrame, keys=("symbol", "interval", "bar_time")) -> DataFrame:
    """One row per bar: the latest landing (highest ``fetched_at``).

    A partial aggregate on the bar key, so each task sends one candidate per
    bar to the shuffle however often the bar was landed.
    """
    others = [c for c in feed.columns if c not in keys]
    best = F.max(F.struct("fetched_at", *[c for c in others if c != "fetched_at"]))
    return (feed.groupBy(*keys).agg(best.alias("__b"))
            .select(*keys, *[F.col("__b")[c].alias(c) for c in others]))


def bar_normalize(bars: DataFrame, zoned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape landed bars into the stored 11-column bars schema, followed by the columns in ``keep``.

    ``zoned`` is ``(symbol, exchange, timezone)``; bars of symbols without a
    zone drop.  ``Datetime`` is the exchange-local wall-clock time.
    """
    joined = bars.join(zoned, "symbol", "inner")
    return joined.select(
        utc_to_local(F.col("bar_time"), F.col("timezone")).alias("Datetime"),
        F.col("symbol").alias("Symbol"),
        F.col("exchange").alias("Exchange"),
        F.col("close").alias("Close"),
        F.col("open").alias("Open"),
        F.col("high").alias("High"),
        F.col("low").alias("Low"),
        F.col("volume").alias("Volume"),
        F.col("adj_close").alias("AdjClose"),
        F.col("bar_time").alias("UTCDatetime"),
        "timezone",
        *keep,
    )


def intraday_candidates(feed: DataFrame, cut, as_of, marks: DataFrame | None = None) -> DataFrame:
    """New '30m' bars of a daily load, one per bar (the latest landing wins).

    Stored bars landed before ``cut``; candidates landed in ``[cut, as_of]``
    with ``mark < bar_time <= as_of + 1 minute`` where the mark defaults to
    ``as_of`` minus 59 days.  With ``marks`` of a stored table those count
    instead, and everything landed up to ``as_of`` is a candidate.
    """
    landed = feed.where((F.col("interval") == "30m") & (F.col("fetched_at") <= _ts(as_of)))
    if marks is None:
        marks = symbol_marks(stored_bars(feed, cut))
        landed = landed.where(F.col("fetched_at") >= _ts(cut))
    return latest_landing(bars_past_marks(landed, marks, as_of))


def bars_past_marks(landed: DataFrame, marks: DataFrame, as_of, time: str = "bar_time") -> DataFrame:
    """Landed bars after their symbol's mark (default ``as_of`` minus 59 days) and up to ``as_of`` + 1 minute."""
    as_of_c = _ts(as_of)
    start = F.coalesce(F.col("max_time"), as_of_c - F.expr(f"INTERVAL {BACKFILL_DAYS} DAYS"))
    return (landed.join(marks, "symbol", "left")
            .where((F.col(time) > start)
                   & (F.col(time) <= as_of_c + F.expr("INTERVAL 1 MINUTE")))
            .drop("max_time"))


def right_bars(feed: DataFrame) -> DataFrame:
    """One row per symbol and 30-minute bar, as the vendor has it by now.

    The last landing with a close counts, or the last one if none has any; of
    equally late ones the row with the highest close.
    """
    rows = feed.where(F.col("interval") == "30m")
    priced = F.col("close").isNotNull() & ~F.isnan("close")
    others = [c for c in rows.columns if c not in ("symbol", "bar_time", "fetched_at", "close")]
    best = F.max(F.struct(priced.alias("priced"), "fetched_at", "close", *others)).alias("best")
    return rows.groupBy("symbol", "bar_time").agg(best).select(*[c if c in ("symbol", "bar_time") else F.col(f"best.{c}").alias(c) for c in rows.columns])


def bar_changes(stored: DataFrame, right: DataFrame) -> DataFrame:
    """``(Symbol, UTCDatetime, action, old_close, new_close)`` of the right bars that the stored table lacks or holds with other values."""
    values = ["Open", "High", "Low", "Close", "AdjClose", "Volume"]
    old = stored.select("Symbol", "UTCDatetime", F.struct(*values).alias("old"))
    both = right.select("Symbol", "UTCDatetime", F.struct(*values).alias("new")).join(old, ["Symbol", "UTCDatetime"], "left")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "Symbol", "UTCDatetime", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("action"),
        F.col("old.Close").alias("old_close"), F.col("new.Close").alias("new_close"))


def daily_prices(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Daily prices from '1d' bars, the latest landing per bar.

    ``Date`` is the exchange-local trading date: a daily bar's time is the
    local midnight as an instant, so the UTC date of ``bar_time + 12 hours``.
    Optional inclusive dates bound the bars that are read.
    """
    noon = lambda date, days: F.timestamp_seconds((F.unix_date(F.lit(date).cast("date")) + days).cast("long") * 86400 + 43200)
    landed = feed.where(F.col("interval") == "1d")
    if start is not None:
        landed = landed.where(F.col("bar_time") >= noon(start, -1))
    if end is not None:
        landed = landed.where(F.col("bar_time") < noon(end, 0))
    daily = latest_landing(landed)
    return daily.select(
        utc_date(F.col("bar_time") + F.expr("INTERVAL 12 HOURS")).alias("Date"),
        F.col("symbol").alias("Symbol"),
        F.col("adj_close").alias("AdjClose"),
        F.col("close").alias("Close"), F.col("open").alias("Open"),
        F.col("high").alias("High"), F.col("low").alias("Low"),
        F.col("volume").alias("Volume"),
    )


def price_history(daily: DataFrame, symbol: str | None = None, start=None, end=None) -> DataFrame:
    """Daily prices with an optional symbol and inclusive date bounds, by date."""
    out = daily
    if symbol is not None:
        out = out.where(F.col("Symbol") == symbol)
    if start is not None:
        out = out.where(F.col("Date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("Date") <= F.lit(end).cast("date"))
    return out.orderBy("Date", "Symbol")


def prediction_history(predictions: DataFrame, symbol: str | None = None, start=None, end=None) -> DataFrame:
    """Stored predictions with the same bounds as :func:`price_history` and all their columns, by date.

    A prediction's ``Date`` is the UTC date of ``last_time``, the last bar it is based on.
    """
    dated = predictions.select(utc_date(F.col("last_time")).alias("Date"), "*")
    return price_history(dated, symbol, start, end)


def eod_price_range(daily: DataFrame, symbol: str, start, end) -> DataFrame:
    """All daily-price columns of one symbol between two inclusive dates, by date."""
    return price_history(daily, symbol, start, end)


def resume_point(universe: DataFrame, stored_daily: DataFrame, first=FIRST_DATE) -> DataFrame:
    """Per universe symbol the day after its newest stored daily bar, else ``first``."""
    marks = symbol_marks(stored_daily)
    day_after = F.date_add(utc_date(F.col("max_time") + F.expr("INTERVAL 12 HOURS")), 1)
    return (universe.select("symbol").distinct().join(marks, "symbol", "left")
            .select("symbol", F.coalesce(day_after, F.lit(first)).alias("resume")))


def latest_row(feed: DataFrame, interval: str = "1d") -> DataFrame:
    """The whole newest bar row per symbol: max ``bar_time``, then latest ``fetched_at``."""
    rows = feed.where(F.col("interval") == interval)
    others = [c for c in rows.columns if c not in ("symbol", "bar_time", "fetched_at")]
    best = F.max(F.struct("bar_time", "fetched_at", *others)).alias("__b")
    return (rows.groupBy("symbol").agg(best)
            .select("symbol", *[F.col("__b")[c].alias(c) for c in rows.columns if c != "symbol"]))


def last_close(feed: DataFrame, as_of, days: int = 31) -> DataFrame:
    """Each symbol's newest non-null daily close in ``[as_of - days, as_of]``, two decimals.

    Bars are first reduced to their latest landing; symbols without a
    qualifying bar are absent.
    """
    as_of_c = _ts(as_of)
    daily = latest_landing(feed.where((F.col("interval") == "1d") & (F.col("bar_time") <= as_of_c)
                                      & (F.col("bar_time") >= as_of_c - F.expr(f"INTERVAL {days} DAYS"))))
    valid = daily.where(F.col("close").isNotNull() & ~F.isnan("close"))
    return (valid.groupBy("symbol").agg(F.max_by("close", "bar_time").alias("__c"))
            .select("symbol", price_2dp(F.col("__c")).cast("double").alias("close_2dp")))


def bar_restatement_audit(feed: DataFrame) -> DataFrame:
    """Bars landed more than once whose close differs between landings.

    ``first_close`` is the close of the earliest landing, ``last_close`` of
    the latest; a null close counts as a value of its own.
    """
    grouped = feed.groupBy("symbol", "interval", "bar_time").agg(
        F.min(F.struct("fetched_at", "close"))["close"].alias("first_close"),
        F.max(F.struct("fetched_at", "close"))["close"].alias("last_close"),
        F.count(F.lit(1)).alias("landings"),
        F.count("close").alias("__nonnull"),
        F.min("close").alias("__lo"), F.max("close").alias("__hi"),
    )
    differs = ((F.col("__lo") != F.col("__hi"))
               | ((F.col("__nonnull") > 0) & (F.col("__nonnull") < F.col("landings"))))
    return (grouped.where((F.col("landings") > 1) & differs)
            .select("symbol", "interval", "bar_time", "first_close", "last_close", "landings"))
