"""Price reaction to news: what a ticker traded at before an article and a session later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_SECONDS = 30 * 60
#: Bars of 30 minutes in one trading session.
SESSION_BARS = 13


def bar_closes(feed: DataFrame) -> DataFrame:
    """``(symbol, bar_time, close)`` of every '30m' bar that has a close.

    A bar landed again takes its latest landing, then the highest close.
    """
    last = F.max(F.struct("fetched_at", "close"))["close"]
    return (feed.where(F.col("interval") == "30m").groupBy("symbol", "bar_time")
            .agg(last.alias("close")).where(F.col("close").isNotNull()))


def published_articles(feed: DataFrame) -> DataFrame:
    """``(ticker, uuid, published)``: each article of a ticker with its earliest publishing time."""
    items = feed.select("ticker", F.explode("news").alias("item")).select("ticker", "item.uuid", "item.providerPublishTime")
    return (items.where(F.col("uuid").isNotNull() & F.col("providerPublishTime").isNotNull()).groupBy("ticker", "uuid")
            .agg(F.timestamp_seconds(F.min("providerPublishTime")).alias("published")))


def news_reaction(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Return from the last close before each article to the close one session after it.

    Articles and bars of a ticker are put on one time line, which is cut at
    midnight UTC: a much-discussed ticker's articles are spread over as many
    tasks as there are days, and each day gets the prices at its edges from a
    table of one row per ticker and day.  Prices are null where the bars do not
    reach; articles of tickers without bars are left out.
    """
    closes = bar_closes(bars)
    later = F.lead("close", SESSION_BARS - 1).over(Window.partitionBy("symbol").orderBy("bar_time"))
    marks = closes.select(F.col("symbol").alias("ticker"), "bar_time", "close", later.alias("later"))
    articles = published_articles(feed).join(marks.select("ticker").distinct(), "ticker", "left_semi")

    started = marks.select("ticker", F.col("bar_time").alias("at"), F.struct("later").alias("after"))
    ended = marks.select("ticker", F.timestamp_micros(F.unix_micros("bar_time") + BAR_SECONDS * 1_000_000).alias("at"), F.struct("close").alias("before"))
    line = (articles.withColumnRenamed("published", "at").unionByName(started, allowMissingColumns=True)
            .unionByName(ended, allowMissingColumns=True).withColumn("day", F.expr("unix_seconds(at) div 86400")))

    days = line.groupBy("ticker", "day").agg(
        F.max_by("before", F.when(F.col("before").isNotNull(), F.col("at"))).alias("last_before"),
        F.min_by("after", F.when(F.col("after").isNotNull(), F.col("at"))).alias("first_after"))
    by_day = Window.partitionBy("ticker").rowsBetween(Window.unboundedPreceding, -1)
    edges = days.select("ticker", "day", F.last("last_before", True).over(by_day.orderBy("day")).alias("earlier"),
                        F.last("first_after", True).over(by_day.orderBy(F.desc("day"))).alias("coming"))

    within = Window.partitionBy("ticker", "day")
    upto = lambda order: within.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = line.select("ticker", "day", "uuid", "at", F.last("before", True).over(upto(F.col("at"))).alias("before"),
                       F.last("after", True).over(upto(F.desc("at"))).alias("after")).where(F.col("uuid").isNotNull())
    priced = near.join(edges, ["ticker", "day"]).select(
        "ticker", "uuid", F.col("at").alias("published"), F.coalesce("before", "earlier")["close"].alias("price_before"),
        F.coalesce("after", "coming")["later"].alias("price_after"))
    return priced.withColumn("reaction", F.try_divide("price_after", "price_before") - 1)
