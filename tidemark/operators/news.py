"""News items, article text, archive keys, run progress and statements.

``news_feed`` holds one row per ticker poll with an array of items; an
article recurs under many tickers and run dates, and hourly re-polls repeat
a response.  Article text is extracted once per fetched page and joined to
items by link.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import archive_key, instant, ticker_clean
from ..sources.html import article_text
from ..sources.payloads import VALUATION_FIELDS, parse_payloads
from .ordering import zero_based_positions

ITEM_COLUMNS = ("run_date", "id", "ticker", "title", "link", "publisher", "providerPublishTime",
                "full_text", "tags")
ITEM_KEY = ("run_date", "ticker", "id")
STATEMENTS = (("income", "income_statement_quarterly"), ("balance", "balance_sheet_quarterly"),
              ("cashflow", "cash_flow_quarterly"))


def news_tickers(tickers: DataFrame) -> DataFrame:
    """Hand-typed 'news' lines cleaned: ``seq, ticker``, blanks dropped, duplicates kept."""
    return (tickers.where(F.col("list_name") == "news")
            .select("seq", ticker_clean(F.col("symbol")).alias("ticker"))
            .where(F.col("ticker").isNotNull()))


def news_items(feed: DataFrame) -> DataFrame:
    """One row per item of each response, with its zero-based array position."""
    exploded = feed.select("ticker", "run_date", "polled_at",
                           F.posexplode("news").alias("pos", "item"))
    return exploded.select(
        "ticker", "run_date", "polled_at", F.col("pos").cast("int").alias("pos"),
        F.col("item.uuid").alias("id"), F.col("item.title").alias("title"),
        F.col("item.link").alias("link"), F.col("item.publisher").alias("publisher"),
        F.col("item.providerPublishTime").alias("providerPublishTime"),
        F.coalesce(F.col("item.relatedTickers"), F.array().cast("array<string>")).alias("tags"),
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """Article text per url from its latest fetch.

    Text is extracted before the shuffle, so only text (not html) moves, and
    the per-url reduction is a partial aggregate.
    """
    texts = pages.select("url", "fetched_at", article_text(F.col("html")).alias("full_text"))
    return texts.groupBy("url").agg(F.max_by("full_text", "fetched_at").alias("full_text"))


def attach_text(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach article text by link; no page or a null link gives ''.

    Items without a link take no part in the join, where they would all meet in one task.
    """
    found = items.where("link IS NOT NULL").join(texts.withColumnRenamed("url", "link"), "link", "left")
    return (found.unionByName(items.where("link IS NULL"), allowMissingColumns=True)
            .withColumn("full_text", F.coalesce(F.col("full_text"), F.lit(""))))


def news_normalize(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per item per response with article text by link."""
    items = attach_text(news_items(feed), page_texts(pages))
    return items.select("ticker", "run_date", "polled_at", "pos", "id", "title", "link", "publisher",
                        "providerPublishTime", "tags", "full_text")


def first_arrivals(items: DataFrame, keys=ITEM_KEY) -> DataFrame:
    """One item per key: the earliest ``polled_at``, then the first array position."""
    others = [c for c in items.columns if c not in keys and c not in ("polled_at", "pos")]
    best = F.min(F.struct("polled_at", "pos", *others)).alias("__b")
    return (items.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"__b.{c}").alias(c) for c in ["polled_at", "pos", *others]]))


def archive_new_only(batch_items: DataFrame, archived_keys: DataFrame, keys=ITEM_KEY) -> DataFrame:
    """Items of a batch not yet archived: first arrival per key, minus stored keys."""
    return first_arrivals(batch_items, keys).join(archived_keys.select(*keys), list(keys), "left_anti")


def news_archive_rows(tickers: DataFrame, feed: DataFrame, pages: DataFrame,
                      archived_paths: DataFrame | None = None, source: str | None = None,
                      ticker_filter: bool = True) -> DataFrame:
    """New archive rows of a news run, with article text attached.

    Responses are limited to the cleaned news tickers (a semi join) unless
    ``ticker_filter`` is false; items are deduplicated to their first
    arrival before the text join, so each key is joined once.  Items whose path
    is in ``archived_paths`` are dropped before any text is extracted.
    """
    responses = feed
    if ticker_filter:
        responses = feed.join(news_tickers(tickers).select("ticker").distinct(), "ticker", "left_semi")
    firsts = first_arrivals(news_items(responses))
    if archived_paths is not None:
        path = archive_key("news", source, F.col("run_date"), F.col("ticker"), F.col("id"))
        firsts = firsts.withColumn("path", path).join(archived_paths.select("path"), "path", "left_anti").drop("path")
    needed = pages.join(firsts.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
    return attach_text(firsts, page_texts(needed)).select(*ITEM_COLUMNS)


def archive_keys(feed: DataFrame, kind: str, source: str) -> DataFrame:
    """Relative archive path per distinct (run_date, ticker, id)."""
    keys = news_items(feed).select(*ITEM_KEY).distinct()
    return keys.select("run_date", "ticker", "id",
                       archive_key(kind, source, F.col("run_date"), F.col("ticker"), F.col("id"))
                       .alias("path"))


def news_lines(tickers: DataFrame) -> DataFrame:
    """Cleaned news lines with their zero-based position in list order."""
    return zero_based_positions(news_tickers(tickers), "seq").select("position", "ticker")


def done_lines(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """``(run_date, position, ticker)`` of lines whose ticker has a response that run date."""
    done = feed.select("run_date", "ticker").distinct()
    return lines.join(done, "ticker").select("run_date", "position", "ticker")


def run_summary(tickers: DataFrame, feed: DataFrame) -> DataFrame:
    """Per run date: processed, remaining and total lines, next position and status.

    The next position is the smallest position not done.  It is found with
    equi-joins only: candidates are position 0 and every successor of a done
    line, minus the done lines.
    """
    lines = news_lines(tickers)
    total = lines.agg(F.count(F.lit(1)).alias("total"))
    done = done_lines(lines, feed)
    run_dates = feed.select("run_date").distinct()
    processed = done.groupBy("run_date").agg(F.count(F.lit(1)).alias("processed"))
    candidates = (done.select("run_date", (F.col("position") + 1).alias("position"))
                  .unionByName(run_dates.select("run_date", F.lit(0).cast("bigint").alias("position"))))
    gaps = (candidates.join(done.select("run_date", "position"), ["run_date", "position"], "left_anti")
            .groupBy("run_date").agg(F.min("position").alias("__gap")))
    summary = (run_dates.join(processed, "run_date", "left").join(gaps, "run_date", "left")
               .crossJoin(F.broadcast(total)))
    processed_c = F.coalesce(F.col("processed"), F.lit(0)).cast("bigint")
    remaining = (F.col("total") - processed_c).cast("bigint")
    next_index = F.least(F.coalesce(F.col("__gap"), F.col("total")), F.col("total")).cast("bigint")
    return summary.select(
        "run_date",
        F.when(remaining == 0, F.lit("complete")).otherwise(F.lit("partial")).alias("status"),
        processed_c.alias("processed"), remaining.alias("remaining"),
        F.col("total").cast("bigint").alias("total"), next_index.alias("next_index"))


def pending_batch(tickers: DataFrame, feed: DataFrame, run_date, n: int = 20, start: int = 0) -> DataFrame:
    """The next ``n`` news lines at position >= ``start`` not yet done for ``run_date``."""
    lines = news_lines(tickers)
    done = done_lines(lines, feed.where(F.col("run_date") == F.lit(run_date).cast("date")))
    pending = lines.join(done.select("position"), "position", "left_anti").where(F.col("position") >= start)
    return pending.orderBy("position").limit(n).select("position", "ticker")


def numbered_runs(pending: DataFrame, batch_size: int) -> DataFrame:
    """``(position, ticker, run)``: the pending news lines as runs of ``batch_size`` lines take them.

    A run takes the next lines whose ticker no earlier run has done, so a ticker listed twice
    is taken twice only within one run.  Where runs start depends on the lines before, so it
    is found in one pass over the positions of the hand-typed list.
    """
    first = pending.groupBy("ticker").agg(F.min("position").alias("first"))
    lines = pending.join(first, "ticker")
    state = F.struct(F.array().cast("array<bigint>").alias("starts"), F.lit(0).alias("taken"))

    def step(s, line):
        new = line["first"] == line["position"]
        same_run = line["first"] >= F.try_element_at(s["starts"], F.lit(-1))
        full = (F.size(s["starts"]) == 0) | (s["taken"] == batch_size)
        begun = F.struct(F.concat(s["starts"], F.array(line["position"])).alias("starts"), F.lit(1).alias("taken"))
        grown = F.struct(s["starts"].alias("starts"), (s["taken"] + 1).alias("taken"))
        return F.when(full & new, begun).when(~full & same_run, grown).otherwise(s)

    listed = F.array_sort(F.collect_list(F.struct("position", "first")))
    starts = lines.agg(F.aggregate(listed, state, step)["starts"].alias("starts"))
    run = lambda position: F.size(F.filter("starts", lambda s: s <= position))
    full_runs = Window.partitionBy("run").orderBy("position")
    return (lines.crossJoin(F.broadcast(starts)).withColumn("run", run(F.col("position")))
            .where(run(F.col("first")) == F.col("run")).withColumn("place", F.row_number().over(full_runs))
            .where(F.col("place") <= batch_size).select("position", "ticker", "run"))


def run_contents(batch: DataFrame) -> DataFrame:
    """``(run, done, last)``: each run's tickers in list order and its last position; one run without tickers for no lines."""
    listed = F.array_sort(F.collect_list(F.struct("position", "ticker")))
    runs = batch.groupBy("run").agg(F.transform(listed, lambda x: x["ticker"]).alias("done"), F.max("position").alias("last"))
    one = batch.sparkSession.range(1).select(F.lit(1).alias("run"))
    return one.join(runs, "run", "full").select("run", F.coalesce("done", F.array().cast("array<string>")).alias("done"), "last")


def statement_cells_clean(cells: DataFrame) -> DataFrame:
    """One value per (ticker, statement, quarter, item): the maximum non-null, NaN as null."""
    value = F.when(~F.isnan("value"), F.col("value"))
    return (cells.withColumn("value", value)
            .groupBy("ticker", "statement", "quarter", "item").agg(F.max("value").alias("value")))


def _nest(entries: F.Column) -> F.Column:
    """Array of (quarter, item, value) structs -> map quarter text -> map item -> value."""
    quarters = F.array_sort(F.array_distinct(F.transform(entries, lambda e: e["quarter"])))

    def items_of(q):
        rows = F.filter(entries, lambda e: e["quarter"] == q)
        return F.map_from_entries(F.array_sort(F.transform(
            rows, lambda e: F.struct(e["item"].alias("key"), e["value"].alias("value")))))

    return F.map_from_entries(F.transform(
        quarters, lambda q: F.struct(F.date_format(q, "MM/dd/yyyy").alias("key"),
                                     items_of(q).alias("value"))))


def statement_nest(cells: DataFrame) -> DataFrame:
    """Per (ticker, statement): quarter text ``MM/dd/yyyy`` -> line item -> value.

    One document per group is built from its cells with array functions, so
    a group's size is bounded by its quarters and items.
    """
    clean = statement_cells_clean(cells)
    grouped = clean.groupBy("ticker", "statement").agg(
        F.collect_list(F.struct("quarter", "item", "value")).alias("__e"))
    return grouped.select("ticker", "statement", _nest(F.col("__e")).alias("statement_map"))


def latest_quarter(cells: DataFrame) -> DataFrame:
    """Newest income-statement quarter per ticker as 'March 2024'."""
    return (cells.where(F.col("statement") == "income").groupBy("ticker")
            .agg(F.date_format(F.max("quarter"), "MMMM yyyy").alias("latest")))


def financials_documents(cells: DataFrame, run_date) -> DataFrame:
    """One financials document per ticker: three nested statements and the latest quarter."""
    clean = statement_cells_clean(cells)
    entry = F.struct("quarter", "item", "value")
    aggs = [F.collect_list(F.when(F.col("statement") == s, entry)).alias(f"__{s}") for s, _ in STATEMENTS]
    latest = F.max(F.when(F.col("statement") == "income", F.col("quarter"))).alias("__latest")
    grouped = clean.groupBy("ticker").agg(*aggs, latest)
    return grouped.select(
        F.lit(run_date).cast("date").alias("run_date"), "ticker",
        *[_nest(F.col(f"__{s}")).alias(name) for s, name in STATEMENTS],
        F.date_format(F.col("__latest"), "MMMM yyyy").alias("latest_quarter"))


# Key-statistics document labels and the quote-summary keys they come from.
STAT_LABELS = (
    ("Market Cap", "marketCap"), ("Enterprise Value", "enterpriseValue"),
    ("Trailing P/E", "trailingPE"), ("Forward P/E", "forwardPE"), ("PEG Ratio", "pegRatio"),
    ("Price/Sales (ttm)", "priceToSalesTrailing12Months"), ("Price/Book", "priceToBook"),
    ("Enterprise/Revenue", "enterpriseToRevenue"), ("Enterprise/EBITDA", "enterpriseToEbitda"),
    ("EBITDA", "ebitda"),
)


def key_statistics(polls: DataFrame, run_date) -> DataFrame:
    """Quarterly key statistics per symbol from its latest quote payload up to ``run_date``.

    Ten valuation fields are picked and relabelled; an absent field is null.
    """
    end = instant(dt.date.fromisoformat(str(run_date)) + dt.timedelta(days=1))
    parsed = parse_payloads(polls.where(F.col("polled_at") < end), number_fields=VALUATION_FIELDS)
    valid = parsed.where(F.col("ok") & F.col("symbol").isNotNull())
    latest = valid.groupBy("symbol").agg(
        F.max_by(F.struct(*VALUATION_FIELDS), "polled_at").alias("__s"))
    return latest.select(F.col("symbol").alias("ticker"), F.lit(run_date).cast("date").alias("date"),
                         *[F.col(f"__s.{key}").alias(label) for label, key in STAT_LABELS])
