"""The scheduled jobs as Spark plans.

Each job takes the landed DataFrames, its run parameters and output paths,
writes its table and returns a ``JobResult``: the rows written (read back
from the sink) and any side outputs such as rejected symbols.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as fn
from ..operators import bars, fx, news, options, quotes, rates, universe
from ..sinks import append_sink, json_archive, read_snapshot, snapshot_replace
from ..sinks.archive import archived_keys, document_rows
from ..session import checkpointed, scratch_path
from ..sinks.files import read_or_empty
from ..sinks.marks import renew_marks, stored_marks

#: Symbol lists with a daily load of intraday bars, in the order the loads run.
REGIONS = ("asia", "us")
#: Days of a replay after which the marks of the bars table are written anew.
MARK_DAYS = 16


@dataclass
class JobResult:
    """What a job wrote, plus its side outputs by name."""

    rows: DataFrame
    side: dict[str, DataFrame] = field(default_factory=dict)


def _reported(rows: DataFrame, as_of, path: str | None) -> DataFrame:
    """``rows``, appended with the run's time to the report table at ``path`` when one is given."""
    if path is not None:
        append_sink(rows.withColumn("as_of", fn.instant(as_of)), path)
    return rows


def _today_new_york(as_of: str) -> F.Column:
    return fn.new_york_date(as_of)


def intraday_bars_rows(tickers: DataFrame, zones: DataFrame, feed: DataFrame, list_name: str,
                       cut, as_of, marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """New 30-minute bars of a regional daily load and the rejected symbols.

    Other regions' bars are left out before bars are shuffled.
    """
    zoned, rejected = universe.regional_symbols(tickers, zones, list_name)
    regional = feed.join(zoned.select("symbol"), "symbol", "left_semi")
    candidates = bars.intraday_candidates(regional, cut, as_of, marks)
    return bars.bar_normalize(candidates, zoned).select(*bars.BARS_COLUMNS), rejected


def intraday_bars_job(tickers, zones, feed, list_name: str, cut, as_of, target: str, report: str | None = None) -> JobResult:
    """Append each regional symbol's bars past its high-water mark to ``target``.

    Symbols without an exchange or a zone are appended to ``report`` when given.

    Marks are those of the bars landed before ``cut``; with ``cut`` None they are
    those kept with ``target`` itself, so a load that is run again adds nothing
    and reads no bars but those stored since the marks were written.
    The new rows are checkpointed first, so the append writes exactly the
    rows returned and a lost executor does not recompute the load.
    """
    marks = stored_marks(feed.sparkSession, target) if cut is None else None
    rows, rejected = intraday_bars_rows(tickers, zones, feed, list_name, cut, as_of, marks)
    new = checkpointed(rows)
    append_sink(new, target)
    renew_marks(feed.sparkSession, target)
    return JobResult(new, {"rejected": _reported(rejected, as_of, report)})


def quote_snapshot_job(polls: DataFrame, as_of, target: str, quarantine: str | None = None,
                       report: str | None = None) -> JobResult:
    """Replace the equity quote snapshot from the poll round ending at ``as_of``.

    Payloads that are not JSON objects are appended to ``quarantine`` and requested
    symbols without a row to ``report`` when given (both are side outputs either way).
    """
    snapshot, quarantined, missing = quotes.quote_snapshot(polls, as_of)
    if quarantine is not None:
        append_sink(quarantined, quarantine)
    version = snapshot_replace(snapshot, target, keep="symbol")
    spark = polls.sparkSession
    written = read_snapshot(spark, target, version)
    return JobResult(written, {"quarantined": quarantined, "missing": _reported(missing, as_of, report)})


def tagged_snapshot_job(messages: DataFrame, as_of, target: str) -> JobResult:
    """Replace the quote snapshot from tagged feed messages."""
    snapshot = quotes.tagged_snapshot(messages, as_of)
    version = snapshot_replace(snapshot, target, keep="symbol")
    spark = messages.sparkSession
    written = read_snapshot(spark, target, version)
    return JobResult(written)


def option_snapshot_job(positions, chains, feed, as_of, target: str,
                        fallback_quotes: DataFrame | None = None, report: str | None = None) -> JobResult:
    """Replace the option snapshot and append duplicate position keys to ``report`` when given.

    ``fallback_quotes`` opts in to filling unmatched contracts from a second vendor.
    """
    today = _today_new_york(as_of)
    closes = bars.last_close(feed, as_of)
    snapshot, duplicates = options.option_snapshot(positions, chains, closes, today, as_of, fallback_quotes)
    version = snapshot_replace(snapshot, target, keep="symbol")
    spark = positions.sparkSession
    written = read_snapshot(spark, target, version)
    return JobResult(written, {"duplicates": _reported(duplicates, as_of, report)})


def fx_snapshot_job(fx_bars: DataFrame, day, as_of, target: str) -> JobResult:
    """Replace the whole spot FX table."""
    snapshot = fx.fx_snapshot(fx_bars, day, as_of)
    version = snapshot_replace(snapshot, target, keep="all")
    spark = fx_bars.sparkSession
    return JobResult(read_snapshot(spark, target, version))


def _after_stored(rows: DataFrame, stored_max, target: str) -> DataFrame:
    """``rows``, without a given mark only those after the newest date in ``target``."""
    if stored_max is not None:
        return rows
    return rates.rows_after_watermark(rows, read_or_empty(rows.sparkSession, target, "Date DATE"), "Date")


def us_rates_job(pages: DataFrame, prefix: str, stored_max, target: str) -> JobResult:
    """Append rate dates after ``stored_max`` (default: the newest date in ``target``) to the wide rates table."""
    wide, rejected = rates.us_rates(pages, prefix, stored_max)
    new = checkpointed(_after_stored(wide.select("Date", *rates.RATE_SERIES), stored_max, target))
    append_sink(new, target)
    return JobResult(new, {"rejected": rejected})


def factors_job(factor_rows: DataFrame, stored_max, target: str) -> JobResult:
    """Append monthly factor rows dated after ``stored_max`` (default: the newest date in ``target``)."""
    rows = rates.rows_after_mark(factor_rows, "date_ff_factors", stored_max).select(
        F.col("date_ff_factors").alias("Date"), "mkt_rf", "smb", "hml", "rf")
    new = checkpointed(_after_stored(rows, stored_max, target))
    append_sink(new, target)
    return JobResult(new)


def news_archive_job(tickers, feed, pages, archive: str, source: str, ledger: str) -> JobResult:
    """Archive news items once per (run_date, ticker, id) and record processed tickers.

    The archive path encodes the key, so items already stored are skipped by
    the archive writer itself.
    """
    rows = news.news_archive_rows(tickers, feed, pages, archived_keys(feed.sparkSession, archive), source)
    written = json_archive(document_rows(rows, "news", source, name_col="id"), archive)
    processed = (feed.join(news.news_tickers(tickers).select("ticker").distinct(), "ticker", "left_semi")
                 .select("run_date", "ticker").distinct())
    append_sink(processed, ledger)
    items = written.select(F.from_json("document", rows.schema).alias("d")).select("d.*")
    return JobResult(items.select(*news.ITEM_COLUMNS), {"processed": processed})


def financials_archive_job(cells: DataFrame, run_date, archive: str, source: str) -> JobResult:
    """Archive each ticker's quarterly statements once per run date."""
    docs = news.financials_documents(cells, run_date)
    written = json_archive(document_rows(docs, "financials", source, name="financials"), archive)
    items = written.select(F.from_json("document", docs.schema).alias("d")).select("d.*")
    return JobResult(items)


def fx_history_job(fx_bars: DataFrame, tickers: DataFrame, stored_path: str, as_of, first_date) -> JobResult:
    """Append daily FX bars dated after the stored history's newest date to ``stored_path``."""
    spark = fx_bars.sparkSession
    stored = read_or_empty(spark, stored_path, "Date DATE")
    rows = checkpointed(fx.fx_history(fx_bars, tickers, stored, as_of, first_date))
    append_sink(rows, stored_path)
    return JobResult(rows)


def news_fundamentals_job(tickers: DataFrame, feed: DataFrame, pages: DataFrame, cells: DataFrame,
                          polls: DataFrame, run_date, archive: str, source: str, ledger: str,
                          batch_size: int = 20, start: int | None = None,
                          quarter_start: bool | None = None, all_runs: bool = False) -> JobResult:
    """One hourly news run over the next batch of news tickers not yet done today, or all that are left.

    The batch is the next ``batch_size`` cleaned news lines, from ``start``
    (default: the first line not done), whose ticker the ledger does not list
    for ``run_date``.  Their news items of the run date are archived; on the
    first day of a quarter (or when forced) their statements and key
    statistics are archived too.  The ledger records the batch, and the
    result is the run's response: run date, status, processed tickers,
    quarter flag, next index and total.

    ``all_runs`` works off the rest of the list at once.  It stores what single runs
    would, and returns the responses that they would give, one row per run.
    """
    spark = feed.sparkSession
    day = F.lit(run_date).cast("date")
    done = read_or_empty(spark, ledger, "run_date DATE, ticker STRING").where(F.col("run_date") == day)
    lines = news.news_lines(tickers)
    pending = lines.join(done.select("ticker").distinct(), "ticker", "left_anti")
    if start is not None:
        pending = pending.where(F.col("position") >= start)
    if all_runs:
        batch = checkpointed(news.numbered_runs(pending, batch_size))
    else:
        batch = checkpointed(pending.orderBy("position").limit(batch_size).withColumn("run", F.lit(1)))
    names = batch.select("ticker").distinct()
    responses = feed.where(F.col("run_date") == day).join(names, "ticker", "left_semi")
    rows = news.news_archive_rows(None, responses, pages, archived_keys(spark, archive, [run_date]), source, ticker_filter=False)
    json_archive(document_rows(rows, "news", source, name_col="id"), archive)
    quarterly = quarter_start
    if quarterly is None:
        quarterly = spark.range(1).select(fn.calendar_flags(fn.instant(str(run_date)))["quarter_start"]).first()[0]
    if quarterly:
        fin = news.financials_documents(cells.join(names, "ticker", "left_semi"), run_date)
        json_archive(document_rows(fin, "financials", source, name="financials"), archive)
        stats = news.key_statistics(polls, run_date).join(names, "ticker", "left_semi")
        stat_docs = stats.withColumnRenamed("date", "run_date")
        json_archive(document_rows(stat_docs, "statistics", source, name="statistics"), archive)
    append_sink(batch.select(day.alias("run_date"), "ticker"), ledger)
    total = lines.agg(F.count(F.lit(1)).alias("total_tickers"))
    summary = news.run_contents(batch).crossJoin(F.broadcast(total))
    next_index = F.when(F.col("last") + 1 < F.col("total_tickers"), F.col("last") + 1)
    if all_runs:
        # The last run that found lines still names a next one when only lines done before follow it.
        newest = F.max("run").over(Window.partitionBy(F.lit(1)))
        more = F.size("done").cast("boolean") & (F.col("run") == newest) & next_index.isNotNull()
        nothing = F.struct((F.col("run") + 1).alias("run"), F.array().cast("array<string>").alias("done"), F.lit(None).cast("bigint").alias("last"))
        found = F.struct("run", "done", "last")
        summary = (summary.withColumn("responses", F.when(more, F.array(found, nothing)).otherwise(F.array(found)))
                   .select("total_tickers", F.explode("responses").alias("response")).select("total_tickers", "response.*"))
    response = summary.select(
        day.alias("run_date"),
        F.when(F.size("done") > 0, F.lit("success")).otherwise(F.lit("no_tickers_processed")).alias("status"),
        F.col("done").alias("processed_tickers"),
        F.lit(bool(quarterly)).alias("quarter_start"), next_index.alias("next_index"), "total_tickers")
    return JobResult(response, {"batch": batch.select("position", "ticker")})


def reject_rows(tickers: DataFrame, zones: DataFrame, polls: DataFrame, positions: DataFrame, chains: DataFrame,
                pages: DataFrame, prefix: str, as_of) -> DataFrame:
    """``(reason, item)`` of everything the loads run at ``as_of`` leave out."""
    def listed(rows: DataFrame, reason, item) -> DataFrame:
        return rows.select((F.lit(reason) if isinstance(reason, str) else reason).alias("reason"), F.col(item).alias("item"))

    why = F.when(F.col("exchange").isNull(), "no exchange").otherwise("no zone")
    regions = [listed(universe.regional_symbols(tickers, zones, name)[1], why, "symbol") for name in REGIONS]
    _, _, missing = quotes.quote_snapshot(polls, as_of)
    live = options.unexpired_contracts(positions, _today_new_york(as_of))
    kept = options.dedup_contracts(options.contract_union(live))
    matched = options.option_chain_match(kept, options.newest_quotes(options.wanted_chains(chains, kept), as_of))
    fetched = rates.rate_pages(pages, prefix).where(F.col("fetched_at") <= fn.instant(as_of))
    parts = [*regions, listed(missing, "no quote", "requested"),
             listed(kept.where("dup_count > 0"), "duplicate position", "key"),
             listed(kept.join(matched.select("key"), "key", "left_anti"), "no option quote", "key"),
             listed(rates.unusable_pages(fetched), "bad rate page", "url")]
    return reduce(DataFrame.unionByName, parts).distinct()


def reject_report_job(tickers, zones, polls, positions, chains, pages, prefix: str, as_of, target: str) -> JobResult:
    """Write the report of rejected symbols, quotes, positions and pages as a new table at ``target``."""
    reject_rows(tickers, zones, polls, positions, chains, pages, prefix, as_of).write.parquet(target)
    return JobResult(tickers.sparkSession.read.parquet(target))


def resumed_bars_load(staged: DataFrame, date: dt.date, target: str) -> None:
    """Append ``date``'s staged bars past each symbol's newest bar in the table at ``target``."""
    marks = stored_marks(staged.sparkSession, target)
    today = staged.where(F.col("load_date") == F.lit(date))
    append_sink(bars.bars_past_marks(today, marks, date + dt.timedelta(days=1), time="UTCDatetime"), target)


def resumed_rates_load(staged: DataFrame, date: dt.date, target: str) -> None:
    """Append ``date``'s staged rates after the newest date in the table at ``target``."""
    stored = read_or_empty(staged.sparkSession, target, "Date DATE")
    append_sink(rates.rows_after_watermark(staged.where(F.col("load_date") == F.lit(date)), stored, "Date"), target)


def staged_by_day(rows: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """``rows`` written once with a folder per ``load_date``, and these dates in order."""
    path = scratch_path(rows.sparkSession, "staged")
    # A folder's rows are brought together, and a day that outgrows a task is split.
    rows.hint("rebalance", F.col("load_date")).write.partitionBy("load_date").parquet(path)
    staged = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return staged, sorted(row.load_date for row in staged.select("load_date").distinct().collect())  # one row per calendar day


def daily_loads_job(tickers: DataFrame, zones: DataFrame, feed: DataFrame, pages: DataFrame, prefix: str,
                    bars_target: str, rates_target: str, report_target: str) -> JobResult:
    """Run the loads of every day on which bars or rate pages landed, oldest day first.

    Each load sees what landed on its day and resumes from its own stored
    table, so a day that is run again adds nothing.  All days are parsed and
    normalized at once; only the comparison with the stored table runs day by
    day.  The regions share a table:
    a symbol on both lists belongs to the first region, after whose load the
    second would find nothing new, so one append per day serves both.  Bars and
    rates have nothing in common and run side by side.  Stored rows carry the
    day and the load that added them; the log returned is counted from them.
    What the loads reject (symbols without exchange or zone, pages without a
    whole rate table) is written to ``report_target``.
    """
    spark = feed.sparkSession
    landed, rate_pages = feed.where(F.col("interval") == "30m"), rates.rate_pages(pages, prefix)
    listed = []
    for place, name in enumerate(REGIONS):
        zoned, rejected = universe.regional_symbols(tickers, zones, name)
        listed.append(zoned.select("symbol", F.struct(F.lit(place), "exchange", "timezone", F.lit(name).alias("load")).alias("region")))
        append_sink(rejected.select(F.lit(name).alias("load"), F.col("symbol").alias("item")), report_target)
    append_sink(rates.unusable_pages(rate_pages).select(F.lit("rates").alias("load"), F.col("url").alias("item")), report_target)
    zoned = (reduce(DataFrame.union, listed).groupBy("symbol").agg(F.min("region").alias("region"))
             .select("symbol", "region.exchange", "region.timezone", "region.load"))
    day = fn.utc_date(F.col("fetched_at"))
    newest = bars.latest_landing(landed.withColumn("load_date", day), ("symbol", "interval", "bar_time", "load_date"))
    new_bars, bar_days = staged_by_day(bars.bar_normalize(newest, zoned, keep=("load", "load_date")))
    cells = rates.rate_cell_parse(rates.rate_cell_filter(rates.rate_cells(rate_pages))).withColumn("load_date", day)
    new_rates, rate_days = staged_by_day(rates.rates_pivot(cells, keys=("load_date", "Date")).withColumn("load", F.lit("rates")))

    def load_rates() -> None:
        for date in rate_days:
            resumed_rates_load(new_rates, date, rates_target)

    with ThreadPoolExecutor(1) as beside:
        rates_done = beside.submit(load_rates)
        for number, date in enumerate(bar_days, 1):
            resumed_bars_load(new_bars, date, bars_target)
            if number % MARK_DAYS == 0:
                renew_marks(spark, bars_target)
        rates_done.result()

    added = F.count("newest").alias("rows_added"), F.max("newest").alias("newest")
    tags = "load_date DATE, load STRING"
    stored = (read_or_empty(spark, bars_target, f"UTCDatetime TIMESTAMP, {tags}").select("load_date", "load", F.col("UTCDatetime").alias("newest"))
              .unionByName(read_or_empty(spark, rates_target, f"Date DATE, {tags}").select(
                  "load_date", "load", F.timestamp_seconds(F.unix_date("Date").cast("long") * 86400).alias("newest"))))
    dates = landed.select(day.alias("load_date")).union(rate_pages.select(day)).where("load_date IS NOT NULL").distinct()
    loads = dates.select("load_date", F.explode(F.array(*[F.lit(name) for name in (*REGIONS, "rates")])).alias("load"))
    table = Window.partitionBy(F.col("load") == "rates").orderBy("load_date", "load")  # 'asia' runs before 'us'
    log = loads.join(stored.groupBy("load_date", "load").agg(*added), ["load_date", "load"], "left").select(
        "load_date", "load", F.coalesce("rows_added", F.lit(0)).alias("rows_added"),
        F.coalesce(F.sum("rows_added").over(table), F.lit(0)).alias("rows_stored"),
        F.max("newest").over(table).alias("newest_stored"))
    return JobResult(log, {"rejected": spark.read.parquet(report_target)})


def bar_repair_job(tickers: DataFrame, zones: DataFrame, feed: DataFrame, stored: DataFrame, target: str) -> JobResult:
    """Write the bars of all regions as they should be to a new version of the table at ``target``.

    ``stored`` holds the bars as the daily loads left them, without those that landed too
    late and without later corrections.  The result lists what changes; repairing the
    repaired table changes nothing, and a failed repair leaves the last version in place.
    """
    zoned = reduce(DataFrame.union, [universe.regional_symbols(tickers, zones, name)[0].select("symbol", "exchange", "timezone") for name in REGIONS]).distinct()
    regional = feed.join(zoned.select("symbol"), "symbol", "left_semi")
    right = checkpointed(bars.bar_normalize(bars.right_bars(regional), zoned).select(*bars.BARS_COLUMNS))
    changes = checkpointed(bars.bar_changes(stored, right))
    snapshot_replace(right, target, keep="all")
    return JobResult(changes)


__all__ = ["bar_repair_job", "JobResult", "daily_loads_job", "factors_job", "financials_archive_job", "fx_history_job", "fx_snapshot_job",
           "intraday_bars_job", "intraday_bars_rows", "news_archive_job", "news_fundamentals_job",
           "option_snapshot_job", "quote_snapshot_job", "reject_report_job", "reject_rows", "tagged_snapshot_job", "us_rates_job"]
