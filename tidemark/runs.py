"""Ready-made runs of every job and operator over a folder of landed tables.

Each function takes ``(spark, base)`` where ``base`` is a folder holding the
landed tables as ``<name>.parquet``, applies the default run clock below and
returns the resulting DataFrame.  Writers put their tables in a fresh folder
under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import functions as fn
from .operators import bars, fx, news, options, quotes, rates, reaction, risk, universe
from .plans import jobs
from .session import scratch_path
from . import sinks as sink
from .sinks.archive import document_rows, json_archive as write_archive
from .sinks.files import read_csv_text, read_keyed_json
from .sources import sql_table_scan as scan
from .sources.payloads import parse_payloads
from .sources import (article_text_extract as _article_text_extract, feed_union as _feed_union,
                      html_table_extract as _html_table_extract, lookup_scan as _lookup_scan,
                      symbol_list_scan as _symbol_list_scan,
                      tagged_message_decode as _tagged_message_decode,
                      vendor_feed_scan as _vendor_feed_scan)
from .tables import read_table

# Default run clock: the loads and polls these runs replay.
REGION = "us"
LOAD_CUT = "2025-02-15 00:00:00"
LOAD_AS_OF = "2025-03-15 00:00:00"
QUOTE_AS_OF = "2025-03-07 22:30:00"
EARLIER_QUOTE_AS_OF = "2025-03-06 22:30:00"
TAGGED_AS_OF = "2025-03-08 00:00:00"
REJECTS_AS_OF = "2025-02-03 09:00:00"
OPTION_AS_OF = "2025-02-20 21:00:00"
STRESS_AS_OF = "2025-02-03 21:00:00"
OPTION_TODAY = "2025-02-20"
CONTRACT_LIMIT = 100
FX_DAY = "2025-03-06"
FX_AS_OF = "2025-03-06 23:59:00"
RATE_SITE = "https://rates.example.org/"
RATES_STORED_MAX = "2025-02-01"
FACTORS_STORED_MAX = "2020-12-01"
FACTORS_SPLIT = "2015-01-01"
NEWS_CUT = "2025-02-01 00:00:00"
NEWS_SOURCE = "vendor"
NEWS_RUN_DATE = "2025-03-07"
NEWS_BATCH = 20
FINANCIALS_RUN_DATE = "2025-04-01"
HISTORY_SYMBOL = "QVIX"
HISTORY_START = "2025-01-10"
HISTORY_END = "2025-02-20"
PRICE_START = "2025-01-15"
PRICE_END = "2025-02-28"
GLOBAL_LIST = "global"
FX_START = "2025-01-15"
FX_END = "2025-03-01"
FX_STORED_BEFORE = "2025-02-01"
FX_FIRST_DATE = "2010-01-01"
SCAN_DESK = "etf"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table of the folder."""
    return read_table(spark, base, name)


def article_pages(pages: DataFrame) -> DataFrame:
    """Fetched pages other than the rate site's."""
    return pages.where(~F.col("url").startswith(RATE_SITE))


# -- jobs ---------------------------------------------------------------------------------

def job_intraday_bars(spark: SparkSession, base: str) -> DataFrame:
    """Daily load of the regional universe's new 30-minute bars."""
    result = jobs.intraday_bars_job(_t(spark, base, "tickers"), _t(spark, base, "exchange_zones"),
                                    _t(spark, base, "bar_feed"), REGION, LOAD_CUT, LOAD_AS_OF,
                                    scratch_path(spark, "bars"), scratch_path(spark, "rejected"))
    return result.rows


def job_quote_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Equity quote snapshot of the latest poll round."""
    result = jobs.quote_snapshot_job(_t(spark, base, "quote_polls"), QUOTE_AS_OF,
                                     scratch_path(spark, "quotes"), scratch_path(spark, "quarantine"),
                                     scratch_path(spark, "missing"))
    return result.rows.select(*quotes.SNAPSHOT_COLUMNS)


def job_tagged_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Quote snapshot from tagged feed messages."""
    result = jobs.tagged_snapshot_job(_t(spark, base, "tagged_messages"), TAGGED_AS_OF,
                                      scratch_path(spark, "tagged"))
    return result.rows.select(*quotes.TAGGED_COLUMNS)


def job_option_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Option snapshot of live positions."""
    result = jobs.option_snapshot_job(_t(spark, base, "option_positions"),
                                      _t(spark, base, "option_chains"), _t(spark, base, "bar_feed"),
                                      OPTION_AS_OF, scratch_path(spark, "options"), report=scratch_path(spark, "duplicates"))
    return result.rows.select(*options.SNAPSHOT_COLUMNS)


def job_fx_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Spot FX table of one day."""
    result = jobs.fx_snapshot_job(_t(spark, base, "fx_bars"), FX_DAY, FX_AS_OF,
                                  scratch_path(spark, "fx"))
    return result.rows.select("base_cur", "target_cur", "last_updated", "rate", "server_time")


def job_us_rates(spark: SparkSession, base: str) -> DataFrame:
    """Wide daily rates after the stored maximum date."""
    result = jobs.us_rates_job(_t(spark, base, "web_pages"), RATE_SITE, RATES_STORED_MAX,
                               scratch_path(spark, "rates"))
    return result.rows


def job_factors(spark: SparkSession, base: str) -> DataFrame:
    """Monthly factor rows after the stored maximum date."""
    return jobs.factors_job(_t(spark, base, "factor_rows"), FACTORS_STORED_MAX,
                            scratch_path(spark, "factors")).rows


def job_news_archive(spark: SparkSession, base: str) -> DataFrame:
    """News items archived by one run into an empty archive."""
    result = jobs.news_archive_job(_t(spark, base, "tickers"), _t(spark, base, "news_feed"),
                                   article_pages(_t(spark, base, "web_pages")),
                                   scratch_path(spark, "archive"), NEWS_SOURCE,
                                   scratch_path(spark, "ledger"))
    return result.rows


def job_financials_archive(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly statements archived by one quarter-start run."""
    result = jobs.financials_archive_job(_t(spark, base, "statement_cells"), FINANCIALS_RUN_DATE,
                                         scratch_path(spark, "archive"), NEWS_SOURCE)
    return result.rows


def _daily_loads(spark: SparkSession, base: str, bars_path: str) -> DataFrame:
    """Run every day's loads, the bars into ``bars_path``, and return their log."""
    return jobs.daily_loads_job(_t(spark, base, "tickers"), _t(spark, base, "exchange_zones"), _t(spark, base, "bar_feed"),
                                _t(spark, base, "web_pages"), RATE_SITE, bars_path,
                                scratch_path(spark, "rates"), scratch_path(spark, "rejected")).rows


def job_daily_loads(spark: SparkSession, base: str) -> DataFrame:
    """Log of every day's bar and rate loads into tables that start empty."""
    return _daily_loads(spark, base, scratch_path(spark, "bars"))


def job_bar_repair(spark: SparkSession, base: str) -> DataFrame:
    """What a repair changes in the bars that the daily loads have stored."""
    loaded = scratch_path(spark, "bars")
    _daily_loads(spark, base, loaded)
    return jobs.bar_repair_job(_t(spark, base, "tickers"), _t(spark, base, "exchange_zones"), _t(spark, base, "bar_feed"),
                               spark.read.parquet(loaded), scratch_path(spark, "repaired")).rows


def job_reject_report(spark: SparkSession, base: str) -> DataFrame:
    """What the loads run at REJECTS_AS_OF leave out, and why."""
    names = ("tickers", "exchange_zones", "quote_polls", "option_positions", "option_chains", "web_pages")
    return jobs.reject_report_job(*[_t(spark, base, n) for n in names], RATE_SITE, REJECTS_AS_OF,
                                  scratch_path(spark, "rejects")).rows


def job_position_marks(spark: SparkSession, base: str) -> DataFrame:
    """Daily value of every option position from its first quote to its expiration."""
    return options.position_marks(_t(spark, base, "option_positions"), _t(spark, base, "option_chains"))


def job_book_stress(spark: SparkSession, base: str) -> DataFrame:
    """What each past day's price moves would do to the option book of STRESS_AS_OF."""
    names = ("option_positions", "option_chains", "bar_feed")
    positions, chains, feed = (_t(spark, base, n) for n in names)
    snapshot = jobs.option_snapshot_job(positions, chains, feed, STRESS_AS_OF, scratch_path(spark, "options"), report=scratch_path(spark, "duplicates")).rows
    return risk.book_stress(positions, snapshot, bars.daily_prices(feed), fn.new_york_date(STRESS_AS_OF))


def job_news_reaction(spark: SparkSession, base: str) -> DataFrame:
    """Price reaction to every article of a ticker with 30-minute bars."""
    return reaction.news_reaction(_t(spark, base, "news_feed"), _t(spark, base, "bar_feed"))


# -- universe and lookups -----------------------------------------------------------------

def symbol_list_scan(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the 'global' symbol list as (symbol, seq), unchanged."""
    return _symbol_list_scan(_t(spark, base, "tickers"), GLOBAL_LIST)


def lookup_scan(spark: SparkSession, base: str) -> DataFrame:
    """Symbol to exchange code; the last exchange_map line of a symbol wins."""
    return _lookup_scan(_t(spark, base, "tickers"))


def feed_union(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the 'us', 'asia' and 'global' lists stacked, duplicates kept."""
    return _feed_union(_t(spark, base, "tickers"), ["us", "asia", "global"])


def symbol_universe(spark: SparkSession, base: str) -> DataFrame:
    """Distinct 'global' symbols with their first position, sorted."""
    return universe.symbol_universe(_t(spark, base, "tickers"), GLOBAL_LIST)


def universe_minus_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """The regional universe without blacklisted symbols, sorted."""
    return universe.universe_minus_blacklist(_t(spark, base, "tickers"), REGION)


def exchange_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Exchange of each 'global' symbol: the lookup's, else its ticker suffix."""
    tickers = _t(spark, base, "tickers")
    glob = tickers.where(F.col("list_name") == GLOBAL_LIST).select("symbol").distinct()
    return universe.exchange_resolve(glob, tickers)


def timezone_attach(spark: SparkSession, base: str) -> DataFrame:
    """Resolved 'global' symbols with the IANA zone of their exchange; the others are written to a report."""
    zoned, rejected = universe.timezone_attach(exchange_resolve(spark, base), _t(spark, base, "exchange_zones"))
    sink.append_sink(rejected, scratch_path(spark, "rejected"))
    return zoned


def ticker_suffix(spark: SparkSession, base: str) -> DataFrame:
    """Exchange suffix of every distinct symbol text."""
    symbols = _t(spark, base, "tickers").select("symbol").distinct()
    return symbols.select("symbol", fn.ticker_suffix(F.col("symbol")).alias("suffix"))


def ticker_clean(spark: SparkSession, base: str) -> DataFrame:
    """Hand-typed news lines without white space, upper-cased, blanks dropped."""
    return news.news_tickers(_t(spark, base, "tickers"))


# -- bars -----------------------------------------------------------------------------------

def _zoned_all(spark: SparkSession, base: str) -> DataFrame:
    """Every bar_feed symbol resolved to an exchange and a zone."""
    tickers = _t(spark, base, "tickers")
    symbols = _t(spark, base, "bar_feed").select("symbol").distinct()
    zoned, _ = universe.timezone_attach(universe.exchange_resolve(symbols, tickers),
                                        _t(spark, base, "exchange_zones"))
    return zoned


def bar_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every landed 30-minute bar of a zoned symbol in the stored bars schema."""
    feed = _t(spark, base, "bar_feed").where(F.col("interval") == "30m")
    return bars.bar_normalize(feed, _zoned_all(spark, base)).select(*bars.BARS_COLUMNS)


def utc_to_local(spark: SparkSession, base: str) -> DataFrame:
    """Wall-clock time of each normalized bar in its exchange's zone."""
    return bar_normalize(spark, base).select("Symbol", "UTCDatetime", F.col("Datetime").alias("local"))


def local_to_utc(spark: SparkSession, base: str) -> DataFrame:
    """Stored wall-clock bar times read back as instants."""
    normalized = bar_normalize(spark, base)
    return normalized.select("Symbol", F.col("Datetime").alias("local"),
                             fn.local_to_utc(F.col("Datetime"), F.col("timezone")).alias("instant"))


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """Newest bar time stored before LOAD_CUT, per symbol and overall."""
    return bars.high_water_mark(bars.stored_bars(_t(spark, base, "bar_feed"), LOAD_CUT))


def incremental_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bars landed from LOAD_CUT on past each symbol's mark, up to LOAD_AS_OF + 1 minute."""
    kept = bars.incremental_bars(_t(spark, base, "bar_feed"), LOAD_CUT, LOAD_AS_OF)
    return kept.select("symbol", "bar_time", "fetched_at", "close")


def resume_point(spark: SparkSession, base: str) -> DataFrame:
    """Day after each 'global' symbol's newest daily bar stored before LOAD_CUT."""
    tickers = _t(spark, base, "tickers")
    glob = tickers.where(F.col("list_name") == GLOBAL_LIST).select("symbol")
    stored = bars.stored_bars(_t(spark, base, "bar_feed"), LOAD_CUT, interval="1d")
    return bars.resume_point(glob, stored)


def latest_row(spark: SparkSession, base: str) -> DataFrame:
    """The whole newest daily bar row per symbol."""
    feed = _t(spark, base, "bar_feed")
    return bars.latest_row(feed).select(*feed.columns)


def price_history(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices of every symbol between PRICE_START and PRICE_END, by date."""
    return bars.price_history(bars.daily_prices(_t(spark, base, "bar_feed"), PRICE_START, PRICE_END),
                              None, PRICE_START, PRICE_END)


def eod_price_range(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices of HISTORY_SYMBOL between HISTORY_START and HISTORY_END."""
    return bars.eod_price_range(bars.daily_prices(_t(spark, base, "bar_feed"), HISTORY_START, HISTORY_END), HISTORY_SYMBOL,
                                HISTORY_START, HISTORY_END)


def bar_restatement_audit(spark: SparkSession, base: str) -> DataFrame:
    """Bars landed more than once whose close changed between landings."""
    return bars.bar_restatement_audit(_t(spark, base, "bar_feed"))


def append_sink(spark: SparkSession, base: str) -> DataFrame:
    """Append the bars landed after the cut to a table of those landed before it."""
    feed = _t(spark, base, "bar_feed").where(F.col("interval") == "30m")
    cols = [F.col("symbol").alias("Symbol"), F.col("bar_time").alias("UTCDatetime"),
            F.col("close").alias("Close"), F.col("open").alias("Open"), F.col("high").alias("High"),
            F.col("low").alias("Low"), F.col("volume").alias("Volume"), F.col("adj_close").alias("AdjClose")]
    cut = fn.instant(LOAD_CUT)
    target = scratch_path(spark, "append")
    feed.where(F.col("fetched_at") < cut).select(*cols).write.parquet(target)
    sink.append_sink(feed.where(F.col("fetched_at") >= cut).select(*cols), target)
    return spark.read.parquet(target)


def csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Normalized bars exported as CSV per symbol and read back as text."""
    path = scratch_path(spark, "csv")
    sink.csv_export(bar_normalize(spark, base), path)
    return read_csv_text(spark, path, list(bars.BARS_COLUMNS)).select("Symbol", "Datetime", "Close",
                                                                      "UTCDatetime")



# -- quotes ---------------------------------------------------------------------------------

def vendor_feed_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every landed quote payload parsed, with bad payloads marked and put in quarantine."""
    return _vendor_feed_scan(_t(spark, base, "quote_polls"), scratch_path(spark, "quarantine"))


def _normalized_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Every usable quote payload as a snapshot row."""
    return quotes.quote_normalize(parse_payloads(_t(spark, base, "quote_polls")))


def quote_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every usable quote payload as a snapshot row, by quote type."""
    return _normalized_quotes(spark, base)


def drop_incomplete(spark: SparkSession, base: str) -> DataFrame:
    """Normalized quote rows without a null or NaN field."""
    cols = [c for c in quotes.SNAPSHOT_COLUMNS if c != "timestamp"]
    return quotes.drop_incomplete(_normalized_quotes(spark, base), cols)


def missing_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Requested symbols of the QUOTE_AS_OF round that produced no snapshot row."""
    _, _, missing = quotes.quote_snapshot(_t(spark, base, "quote_polls"), QUOTE_AS_OF)
    return missing


def calendar_flags(spark: SparkSession, base: str) -> DataFrame:
    """Run-gate flags of every poll time."""
    times = _t(spark, base, "quote_polls").select("polled_at").distinct()
    flags = fn.calendar_flags(F.col("polled_at"))
    return times.select("polled_at", *[c.alias(n) for n, c in flags.items()])


def tagged_message_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every feed message decoded into header, subject and named tags."""
    return _tagged_message_decode(_t(spark, base, "tagged_messages"))


def run_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Feed time plus the New York TAGGED_AS_OF stamp for each message with a time tag."""
    decoded = _tagged_message_decode(_t(spark, base, "tagged_messages"))
    return (decoded.where(F.col("timestamp").isNotNull())
            .select("seq", fn.run_stamp(F.col("timestamp"), TAGGED_AS_OF).alias("stamp")))


def keyed_json_export(spark: SparkSession, base: str) -> DataFrame:
    """Decoded quotes exported as one JSON line per symbol and read back."""
    path = scratch_path(spark, "keyed")
    keyed = quotes.keyed_json(_tagged_message_decode(_t(spark, base, "tagged_messages")))
    sink.keyed_json_export(keyed, path)
    return read_keyed_json(spark, path)


# -- options --------------------------------------------------------------------------------

def contract_union(spark: SparkSession, base: str) -> DataFrame:
    """Both desks' positions with a desk rank."""
    return options.contract_union(_t(spark, base, "option_positions"))


def unexpired_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Positions expiring on OPTION_TODAY or later."""
    positions = _t(spark, base, "option_positions")
    return options.unexpired_contracts(positions, OPTION_TODAY).select(*positions.columns)


def contract_key(spark: SparkSession, base: str) -> DataFrame:
    """Contract key text of every position."""
    p = _t(spark, base, "option_positions")
    return p.select("seq", fn.contract_key(F.col("Symbol"), F.col("PnC"), F.col("strike"),
                                           F.col("Expiration")).alias("key"))


def price_2dp(spark: SparkSession, base: str) -> DataFrame:
    """Every position's strike as two-decimal text."""
    return _t(spark, base, "option_positions").select("seq", fn.price_2dp(F.col("strike")).alias("s2"))


def dedup_contracts(spark: SparkSession, base: str) -> DataFrame:
    """First position per contract key, with the number of duplicates."""
    union = options.contract_union(_t(spark, base, "option_positions"))
    return options.dedup_contracts(union).select("key", "seq", "dup_count")


def contract_limit(spark: SparkSession, base: str) -> DataFrame:
    """Test mode: the first CONTRACT_LIMIT live positions, then deduplicated."""
    return options.contract_limit(_t(spark, base, "option_positions"), OPTION_TODAY,
                                  CONTRACT_LIMIT).select("seq")


def option_chain_match(spark: SparkSession, base: str) -> DataFrame:
    """Every position matched to the newest chain quote of its contract."""
    positions = _t(spark, base, "option_positions").withColumn("side", fn.contract_side(F.col("PnC")))
    wanted = positions.select("seq", "Symbol", "Expiration", "side", "strike")
    chains = options.wanted_chains(_t(spark, base, "option_chains"), wanted)
    matched = options.option_chain_match(wanted, options.newest_quotes(chains))
    return matched.select("seq", "side", "contractSymbol", "quoted_at", "lastPrice", "bid", "ask")


def last_close(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's last daily close in the 31 days before OPTION_AS_OF."""
    return bars.last_close(_t(spark, base, "bar_feed"), OPTION_AS_OF)


def underlying_close_attach(spark: SparkSession, base: str) -> DataFrame:
    """Each position underlying's last close, or -0.001 without one."""
    closes = bars.last_close(_t(spark, base, "bar_feed"), OPTION_AS_OF)
    return options.underlying_close_attach(_t(spark, base, "option_positions"), closes)


def option_snapshot_project(spark: SparkSession, base: str) -> DataFrame:
    """Every chain row in the 17 option snapshot columns."""
    return options.option_snapshot_project(_t(spark, base, "option_chains"))


def latest_option_section(spark: SparkSession, base: str) -> DataFrame:
    """Newest date and section of the daily option-chain history."""
    history = options.chain_history(_t(spark, base, "option_chains"))
    return options.latest_option_section(history)


# -- FX -------------------------------------------------------------------------------------

def fx_currency(spark: SparkSession, base: str) -> DataFrame:
    """Currency code of every FX ticker."""
    tickers = _t(spark, base, "fx_bars").select("ticker").distinct()
    return tickers.select("ticker", fn.fx_currency(F.col("ticker")).alias("currency"))


def fx_business_date(spark: SparkSession, base: str) -> DataFrame:
    """FX business date of every FX bar time."""
    times = _t(spark, base, "fx_bars").select("bar_time").distinct()
    return times.select("bar_time", fn.fx_business_date(F.col("bar_time")).alias("bdate"))


def fx_last_rate(spark: SparkSession, base: str) -> DataFrame:
    """Last non-null 5-minute close per currency on FX_DAY."""
    return fx.fx_last_rate(_t(spark, base, "fx_bars"), FX_DAY)


def fx_identity_row(spark: SparkSession, base: str) -> DataFrame:
    """FX_DAY's last rates as USD pairs plus the USD-to-USD row."""
    return fx.fx_identity_row(fx.fx_last_rate(_t(spark, base, "fx_bars"), FX_DAY)).select(
        "base_cur", "target_cur", "rate", "last_updated")


# -- rates ----------------------------------------------------------------------------------

def _rate_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages of the rate site."""
    return rates.rate_pages(_t(spark, base, "web_pages"), RATE_SITE)


def html_table_extract(spark: SparkSession, base: str) -> DataFrame:
    """Every body cell of every page's h15table."""
    return _html_table_extract(_t(spark, base, "web_pages"))


def rate_label_attach(spark: SparkSession, base: str) -> DataFrame:
    """Body rows of 38-row rate tables named by position."""
    labelled, _ = rates.rate_label_attach(_rate_pages(spark, base))
    return labelled


def rate_cell_filter(spark: SparkSession, base: str) -> DataFrame:
    """Value cells of the rate tables, heading rows and starred columns dropped."""
    return rates.rate_cell_filter(rates.rate_cells(_rate_pages(spark, base)))


def rate_cell_parse(spark: SparkSession, base: str) -> DataFrame:
    """Rate cells as doubles under their column dates."""
    parsed = rates.rate_cell_parse(rates.rate_cell_filter(rates.rate_cells(_rate_pages(spark, base))))
    return parsed.select("url", "row_pos", "Date", "value")


def rates_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Every date of the rate pages with the 30 series as columns."""
    wide, _ = rates.us_rates(_t(spark, base, "web_pages"), RATE_SITE, None)
    return wide.select("Date", *rates.RATE_SERIES)


def rows_after_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Factor rows after the newest date of those before FACTORS_SPLIT."""
    factors = _t(spark, base, "factor_rows")
    target = factors.where(F.col("date_ff_factors") < F.lit(FACTORS_SPLIT).cast("date"))
    return rates.rows_after_watermark(factors, target, "date_ff_factors")


# -- news and statements --------------------------------------------------------------------

def article_text_extract(spark: SparkSession, base: str) -> DataFrame:
    """Body text of every fetched article page."""
    return _article_text_extract(article_pages(_t(spark, base, "web_pages")))


def news_normalize(spark: SparkSession, base: str) -> DataFrame:
    """One row per news item per response, with article text."""
    return news.news_normalize(_t(spark, base, "news_feed"), article_pages(_t(spark, base, "web_pages")))


def archive_key(spark: SparkSession, base: str) -> DataFrame:
    """Archive path of every distinct news item key."""
    return news.archive_keys(_t(spark, base, "news_feed"), "news", NEWS_SOURCE)


def archive_new_only(spark: SparkSession, base: str) -> DataFrame:
    """News items polled from NEWS_CUT on whose key was not archived before it."""
    feed = _t(spark, base, "news_feed")
    cut = fn.instant(NEWS_CUT)
    archived = news.news_items(feed.where(F.col("polled_at") < cut)).select(*news.ITEM_KEY)
    batch = news.news_items(feed.where(F.col("polled_at") >= cut))
    return news.archive_new_only(batch, archived).select("run_date", "ticker", "id", "polled_at")


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Progress of the news list per run date."""
    return news.run_summary(_t(spark, base, "tickers"), _t(spark, base, "news_feed"))


def pending_batch(spark: SparkSession, base: str) -> DataFrame:
    """The next NEWS_BATCH news lines not yet done on NEWS_RUN_DATE."""
    return news.pending_batch(_t(spark, base, "tickers"), _t(spark, base, "news_feed"),
                              NEWS_RUN_DATE, NEWS_BATCH, 0)


def statement_nest(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's statements nested as quarter to line item to value."""
    return news.statement_nest(_t(spark, base, "statement_cells"))


def latest_quarter(spark: SparkSession, base: str) -> DataFrame:
    """Newest income-statement quarter per ticker as month and year."""
    return news.latest_quarter(_t(spark, base, "statement_cells"))


def key_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Key statistics per symbol from its newest payload up to FINANCIALS_RUN_DATE."""
    return news.key_statistics(_t(spark, base, "quote_polls"), FINANCIALS_RUN_DATE)


def json_archive(spark: SparkSession, base: str) -> DataFrame:
    """Financials documents written twice into one archive (the second write is skipped)."""
    archive = scratch_path(spark, "archive")
    docs = news.financials_documents(_t(spark, base, "statement_cells"), FINANCIALS_RUN_DATE)
    lines = document_rows(docs, "financials", NEWS_SOURCE, name="financials")
    write_archive(lines, archive)
    write_archive(lines, archive)
    return sink.read_archive(spark, archive).select("path", "document")



def fx_bar_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Daily FX bars of every landed currency from FX_START up to (not including) FX_END."""
    bars = _t(spark, base, "fx_bars")
    return fx.fx_bar_normalize(bars, bars.select("ticker"), FX_START, FX_END)


def job_fx_history(spark: SparkSession, base: str) -> DataFrame:
    """Daily FX history appended after a stored history that ends before FX_STORED_BEFORE."""
    bars = _t(spark, base, "fx_bars")
    tickers = bars.select("ticker")
    target = scratch_path(spark, "fx-history")
    stored = fx.fx_bar_normalize(bars, tickers, FX_FIRST_DATE, FX_STORED_BEFORE)
    stored.withColumn("server_time", fn.new_york_stamp(FX_STORED_BEFORE)).write.parquet(target)
    return jobs.fx_history_job(bars, tickers, target, FX_AS_OF, FX_FIRST_DATE).rows


def sql_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """One desk's live positions read through parameterized SQL."""
    query = ("SELECT seq, Symbol, PnC, strike, Expiration FROM {option_positions} "
             "WHERE source = :desk AND Expiration >= :today ORDER BY seq")
    return scan(spark, query, {"desk": SCAN_DESK, "today": dt.date.fromisoformat(OPTION_TODAY)},
                {"option_positions": _t(spark, base, "option_positions")})


def job_news_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    """Responses of the news and fundamentals runs that work off the news list on a forced quarter start.

    Each run takes the next NEWS_BATCH news tickers not yet done on NEWS_RUN_DATE; one row per run.
    """
    return jobs.news_fundamentals_job(
        _t(spark, base, "tickers"), _t(spark, base, "news_feed"), article_pages(_t(spark, base, "web_pages")),
        _t(spark, base, "statement_cells"), _t(spark, base, "quote_polls"), NEWS_RUN_DATE, scratch_path(spark, "archive"),
        NEWS_SOURCE, scratch_path(spark, "ledger"), batch_size=NEWS_BATCH, quarter_start=True, all_runs=True).rows
