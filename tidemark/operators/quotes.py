"""Equity quote snapshots from JSON payloads and from tagged feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import instant, new_york_stamp, run_stamp
from ..sources import TAG_NAMES, tagged_message_decode
from ..sources.payloads import parse_payloads

SNAPSHOT_COLUMNS = ("Symbol", "open", "high", "low", "last", "volume", "bid", "bidvol", "ask",
                    "askvol", "pclose", "name", "timestamp", "quoteType")
TAGGED_COLUMNS = ("Symbol", "bid", "ask", "last", "bidvol", "volume", "askvol", "name", "pclose",
                  "low", "high", "close", "open", "timestamp")
# Tags a tagged-feed quote must carry to enter the snapshot.
REQUIRED_TAGS = ("Symbol", "bid", "ask", "last", "bidvol", "volume", "askvol", "name", "pclose",
                 "low", "high", "close", "open", "timestamp")


def poll_round(polls: DataFrame, as_of) -> DataFrame:
    """Polls of the round ending at ``as_of``: ``polled_at`` in ``(as_of - 1 hour, as_of]``."""
    end = instant(as_of)
    return polls.where((F.col("polled_at") > end - F.expr("INTERVAL 1 HOUR"))
                       & (F.col("polled_at") <= end))


def quote_normalize(parsed: DataFrame) -> DataFrame:
    """One snapshot row per parsed payload, by quote type.

    A payload needs symbol, quoteType and longName.  EQUITY also needs
    currentPrice, open, dayHigh, dayLow and volume; previousClose, bid, ask
    and bidSize default to 0 only when the key is absent (a null stays
    null), and ``askvol`` is 0.  Other types carry ``previousClose`` as both
    last and pclose, with zeros elsewhere.
    """
    def absent_zero(key: str) -> F.Column:
        return F.when(F.array_contains(F.col("keys"), key), F.col(key)).otherwise(F.lit(0.0))

    valid = parsed.where(F.col("ok") & F.col("symbol").isNotNull() & F.col("quoteType").isNotNull()
                         & F.col("longName").isNotNull())
    equity = F.col("quoteType") == "EQUITY"
    complete = (F.col("currentPrice").isNotNull() & F.col("open").isNotNull()
                & F.col("dayHigh").isNotNull() & F.col("dayLow").isNotNull()
                & F.col("volume").isNotNull())
    zero = F.lit(0.0)
    pclose = absent_zero("previousClose")
    return valid.where(~equity | complete).select(
        "requested", "polled_at",
        F.col("symbol").alias("Symbol"),
        F.when(equity, F.col("open")).otherwise(zero).alias("open"),
        F.when(equity, F.col("dayHigh")).otherwise(zero).alias("high"),
        F.when(equity, F.col("dayLow")).otherwise(zero).alias("low"),
        F.when(equity, F.col("currentPrice")).otherwise(pclose).alias("last"),
        F.when(equity, F.col("volume")).otherwise(zero).alias("volume"),
        F.when(equity, absent_zero("bid")).otherwise(zero).alias("bid"),
        F.when(equity, absent_zero("bidSize")).otherwise(zero).alias("bidvol"),
        F.when(equity, absent_zero("ask")).otherwise(zero).alias("ask"),
        zero.alias("askvol"),
        pclose.alias("pclose"),
        F.col("longName").alias("name"),
        "quoteType",
    )


def drop_incomplete(rows: DataFrame, columns) -> DataFrame:
    """Project columns and drop rows with a null or NaN in any of them."""
    return rows.select(*columns).na.drop("any")


def latest_per_key(rows: DataFrame, key: str, order, columns) -> DataFrame:
    """One row per key: the row with the highest ``order`` (a column name or expression; ties any).

    Rows whose order is null do not count, and a key with no counted row is
    left out.  A partial aggregate, so a hot key is reduced inside each task
    before the shuffle instead of landing whole in one partition.
    """
    others = [c for c in columns if c != key]
    order_c = F.col(order) if isinstance(order, str) else order
    best = F.max_by(F.struct(*others), order_c).alias("__b")
    return (rows.groupBy(key).agg(best).where(F.col("__b").isNotNull())
            .select(key, *[F.col("__b")[c].alias(c) for c in others]))


def quote_snapshot(polls: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Newest complete quote per symbol from the round ending at ``as_of``.

    Returns ``(snapshot, quarantined, missing)``: the snapshot rows, the
    round's payloads that are not JSON objects, and the requested symbols
    that produced no row.
    """
    return round_snapshot(poll_round(polls, as_of), as_of)


def round_snapshot(round_polls: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The snapshot of one poll round already selected, stamped with ``as_of``.

    Returns ``(snapshot, quarantined, missing)`` as ``quote_snapshot`` does.
    """
    parsed = parse_payloads(round_polls)
    quarantined = parsed.where(~F.col("ok")).select("requested", "polled_at", "payload")
    rows = quote_normalize(parsed).withColumn("timestamp", new_york_stamp(as_of))
    complete = drop_incomplete(rows, ("polled_at",) + SNAPSHOT_COLUMNS)
    snapshot = latest_per_key(complete, "Symbol", "polled_at", SNAPSHOT_COLUMNS)
    missing = missing_symbols(round_polls, snapshot)
    return snapshot.select(*SNAPSHOT_COLUMNS), quarantined, missing


def missing_symbols(round_polls: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Requested symbols of a round whose text matches no snapshot Symbol."""
    requested = round_polls.select("requested").distinct()
    return requested.join(snapshot.select(F.col("Symbol").alias("requested")), "requested",
                          "left_anti")


def tagged_snapshot(messages: DataFrame, as_of) -> DataFrame:
    """Quote snapshot from tagged feed messages received by ``as_of``.

    Messages missing a required tag do not count; of the rest the highest
    ``seq`` per Symbol wins.  ``timestamp`` is the feed time, '-', then the
    New York run time.  Completeness is part of the ordering of one partial
    aggregate (incomplete messages have no order), so each message is
    decoded once and no filter is pushed under the decoding.
    """
    decoded = tagged_message_decode(messages.where(F.col("received_at") <= instant(as_of)), with_tags=True)
    numbers = {name: tag for tag, name in TAG_NAMES.items()}
    required = F.array(*[F.lit(numbers[name]) for name in REQUIRED_TAGS])
    complete = F.size(F.array_except(required, F.col("tags"))) == 0
    stamped = decoded.withColumn("timestamp", run_stamp(F.col("timestamp"), as_of))
    return latest_per_key(stamped, "Symbol", F.when(complete, F.col("seq")), TAGGED_COLUMNS)


def keyed_json(decoded: DataFrame) -> DataFrame:
    """One JSON object per Symbol from its highest-``seq`` decoded message.

    The object holds the message's non-null decoded fields as text.
    """
    fields = ["header", "subject"] + list(TAG_NAMES.values())
    latest = latest_per_key(decoded, "Symbol", F.when(F.col("Symbol").isNotNull(), F.col("seq")),
                            ["Symbol", "seq"] + [f for f in fields if f != "Symbol"])
    return latest.select("Symbol", F.to_json(F.struct(*fields)).alias("json"))
