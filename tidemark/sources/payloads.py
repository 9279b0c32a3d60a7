"""Landed JSON quote payloads.

A payload that is null, truncated or not a JSON object is set aside (``ok``
false) and the rest continue.  Fields are read with one ``json_tuple`` pass
per row; ``keys`` keeps the object's key list so that an absent key can be
told from a key holding null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.files import append_sink

TEXT_FIELDS = ("symbol", "quoteType", "longName")
NUMBER_FIELDS = ("previousClose", "currentPrice", "open", "dayHigh", "dayLow", "volume",
                 "bid", "ask", "bidSize", "askSize")
VALUATION_FIELDS = ("marketCap", "enterpriseValue", "trailingPE", "forwardPE", "pegRatio",
                    "priceToSalesTrailing12Months", "priceToBook", "enterpriseToRevenue",
                    "enterpriseToEbitda", "ebitda")
QUOTE_FIELDS = TEXT_FIELDS + NUMBER_FIELDS


def is_json_object(text) -> F.Column:
    """True when the text is one complete JSON object and nothing else.

    Spark's JSON functions ignore what follows a complete value.  Set inside an
    array and inside an object, the text must leave both well-formed.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    enclosed = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(text.rlike(r"^\s*\{") & alone & enclosed, F.lit(False))


def parse_payloads(polls: DataFrame, payload: str = "payload",
                   number_fields: tuple[str, ...] = NUMBER_FIELDS) -> DataFrame:
    """Add ``ok``, ``keys`` and the named payload fields (text ones as strings, numbers as doubles)."""
    names = list(TEXT_FIELDS) + list(number_fields)
    ok = is_json_object(F.col(payload))
    base = polls.withColumn("ok", ok)
    tuple_cols = [f"__f{i}" for i in range(len(names))]
    parsed = base.select(
        "*",
        F.when(F.col("ok"), F.json_object_keys(F.col(payload))).alias("keys"),
        F.json_tuple(F.when(F.col("ok"), F.col(payload)), *names).alias(*tuple_cols),
    )
    out = [F.col(c) for c in base.columns] + [F.col("keys")]
    for name, tmp in zip(names, tuple_cols):
        value = F.col(tmp)
        if name in number_fields:
            value = value.try_cast("double")
        out.append(value.alias(name))
    return parsed.select(*out)


def vendor_feed_scan(polls: DataFrame, quarantine: str | None = None) -> DataFrame:
    """One row per landed poll: ``ok`` and the typed header and price fields.

    Polls whose payload is not a JSON object are appended, as they landed, to the
    table at ``quarantine`` when given.
    """
    if quarantine is not None:
        append_sink(polls.where(~is_json_object(F.col("payload"))), quarantine)
    parsed = parse_payloads(polls, number_fields=("previousClose", "currentPrice", "bid",
                                                  "ask", "bidSize"))
    return parsed.select("requested", "polled_at", "ok", "symbol", "quoteType", "longName",
                         "previousClose", "currentPrice", "bid", "ask", "bidSize")
