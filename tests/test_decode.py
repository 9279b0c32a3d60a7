"""Feed message decoding and quote payload parsing on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import quotes
from tidemark.sources import tagged_message_decode, vendor_feed_scan
from tidemark.sources.payloads import is_json_object, parse_payloads

T0 = dt.datetime(2025, 3, 7, 15, 0)


def _messages(spark, texts):
    return spark.createDataFrame([(i, T0, m) for i, m in enumerate(texts)],
                                 "seq bigint, received_at timestamp, message string")


def test_decode_pairs_repeats_unknown_and_unpaired(spark):
    # Made-up feed messages: a repeated tag, an unknown tag, an unpaired last token,
    # an empty value, an error header and a message with no pairs at all.
    texts = ["Q|SUB|0|AAA|1|10|1|11|99|x|3", "Q|SUB|0|BBB|21||2|5.5", "E|bad", "Q|SUB|0"]
    rows = {r.seq: r for r in tagged_message_decode(_messages(spark, texts)).collect()}
    assert (rows[0].header, rows[0].subject, rows[0].Symbol, rows[0].bid, rows[0].last) == ("Q", "SUB", "AAA", "11", None)
    assert (rows[1].name, rows[1].ask) == ("", "5.5")
    assert (rows[2].header, rows[2].subject, rows[2].Symbol) == ("E", "bad", None)
    assert rows[3].Symbol is None


def test_tagged_snapshot_needs_every_tag_and_keeps_the_highest_seq(spark):
    full = "|".join(f"{t}|v{t}" for t in (1, 2, 3, 16, 17, 19, 21, 31, 32, 33, 37, 127, 133))
    texts = [f"Q|S|0|AAA|{full}", f"Q|S|0|AAA|{full}|1|newer", f"Q|S|0|BBB|{full.replace('|37|v37', '')}"]
    snap = quotes.tagged_snapshot(_messages(spark, texts), "2025-03-07 16:00:00").collect()
    assert [(r.Symbol, r.bid, r.timestamp) for r in snap] == [("AAA", "newer", "v33-2025/03/07-11:00:00")]


def _polls(spark, payloads):
    return spark.createDataFrame([("R", T0 + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)],
                                 "requested string, polled_at timestamp, payload string")


def test_payload_objects_are_told_from_bad_text(spark):
    # Made-up payloads: an object, a truncated object, an array, JSON null, SQL null and '{}'.
    payloads = ['{"symbol": "A", "bid": 1}', '{"symbol": "A", "bid"', "[1, 2]", "null", None, "{}"]
    got = [r.ok for r in vendor_feed_scan(_polls(spark, payloads)).orderBy("polled_at").collect()]
    assert got == [True, False, False, False, False, True]


def test_absent_key_is_zero_but_null_key_stays_null(spark):
    # Made-up quote payloads.
    base = '"symbol": "AAA", "quoteType": "EQUITY", "longName": "A Co", "currentPrice": 10, "open": 9, "dayHigh": 11, "dayLow": 8, "volume": 100'
    payloads = ["{" + base + "}", "{" + base + ', "bid": null}', "{" + base + ', "bid": 9.5, "bidSize": 3.0}',
                '{"symbol": "IDX", "quoteType": "INDEX", "longName": "An index", "previousClose": 4000.5}',
                '{"symbol": "NOP", "quoteType": "EQUITY", "longName": "No price", "open": 1}']
    rows = quotes.quote_normalize(parse_payloads(_polls(spark, payloads))).orderBy("polled_at").collect()
    assert [(r.Symbol, r.bid, r.bidvol, r.pclose, r.askvol) for r in rows[:3]] == [
        ("AAA", 0.0, 0.0, 0.0, 0.0), ("AAA", None, 0.0, 0.0, 0.0), ("AAA", 9.5, 3.0, 0.0, 0.0)]
    assert (rows[3].Symbol, rows[3].last, rows[3].pclose, rows[3].open) == ("IDX", 4000.5, 4000.5, 0.0)
    assert len(rows) == 4
    complete = quotes.drop_incomplete(quotes.quote_normalize(parse_payloads(_polls(spark, payloads))),
                                      ["Symbol", "bid"])
    assert complete.count() == 3


def test_quote_snapshot_keeps_the_newest_complete_poll(spark):
    # Made-up quote payloads: the newest poll of AAA has a null bid, so the older one wins.
    good = '{"symbol": "AAA", "quoteType": "EQUITY", "longName": "A", "currentPrice": 1, "open": 1, "dayHigh": 1, "dayLow": 1, "volume": 1, "bid": 2}'
    bad = good.replace('"bid": 2', '"bid": null')
    snap, quarantined, missing = quotes.quote_snapshot(_polls(spark, [good, bad, "{oops"]), "2025-03-07 15:30:00")
    assert [(r.Symbol, r.bid) for r in snap.collect()] == [("AAA", 2.0)]
    assert quarantined.count() == 1
    assert missing.collect()[0].requested == "R"


@pytest.mark.parametrize("payload,ok", [
    ('{"a":1}', True), ('{"a":1}\n', True), (' {} ', True), ('{"a":{"b":[1]}}', True), ('{"a":1}}', False), ('{"a":1} x}', False),
    ('{"a":1}]', False), ('{"a":1}] [{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":', False), ('[1]', False), ("1", False), ("", False), (None, False),
])
def test_only_one_complete_json_object_is_accepted(spark, payload, ok):
    assert spark.createDataFrame([(payload,)], "payload string").select(is_json_object(F.col("payload"))).first()[0] is ok
