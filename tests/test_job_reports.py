"""What the jobs set aside: rejected symbols and pages, duplicate positions, bad payloads."""

from __future__ import annotations

import pytest

from tidemark import runs
from tidemark.functions import new_york_date
from tidemark.operators import quotes, rates
from tidemark.plans import jobs
from tidemark.sources import vendor_feed_scan
from tidemark.tables import read_table

from .rowcompare import duck_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rate_pages_without_38_rows_are_rejected(spark, request, folder):
    base = request.getfixturevalue(folder)
    pages = read_table(spark, base, "web_pages")
    _, rejected = rates.us_rates(pages, runs.RATE_SITE)
    got = sorted((r.url, r.row_count) for r in rejected.collect())
    _, want = duck_rows(f"""
        SELECT url, len(regexp_extract_all(regexp_extract(html, '(?is)<tbody\\b[^>]*>(.*?)</tbody\\s*>', 1),
                                           '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1)) AS n
        FROM web_pages WHERE url LIKE '{runs.RATE_SITE}%' AND html LIKE '%h15table%'
    """, base)
    assert got == sorted((u, n) for u, n in want if n != 38)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bad_payloads_of_the_round_are_quarantined(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, quarantined, _ = quotes.quote_snapshot(read_table(spark, base, "quote_polls"), runs.QUOTE_AS_OF)
    _, want = duck_rows(f"""
        SELECT count(*) FROM quote_polls
        WHERE polled_at > TIMESTAMPTZ '{runs.QUOTE_AS_OF}+00' - INTERVAL 1 HOUR
          AND polled_at <= TIMESTAMPTZ '{runs.QUOTE_AS_OF}+00'
          AND NOT coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)
    """, base)
    assert quarantined.count() == want[0][0]


def test_cells_without_a_header_stay(spark):
    cells = spark.createDataFrame([("u", 0, None, "1"), ("u", 0, "Instruments", "x"), ("u", 0, "2025*", "2"), ("u", 1, None, "3")],
                                  "url string, row_pos int, col_header string, cell string")
    assert [r.cell for r in rates.rate_cell_filter(cells).collect()] == ["1"]
