"""The JSON archive round trip: documents read back equal the rows that were written."""

from __future__ import annotations

import json

import pytest

from tidemark import runs

from .rowcompare import norm


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_archived_financials_read_back_as_written(spark, request, folder):
    base = request.getfixturevalue(folder)
    stored = runs.json_archive(spark, base).collect()
    rows = {r.ticker: r for r in runs.job_financials_archive(spark, base).collect()}
    assert len(stored) == len({r.path for r in stored}) == len(rows)
    for r in stored:
        doc = json.loads(r.document)
        source = rows[doc["ticker"]]
        assert r.path == f"financials/{runs.NEWS_SOURCE}/{runs.FINANCIALS_RUN_DATE}/{doc['ticker']}/financials.json"
        assert doc["run_date"] == runs.FINANCIALS_RUN_DATE
        for column in ("income_statement_quarterly", "balance_sheet_quarterly", "cash_flow_quarterly"):
            assert norm(doc[column]) == norm(source[column])
        assert doc["latest_quarter"] == source["latest_quarter"]
