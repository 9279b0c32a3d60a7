"""The command line: list the queries and write one query's result."""

from __future__ import annotations

import os

from tidemark.__main__ import main, query_names


def test_lists_every_ready_made_query(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == query_names() and "job_intraday_bars" in listed


def test_writes_a_query_result(spark, sf001, workdir):
    out = os.path.join(workdir, "fx")
    assert main(["fx_currency", sf001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/fx_bars.parquet").select("ticker").distinct().count()
