"""Writers on made-up rows: snapshot versions, the archive, appends and CSV exports."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tidemark.sinks import (append_sink, csv_export, current_version, json_archive, read_archive,
                            read_snapshot, replaced_versions, snapshot_replace)
from tidemark.sinks.archive import document_rows
from tidemark.sinks.files import read_csv_text

SNAP = "Symbol string, last double"


def test_snapshot_keeps_marker_rows_and_replaces_the_rest(spark, workdir):
    path = os.path.join(workdir, "snap")
    snapshot_replace(spark.createDataFrame([("AAA", 1.0), ("1", 0.0), (None, 0.0)], SNAP), path, keep="all")
    snapshot_replace(spark.createDataFrame([("BBB", 2.0)], SNAP), path, keep="symbol")
    got = sorted((r.Symbol or "", r.last) for r in read_snapshot(spark, path).collect())
    assert got == [("", 0.0), ("1", 0.0), ("BBB", 2.0)]
    assert current_version(spark, path) == 2


def test_failed_write_leaves_the_old_snapshot_current(spark, workdir):
    path = os.path.join(workdir, "snap")
    snapshot_replace(spark.createDataFrame([("AAA", 1.0)], SNAP), path, keep="all")
    broken = spark.createDataFrame([("BBB", 0.0)], SNAP).select(
        "Symbol", (F.lit(1) / F.col("last").cast("int")).cast("double").alias("last"))
    with pytest.raises(Exception):
        snapshot_replace(broken, path, keep="all")
    assert current_version(spark, path) == 1
    assert [r.Symbol for r in read_snapshot(spark, path).collect()] == ["AAA"]
    snapshot_replace(spark.createDataFrame([("CCC", 1.0)], SNAP), path, keep="all")
    assert [r.Symbol for r in read_snapshot(spark, path).collect()] == ["CCC"]


def test_replaced_versions_can_be_removed(spark, workdir):
    path = os.path.join(workdir, "snap")
    for last in range(1, 5):
        snapshot_replace(spark.createDataFrame([("AAA", float(last)), ("1", float(last))], SNAP), path)
    assert [p[-1] for p in replaced_versions(spark, path)] == ["1", "2"]
    for old in replaced_versions(spark, path, keep=0):
        shutil.rmtree(old)
    assert current_version(spark, path) == 4 and sorted(os.listdir(path))[-1] == "version=0000000004"
    assert snapshot_replace(spark.createDataFrame([], SNAP), path) == 5
    assert [r.Symbol for r in read_snapshot(spark, path).collect()] == ["1"] * 4


def test_empty_result_replaces_the_old_snapshot(spark, workdir):
    path = os.path.join(workdir, "snap")
    snapshot_replace(spark.createDataFrame([("AAA", 1.0), ("1", 2.0), (None, 3.0)], SNAP), path, keep="all")
    empty = spark.createDataFrame([], SNAP)
    assert snapshot_replace(empty, path) == 2
    assert sorted(r.last for r in read_snapshot(spark, path).collect()) == [2.0, 3.0]
    assert snapshot_replace(empty, path, keep="all") == 3
    assert read_snapshot(spark, path).count() == 0


def _docs(spark, texts):
    rows = spark.createDataFrame([(dt.date(2025, 3, 7), "AAA", f"id{i}", t) for i, t in enumerate(texts)],
                                 "run_date date, ticker string, id string, title string")
    return document_rows(rows, "news", "src", name_col="id")


def test_archive_writes_each_key_once_unless_overwritten(spark, workdir):
    base = os.path.join(workdir, "archive")
    assert json_archive(_docs(spark, ["a", "b"]), base).count() == 2
    assert json_archive(_docs(spark, ["changed", "b"]), base).count() == 0
    stored = {r.path: r.document for r in read_archive(spark, base).collect()}
    assert len(stored) == 2 and '"title":"a"' in stored["news/src/2025-03-07/AAA/id0.json"]
    json_archive(_docs(spark, ["changed"]), base, overwrite=True)
    stored = {r.path: r.document for r in read_archive(spark, base).collect()}
    assert len(stored) == 2 and '"title":"changed"' in stored["news/src/2025-03-07/AAA/id0.json"]


def test_archive_keeps_nulls_and_skips_empty_documents(spark, workdir):
    base = os.path.join(workdir, "archive")
    json_archive(_docs(spark, [None]), base)
    doc = read_archive(spark, base).first().document
    assert '"title":null' in doc
    empty = spark.createDataFrame([("news/x.json", "{}", "news", "src", dt.date(2025, 3, 7))],
                                  "path string, document string, kind string, source string, run_date date")
    assert json_archive(empty, base).count() == 0


def test_append_lines_up_by_name_and_keeps_duplicates(spark, workdir):
    path = os.path.join(workdir, "bars")
    batch = spark.createDataFrame([("AAA", 1.0)], "Symbol string, Close double")
    append_sink(batch, path)
    append_sink(batch.select("Close", "Symbol"), path)
    assert sorted((r.Symbol, r.Close) for r in spark.read.parquet(path).collect()) == [("AAA", 1.0), ("AAA", 1.0)]


def test_csv_export_round_trip_and_refuses_an_existing_folder(spark, workdir):
    path = os.path.join(workdir, "csv")
    rows = spark.createDataFrame([("AAA", dt.datetime(2025, 1, 2, 9, 30), 0.1 + 0.2), ("", dt.datetime(2025, 1, 2), 1.0),
                                  ("BBB", dt.datetime(2025, 1, 2, 10, 0, 0, 123456), None)],
                                 "Symbol string, Datetime timestamp, Close double")
    csv_export(rows, path)
    assert {"folder=AAA", "folder=BBB"} <= set(os.listdir(path))
    back = {r.Symbol: r for r in read_csv_text(spark, path, ["Symbol", "Datetime", "Close"]).collect()}
    assert back["AAA"].Close == repr(0.1 + 0.2) and back["AAA"].Datetime == "2025-01-02 09:30:00"
    assert back["BBB"].Close is None and back["BBB"].Datetime == "2025-01-02 10:00:00.123456"
    assert back[""].Close == "1.0"
    with pytest.raises(Exception):
        csv_export(rows, path)
