"""Key indexes and marks kept beside growing tables: what they read, and how they recover from writes cut off half-way."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemark.plans import jobs
from tidemark.sinks import append_sink, archive, archived_keys, json_archive, read_archive
from tidemark.sinks.archive import document_rows
from tidemark.sinks.marks import renew_marks, stored_marks

MONDAY, TUESDAY = dt.date(2025, 3, 3), dt.date(2025, 3, 4)


def _docs(spark, day, ids):
    rows = spark.createDataFrame([(day, "AAA", i, "text") for i in ids], "run_date date, ticker string, id string, title string")
    return document_rows(rows, "news", "src", name_col="id")


def _spoil(folder, ending, text, below=True):
    """Overwrite stored files (deliberately, for the test), as if written an hour ago."""
    for root, folders, names in os.walk(folder):
        folders[:] = folders if below else []
        for path in (os.path.join(root, name) for name in names if name.endswith(ending)):
            before = os.path.getmtime(path) - 3600
            with open(path, "w") as file:
                file.write(text)
            os.utime(path, (before, before))


def test_key_check_opens_no_document(spark, workdir):
    base = os.path.join(workdir, "archive")
    json_archive(_docs(spark, MONDAY, ["a", "b"]), base)
    _spoil(base, ".json", '{"path": "spoiled"}\n')
    assert json_archive(_docs(spark, MONDAY, ["a", "c"]), base).count() == 1
    assert sorted(r.path[-6:] for r in archived_keys(spark, base).collect()) == ["a.json", "b.json", "c.json"]


@pytest.mark.parametrize("first", [True, False])
def test_documents_of_a_write_cut_off_before_its_keys_are_not_stored_again(spark, workdir, monkeypatch, first):
    base = os.path.join(workdir, "archive")
    if not first:
        json_archive(_docs(spark, MONDAY, ["old"]), base)

    def cut_off(keys, base):
        raise RuntimeError("cut off")

    with monkeypatch.context() as patch:
        patch.setattr(archive, "_add_keys", cut_off)
        with pytest.raises(RuntimeError):
            json_archive(_docs(spark, MONDAY, ["a"]), base)
    assert json_archive(_docs(spark, TUESDAY, ["a"]), base).count() == 1  # another day's write must not hide Monday's documents
    assert json_archive(_docs(spark, MONDAY, ["a", "b"]), base).count() == 1
    paths = [r.path for r in read_archive(spark, base).collect()]
    assert len(paths) == len(set(paths)) == (3 if first else 4)


def test_marks_equal_a_recount_and_read_only_new_bars(spark, workdir):
    table = os.path.join(workdir, "bars")
    at = lambda hour: dt.datetime(2025, 3, 3, hour)
    bars = lambda *rows: spark.createDataFrame(rows, "Symbol string, UTCDatetime timestamp")
    marks = lambda: {r.symbol: r.max_time for r in stored_marks(spark, table).collect()}
    assert marks() == {}
    append_sink(bars(("AAA", at(1)), ("AAA", at(3)), ("BBB", at(2))), table)
    assert marks() == {"AAA": at(3), "BBB": at(2)}
    renew_marks(spark, table)
    _spoil(table, ".parquet", "spoiled", below=False)
    append_sink(bars(("BBB", at(5)), ("CCC", at(4))), table)  # a load that ended before it renewed the marks
    assert marks() == {"AAA": at(3), "BBB": at(5), "CCC": at(4)}


def _news_tables(spark):
    day = MONDAY
    # Made-up list lines: A and B are listed twice, the last line is done before its turn comes.
    names = ["A", "B", "A", "C", "B", "D", "E", "F", "D", "G", "A"]
    tickers = spark.createDataFrame([(n, "news", i, None) for i, n in enumerate(names)], "symbol string, list_name string, seq long, exchange string")
    item = "array<struct<uuid:string,title:string,link:string,publisher:string,providerPublishTime:bigint,relatedTickers:array<string>>>"
    feed = spark.createDataFrame([(n, day, dt.datetime(2025, 3, 3, 9), [("x" + n, "t", None, "p", 1, None), ("all", "t", None, "p", 1, None)]) for n in "ABCDEFG"],
                                 f"ticker string, run_date date, polled_at timestamp, news {item}")
    pages = spark.createDataFrame([], "url string, fetched_at timestamp, html string")
    cells = spark.createDataFrame([("A", "income", day, "Revenue", 1.0)], "ticker string, statement string, quarter date, item string, value double")
    polls = spark.createDataFrame([], "requested string, polled_at timestamp, payload string")
    return tickers, feed, pages, cells, polls


@pytest.mark.parametrize("size", [3, 4])
def test_all_news_runs_at_once_equal_single_runs(spark, workdir, size):
    tables = _news_tables(spark)

    def run(name, **more):
        paths = os.path.join(workdir, name, "archive"), "src", os.path.join(workdir, name, "ledger")
        return [tuple(r) for r in jobs.news_fundamentals_job(*tables, MONDAY, *paths, batch_size=size, quarter_start=size == 3, **more).rows.collect()]

    single = []
    while not single or (single[-1][1] == "success" and single[-1][4] is not None):
        single += run("single")
    assert sorted(run("at-once", all_runs=True), key=lambda r: (r[1] != "success", r[4] is None, r[4])) == single
    stored = [sorted(r.path for r in read_archive(spark, os.path.join(workdir, n, "archive")).collect()) for n in ("single", "at-once")]
    assert stored[0] == stored[1] != []
    assert run("at-once", all_runs=True) == [(MONDAY, "no_tickers_processed", [], size == 3, None, 11)]
