"""Removal of common lines against plain Python, on made-up documents."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import spread_join
from tidemark.llm.common_lines import drop_common_lines

SCHEMA = "doc_id long, text string, dropped string, part int"


def _key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def _plain(rows: list[tuple], min_documents: int, min_chars: int) -> list[tuple]:
    holders: dict[str, set[int]] = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n") if i is not None else ():
            holders.setdefault(_key(line), set()).add(i)
    result = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(_key(x)) < min_chars or len(holders[_key(x)]) < min_documents or i == max(holders[_key(x)])]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: one line is in most of them; some rows are repeated, empty, null or without an id."""
    draw = random.Random(2)
    pool = ["", " ", "short", "A line that many documents hold.", "a LINE that many documents hold. \t", "éééééééééééééééééééé", "x" * 19,
            *[f"This line number {k} is rather rare" for k in range(60)]]
    texts = ["\n".join(draw.choices(pool, k=draw.choice([1, 2, 5, 30]))) for _ in range(200)]
    texts += [None, "", "\n\n", "A line that many documents hold.", "\r\n".join(["A line that many documents hold."] * 3000)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return [*rows, *rows[:9], (4, "This line number 1 is rather rare\nother", "y", 2), (None, texts[3], None, None), (None, None, None, None)]


@pytest.mark.parametrize("frequent", [10, 20_000])
def test_lines_match_plain_python(spark, rows, monkeypatch, frequent):
    monkeypatch.setattr(spread_join, "FREQUENT_KEYS", frequent)
    got = drop_common_lines(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(_plain(rows, 3, 20), key=key)


def test_no_documents(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
