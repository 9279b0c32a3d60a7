"""Periodic runs against a search that tries every period, on made-up texts."""

from __future__ import annotations

import random
import re
from fractions import Fraction

from tidemark.llm.periodic_runs import collapse_runs

SCHEMA = "doc_id long, text string, runs int"


def _plain(words: list[str]) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                part = words[start:start + length]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def _texts() -> list[str | None]:
    draw = random.Random(8)
    texts: list[str | None] = [None, "", " \n", "a " * 23, "a " * 24, "a b " * 3000, "é ü\tx\n" * 8]
    for _ in range(250):
        words: list[str] = []
        for _ in range(draw.randint(1, 6)):
            some = [f"w{draw.randint(0, draw.choice([1, 3, 50]))}é" for _ in range(draw.choice([1, 2, 5, 8, 9, 13, 20, 37, 90]))]
            part = some * draw.choice([1, 1, 2, 3, 4, 7]) + some[:draw.randint(0, len(some))]
            words += (part + ["x"]) * 3 if draw.random() < 0.2 else part
        texts.append(draw.choice([" ", "\r\n"]).join(words))
    return texts


def test_runs_match_a_search_of_every_period(spark):
    texts = _texts()
    got = {r.doc_id: r for r in collapse_runs(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _plain(words) if len(words) < 5000 else [(0, 6000, 2)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (tuple(got[i].longest) if got[i].longest else None) == best


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a b c " * 9, 0)] * 2 + [(None, "a b c " * 9, 0)]
    assert [len(r.runs) for r in collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()] == [1, 1, 1]
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
