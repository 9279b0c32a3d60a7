"""Stress tests and hedges against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from tidemark import runs
from tidemark.operators import bars
from tidemark.session import let_workers_import
from tidemark.tables import read_table


def _moves(spark, base: str, price: str) -> dict[str, dict[dt.date, float]]:
    prices = defaultdict(list)
    for r in bars.daily_prices(read_table(spark, base, "bar_feed")).collect():
        if r[price] is not None and r[price] > 0:
            prices[r.Symbol].append((r.Date, r[price]))
    return {s: {d: p / q - 1 for (_, q), (d, p) in zip(sorted(rows), sorted(rows)[1:], strict=False)} for s, rows in prices.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_book_stress_matches_plain_python(spark, request, folder, monkeypatch):
    base = request.getfixturevalue(folder)
    today = dt.date(2025, 2, 3)
    key = lambda r, strike: (r.Symbol, "P" if r.PnC == "P" else "C", f"{strike:.2f}", r.Expiration)
    monkeypatch.setattr(runs, "OPTION_AS_OF", runs.STRESS_AS_OF)
    snapshot = {key(r, r.Strike): r for r in runs.job_option_snapshot(spark, base).collect()}
    below = lambda x: math.erfc(-x / math.sqrt(2)) / 2

    def value(r, price: float) -> float:
        sign, years = (-1 if r.PnC == "P" else 1), (r.Expiration - today).days / 365
        if not r.impliedVolatility > 0 or years <= 0:
            return max(sign * (price - r.Strike), 0)
        spread = r.impliedVolatility * math.sqrt(years)
        ahead = math.log(price / r.Strike) / spread + spread / 2
        return sign * (price * below(sign * ahead) - r.Strike * below(sign * (ahead - spread)))

    moves, want = _moves(spark, base, "Close"), defaultdict(lambda: [0, 0.0])
    for p in read_table(spark, base, "option_positions").collect():
        r = snapshot.get(key(p, p.strike))
        for date, move in moves.get(p.Symbol, {}).items() if r and p.Expiration >= today and r.PClose > 0 else ():
            if date < today:
                want[date][0] += 1
                want[date][1] += value(r, r.PClose) - value(r, r.PClose * (1 + move))
    got = {r.scenario_date: (r.positions, r.pnl) for r in runs.job_book_stress(spark, base).collect()}
    assert got == {d: (n, pytest.approx(pnl, rel=1e-8, abs=1e-8)) for d, (n, pnl) in want.items()}
