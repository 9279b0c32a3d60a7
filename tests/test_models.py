"""Models of prices: best fits against other searches, invariance to scale, and recovery of made-up regimes."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.models import regimes, volatility
from tidemark.session import let_workers_import
from tidemark.tables import read_table

FEED = "symbol string, interval string, bar_time timestamp, close double, fetched_at timestamp"
START = dt.datetime(2025, 1, 1)


@pytest.fixture(autouse=True)
def workers(spark):
    let_workers_import(spark)


def _feed(spark, series: dict[str, list[float | None]]):
    """Made-up bars; every tenth is landed again, earlier and with another close."""
    rows = []
    for symbol, closes in series.items():
        for i, close in enumerate(closes):
            at = START + dt.timedelta(minutes=30 * i)
            rows.append((symbol, "30m", at, close, at + dt.timedelta(days=9)))
            if i % 10 == 0:
                rows.append((symbol, "30m", at, 1.0, at + dt.timedelta(days=1)))
    return spark.createDataFrame(rows, FEED)


def _prices(returns: np.ndarray) -> list[float]:
    return (50 * np.exp(np.cumsum(returns))).tolist()


def _likelihood(returns: np.ndarray, omega: float, alpha: float, beta: float) -> tuple[float, float]:
    variance, total = float(np.mean(returns ** 2)), 0.0
    for r in returns.tolist():
        total += math.log(2 * math.pi * variance) + r * r / variance
        variance = omega + alpha * r * r + beta * variance
    return -total / 2, variance


def test_volatility_fit_is_as_likely_as_a_fine_search(spark, sf001):
    draw = np.random.default_rng(2)
    feed = read_table(spark, sf001, "bar_feed")
    rows = feed.where("interval = '30m'").groupBy("symbol", "bar_time").agg(F.max_by("close", "fetched_at").alias("close")).where("close > 0").collect()
    found = {r.Symbol: r for r in volatility.volatility_forecast(feed).collect()}
    assert found
    for symbol, fit in found.items():
        closes = [r.close for r in sorted((r for r in rows if r.symbol == symbol), key=lambda r: r.bar_time)]
        returns = np.diff(np.log(closes))
        returns -= returns.mean()
        value, variance = _likelihood(returns, fit.omega, fit.alpha, fit.beta)
        assert fit.omega >= 1e-12 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        assert math.isclose(value, fit.log_likelihood, abs_tol=1e-6) and math.isclose(fit.volatility, variance ** 0.5, rel_tol=1e-9)
        assert (fit.returns, fit.prev_close) == (len(returns), closes[-1])
        some = np.array([np.exp(draw.uniform(math.log(1e-12), math.log(3 * returns.var()), 5000)), *draw.dirichlet([0.5, 1, 0.3], 5000).T[:2]])
        near = np.array([fit.omega, fit.alpha, fit.beta])[:, None] * np.exp(draw.standard_normal((3, 5000)) * 0.1)
        near = near[:, near[1] + near[2] < 1]
        assert max(volatility.log_likelihoods(returns ** 2, *p)[0].max(initial=-np.inf) for p in (some, near)) < fit.log_likelihood + 0.05


def test_volatility_fit_tries_few_parameters(monkeypatch):
    tried, parameters = [], volatility._parameters
    monkeypatch.setattr(volatility, "_parameters", lambda points, scale: tried.append(points.shape[1]) or parameters(points, scale))
    for returns in (np.random.default_rng(7).standard_normal(500), np.random.default_rng(8).standard_t(3, 500)):
        tried.clear()
        volatility.fit(returns * 0.01)
        assert sum(tried) < 12_000


def test_regimes_of_made_up_prices_are_recovered():
    draw = np.random.default_rng(5)
    regime = [0]
    while len(regime) < 1200:
        regime.append(regime[-1] if draw.random() < 0.98 else 1 - regime[-1])
    wild = np.array(regime) == 1
    returns = draw.standard_normal(1200) * np.where(wild, 0.01, 0.002)
    model, history = regimes.train(returns)
    assert np.diff(np.array(history), axis=0).min() > -1e-6
    assert np.sqrt(model.variances[:, 0]) == pytest.approx([0.002, 0.01], rel=0.15) and model.moves[:, :, 0].diagonal().min() > 0.9
    assert (regimes.expect(returns, model)[1][:, :, 0].argmax(axis=0) == wild).mean() > 0.95


def test_regimes_need_no_logarithms_of_chances(monkeypatch):
    """Long histories with far outliers give what logarithms give; only a ruled-out move needs them."""
    returns = np.random.default_rng(9).standard_t(2, 3000)
    model = regimes.Regimes(np.full((2, 2), 0.5), np.repeat(np.array([[0.99, 0.01], [0.1, 0.9]])[:, :, None], 2, axis=2),
                            np.array([[0, 0.1], [0, -0.2]]), np.array([[0.01, 1], [40, 30]]))
    slow, add_logs = regimes._expect_in_logs(returns, model), regimes._add_logs
    calls = []
    monkeypatch.setattr(regimes, "_add_logs", lambda *a, **k: calls.append(1) or add_logs(*a, **k))
    for got, wanted in zip(regimes.expect(returns, model), slow, strict=True):
        assert got == pytest.approx(wanted, rel=1e-9, abs=1e-9)
    assert not calls
    model.moves[0, :, 0] = [1, 0]
    assert np.isfinite(regimes.expect(returns, model)[0]).all() and calls


def test_regimes_are_trained_once_a_month(spark, workdir):
    prices = _prices(np.random.default_rng(6).standard_normal(48 * 40) * 0.01)
    first = regimes.regime_training_job(_feed(spark, {"A": prices[:1000]}), f"{workdir}/regimes").collect()
    again = regimes.regime_training_job(_feed(spark, {"A": prices}), f"{workdir}/regimes").collect()
    assert [r.month for r in first] == [dt.date(2025, 1, 1)]
    assert sorted(r.month for r in again) == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert all(abs(sum(r.shares) - 1) < 1e-9 and abs(sum(map(sum, r.moves)) - 2) < 1e-9 for r in again)
