"""GARCH(1,1) volatility forecasts from 30-minute returns.

The variance of the next return is ``omega + alpha * return**2 + beta * variance``.
Its likelihood can have several peaks, so a coarse lattice over all allowed
parameters picks its own peaks and the best point for every persistence and
every share of alpha; damped scoring steps climb from all of them at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from .series import MIN_RETURNS, closes, per_symbol

MIN_OMEGA = 1e-12
#: The sum of alpha and beta stays below one by this much.
MARGIN = 1e-9
#: Most steps of the search; it ends when a step adds less than ``ENOUGH`` to every log-likelihood.
STEPS, ENOUGH = 80, 1e-4
#: Distance between the points that a slope is taken from.
NUDGE = 1e-6
SCHEMA = ("returns long, last_time timestamp, prev_close double, omega double, alpha double, beta double, "
          "log_likelihood double, volatility double")


def log_likelihoods(squares: np.ndarray, omega: np.ndarray, alpha: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-likelihood of each set of parameters and the variance that follows the last return."""
    variance = np.full(len(omega), squares.mean())
    total = np.zeros(len(omega))
    for square in squares:
        total += np.log(variance) + square / variance
        variance = omega + alpha * square + beta * variance
    return -0.5 * (total + len(squares) * np.log(2 * np.pi)), variance


def _parameters(points: np.ndarray, scale: float) -> np.ndarray:
    """Rows of omega, alpha, beta from the logs of long-run variance and of what persistence lacks to one, and alpha's share."""
    level, lack, share = points
    persistence = np.minimum(1 - np.exp(-lack), 1 - MARGIN)
    return np.array([np.maximum(scale * np.exp(level) * np.exp(-lack), MIN_OMEGA), persistence * share, persistence * (1 - share)])


def _variances(squares: np.ndarray, omega: np.ndarray, alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """The variance of every return for each set of parameters, summed over spans of time that double."""
    variance = np.empty((len(squares), len(omega)))
    variance[0] = squares.mean()
    variance[1:] = omega + alpha * squares[:-1, None]
    span, weight = 1, beta
    while span < len(squares) and weight.max() > 1e-18:
        variance[span:] += weight * variance[:-span]
        span, weight = 2 * span, weight * weight
    return variance


def _slopes(squares: np.ndarray, points: np.ndarray, high: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log-likelihood at each point, up to a constant, with its slope and its expected curvature."""
    shift = np.where(points + NUDGE > high, -NUDGE, NUDGE)
    near = points[:, None] + np.eye(3, 4, 1)[:, :, None] * shift[:, None]
    variance = _variances(squares, *_parameters(near.reshape(3, -1), scale)).reshape(len(squares), 4, -1)
    now = variance[:, 0]
    change = (variance[:, 1:] / now[:, None] - 1) / shift
    excess = squares[:, None] / now
    return (-0.5 * (np.log(now) + excess).sum(axis=0), 0.5 * ((excess - 1)[:, None] * change).sum(axis=0),
            0.5 * np.einsum("tik,tjk->ijk", change, change))


def fit(returns: np.ndarray) -> tuple[float, float, float, float, float]:
    """``(omega, alpha, beta, log_likelihood, next variance)`` of centred returns that are not all zero."""
    squares = returns ** 2
    scale = squares.mean()
    lacks = -np.log([1, 0.8, 0.6, 0.4, 0.25, 0.15, 0.08, 0.04, 0.02, 0.005, 1e-3, 1e-6])
    grid = np.array(np.meshgrid(np.log([1e-4, 0.02, 0.1, 0.3, 0.6, 1, 1.5, 4]), lacks, [0, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.8, 1], indexing="ij"))
    value = log_likelihoods(squares, *_parameters(grid.reshape(3, -1), scale))[0].reshape(grid.shape[1:])
    peaks = np.ones(value.shape, dtype=bool)
    for axis in np.eye(3, dtype=int):
        rises = np.diff(value, axis=axis.argmax()) > 0
        peaks &= np.pad(rises, [(n, 0) for n in axis], constant_values=True) & np.pad(~rises, [(0, n) for n in axis], constant_values=True)
    for others in ((0, 2), (0, 1)):
        peaks |= value == value.max(axis=others, keepdims=True)
    peaks[:, 0, 1:] = False  # without persistence all shares are the same
    here = grid[:, peaks]
    low, high = np.array([[-25.0], [0], [0]]), np.array([[10.0], [25], [1]])
    value, slope, bend = _slopes(squares, here, high, scale)
    damping = np.full(here.shape[1], 0.01)
    for _ in range(STEPS):
        # A coordinate at its bound stays there while the likelihood rises beyond it.
        free = ~((here <= low) & (slope < 0) | (here >= high) & (slope > 0))
        curve = bend * free[:, None] * free[None]
        curve[range(3), range(3)] += damping * (curve[range(3), range(3)] + 1e-3) + ~free
        step = np.linalg.solve(curve.transpose(2, 0, 1), (slope * free).T[:, :, None])[:, :, 0].T
        there = np.clip(here + np.clip(step, -3, 3), low, high)
        found = _slopes(squares, there, high, scale)
        better = found[0] > value
        gain = np.where(better, found[0] - value, 0)
        here, value, slope, bend = (np.where(better, new, old) for new, old in zip((there, *found), (here, value, slope, bend), strict=True))
        damping = np.where(better, damping / 5, damping * 4)
        if ((gain < ENOUGH) & (better | (damping > 1e3))).all():
            break
    omega, alpha, beta = _parameters(here[:, [value.argmax()]], scale)
    likelihood, variance = log_likelihoods(squares, omega, alpha, beta)
    return float(omega[0]), float(alpha[0]), float(beta[0]), float(likelihood[0]), float(variance[0])


def volatility_forecast(feed: DataFrame) -> DataFrame:
    """One row per symbol with at least ``MIN_RETURNS`` returns that are not all equal to zero.

    ``Symbol, returns, last_time, prev_close, omega, alpha, beta, log_likelihood,
    volatility``: the fitted parameters and the next bar's expected volatility.
    Returns are differences of log closes, less their mean.
    """
    def fitted(times: np.ndarray, values: np.ndarray) -> list[dict]:
        returns = np.diff(np.log(values))
        if len(returns) < MIN_RETURNS or (values == values[0]).all():
            return []
        omega, alpha, beta, likelihood, variance = fit(returns - returns.mean())
        return [{"returns": len(returns), "last_time": int(times[-1]), "prev_close": float(values[-1]), "omega": omega, "alpha": alpha,
                 "beta": beta, "log_likelihood": likelihood, "volatility": variance ** 0.5}]

    return per_symbol(closes(feed), fitted, SCHEMA)
