"""Market regimes per symbol: hidden Markov models trained at the end of every month.

A regime is a mean and a volatility of 30-minute returns, and the market moves
between regimes with fixed chances.  Expectation maximisation works on
logarithms, so long histories do not underflow.  Several starting points are
trained side by side and the likeliest model is kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks import append_sink
from ..sinks.files import read_or_empty
from .series import MIN_RETURNS, closes, per_symbol

REGIMES = 2
#: Months of returns that a model is trained on, the last one included.
MONTHS = 24
STARTS, MAX_ROUNDS = 4, 100
#: Training ends when a round adds less than this to every log-likelihood.
ENOUGH = 1e-3
#: Scaled chances are used while every move between regimes is at least this likely.
LEAST_MOVE = 1e-50
#: Steps after which chances are scaled again; so few cannot underflow.
SCALED_STEPS = 4
#: Least share of the overall variance that a regime's variance may have.
LEAST_VARIANCE = 1e-3
SCHEMA = ("month date, returns long, rounds int, log_likelihood double, means array<double>, volatilities array<double>, "
          "moves array<array<double>>, current int, certainty double, shares array<double>")


@dataclass
class Regimes:
    """Models trained side by side.

    The last axis is the model, the first ones are its regimes: arithmetic then runs over long rows of returns and models.
    """

    start: np.ndarray
    moves: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def pick(self, model: int, order: np.ndarray) -> Regimes:
        """One of the models, with its regimes in ``order``."""
        return Regimes(self.start[order][:, [model]], self.moves[order][:, order][:, :, [model]], self.means[order][:, [model]], self.variances[order][:, [model]])


def _add_logs(values: np.ndarray, axis: int) -> np.ndarray:
    """The logarithm of the sum of numbers given by their logarithms."""
    most = np.maximum(values.max(axis=axis, keepdims=True), -1e300)
    with np.errstate(divide="ignore"):
        return (np.log(np.exp(values - most).sum(axis=axis, keepdims=True)) + most).squeeze(axis)


def _chained(steps: np.ndarray) -> np.ndarray:
    """The products of the first 1, 2, 3 ... matrices, whose entries are logarithms; spans double each time."""
    done, span = steps.copy(), 1
    while span < done.shape[2]:
        done[:, :, span:] = _add_logs(done[:, :, None, :-span] + done[None, :, :, span:], axis=1)
        span *= 2
    return done


def _expect_in_logs(returns: np.ndarray, model: Regimes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``expect`` returns, for models with moves of any small chance."""
    means, variances = model.means[:, None], model.variances[:, None]
    fits = -0.5 * (np.log(2 * np.pi * variances) + (returns[:, None] - means) ** 2 / variances)
    with np.errstate(divide="ignore"):
        start, moves = np.log(model.start), np.log(model.moves)
    first, steps = start + fits[:, 0], moves[:, :, None] + fits[None, :, 1:]
    forward = np.concatenate([first[:, None], _add_logs(first[:, None, None] + _chained(steps), axis=0)], axis=1)
    later = _add_logs(_chained(steps[:, :, ::-1].swapaxes(0, 1)), axis=0)[:, ::-1]
    backward = np.concatenate([later, np.zeros_like(fits[:, :1])], axis=1)
    total = _add_logs(forward[:, -1], axis=0)
    chances = np.exp(forward + backward - total)
    moved = np.exp(forward[:, None, :-1] + steps + backward[None, :, 1:] - total).sum(axis=2)
    return total, chances, moved, chances[:, -1]


def _shares(chances: np.ndarray) -> np.ndarray:
    """Chances, summed over the first axis to one."""
    return chances / chances.sum(axis=0)


def _directions(first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Relative chances of the regimes given the returns up to each one, and of the later returns given each regime.

    The second kind is the first one's with time and moves turned round, so both run together.  ``steps``
    are cut into about as many stretches as each has steps.  All stretches advance side by side, first as
    whole products and then again from the chances at their borders.
    """
    regimes, count, models = len(first), steps.shape[2], steps.shape[3]
    length = int(np.ceil(count ** 0.5))
    stretches = -(-count // length)
    both = np.zeros((2, regimes, regimes, stretches * length, models))
    both[:, range(regimes), range(regimes), count:] = 1
    both[0, :, :, :count], both[1, :, :, :count] = steps, steps[:, :, ::-1].swapaxes(0, 1)
    both = np.ascontiguousarray(both.reshape(2, regimes, regimes, stretches, length, models).transpose(4, 1, 2, 3, 0, 5))
    whole = both[0]
    for i in range(1, length):
        whole = (whole[:, :, None] * both[i]).sum(axis=1)
        if i % SCALED_STEPS == 0:
            whole /= whole.max(axis=(0, 1))
    whole /= whole.max(axis=(0, 1))
    at = np.empty((stretches, regimes, 2, models))
    at[0, :, 0], at[0, :, 1] = first, 1
    for i in range(1, stretches):
        at[i] = _shares((at[i - 1][:, None] * whole[:, :, i - 1]).sum(axis=0))
    now, reached = at.swapaxes(0, 1), np.empty((length, regimes, stretches, 2, models))
    for i in range(length):
        now = np.sum(now[:, None] * both[i], axis=0, out=reached[i])
        if i % SCALED_STEPS == 0:
            now /= now.sum(axis=0)
    reached = _shares(reached.transpose(1, 2, 0, 3, 4).reshape(regimes, -1, 2, models)[:, :count])
    ends = np.stack([first, np.ones_like(first)], axis=1)[:, None]
    forward, backward = np.moveaxis(np.concatenate([ends, reached], axis=1), 2, 0)
    return forward, backward[:, ::-1]


def expect(returns: np.ndarray, model: Regimes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihoods, chances of each regime at each return, expected moves, and the chances at the last return.

    Chances are scaled every few returns, so long histories do not underflow.  That is exact as long as every move
    has some chance; models that rule one out are worked through in logarithms.
    """
    means, variances = model.means[:, None], model.variances[:, None]
    fits = -0.5 * (np.log(2 * np.pi * variances) + (returns[:, None] - means) ** 2 / variances)
    most = fits.max(axis=0)
    fits = np.exp(fits - most)
    first, steps = model.start * fits[:, 0], model.moves[:, :, None] * fits[None, :, 1:]
    if len(returns) < 2 or min(model.moves.min(), first.sum(axis=0).min()) < LEAST_MOVE:
        return _expect_in_logs(returns, model)
    forward, backward = _directions(_shares(first), steps)
    moved = forward[:, None, :-1] * steps
    total = np.log(first.sum(axis=0)) + np.log(moved.sum(axis=(0, 1))).sum(axis=0) + most.sum(axis=0)
    moved *= backward[None, :, 1:]
    chances = _shares(forward * backward)
    return total, chances, (moved / moved.sum(axis=(0, 1))).sum(axis=2), chances[:, -1]


def improve(returns: np.ndarray, chances: np.ndarray, moved: np.ndarray, least: float) -> Regimes:
    """The likeliest models given the chances of each regime; no regime's variance falls below ``least``."""
    weight = np.maximum(chances.sum(axis=1), 1e-300)
    means = (chances * returns[:, None]).sum(axis=1) / weight
    variances = np.maximum((chances * (returns[:, None] - means[:, None]) ** 2).sum(axis=1) / weight, least)
    return Regimes(chances[:, 0], moved / np.maximum(moved.sum(axis=1, keepdims=True), 1e-300), means, variances)


def train(returns: np.ndarray, regimes: int = REGIMES) -> tuple[Regimes, list[np.ndarray]]:
    """The likeliest trained model, calm regime first, and the log-likelihoods of all starting points after every round."""
    variance, draw = returns.var(), np.random.default_rng(0)
    spread = np.exp(draw.uniform(-2, 1.5, (regimes, STARTS)))
    spread[:, 0] = np.geomspace(0.4, 2.5, regimes)
    shift = draw.standard_normal((regimes, STARTS)) * np.linspace(0, 1, STARTS)
    moves = np.repeat((np.eye(regimes) * 0.9 + 0.1 / regimes)[:, :, None], STARTS, axis=2)
    model = Regimes(np.full((regimes, STARTS), 1 / regimes), moves, returns.mean() + shift * variance ** 0.5, variance * spread)
    history: list[np.ndarray] = []
    for _ in range(MAX_ROUNDS):
        total, chances, moved, _ = expect(returns, model)
        history.append(total)
        if len(history) > 1 and (history[-1] - history[-2] < ENOUGH).all():
            break
        model = improve(returns, chances, moved, LEAST_VARIANCE * variance)
    best = int(expect(returns, model)[0].argmax())
    return model.pick(best, np.argsort(model.variances[:, best], kind="stable")), history


def _month_ends(times: np.ndarray) -> list[tuple[dt.date, int, int]]:
    """Every month with its first day, and the first and last place of the returns that its model is trained on."""
    months = times.astype("datetime64[us]").astype("datetime64[M]")
    return [(month.astype(dt.date), int(np.searchsorted(months, month - (MONTHS - 1))), int(np.searchsorted(months, month, side="right")))
            for month in np.unique(months)]


def regime_training(feed: DataFrame, regimes: int = REGIMES, after: dt.date | None = None) -> DataFrame:
    """A model per symbol and month in which its returns so far number ``MIN_RETURNS`` or more and vary.

    With ``after`` only later months are trained.

    ``Symbol, month, returns, rounds, log_likelihood``; ``means`` and
    ``volatilities`` of a 30-minute return in each regime, from calm to wild; ``moves``, the
    chance to be in each regime one bar later; ``current``, the likeliest regime (from 0) at the month's last
    bar, with its ``certainty``; and the ``shares`` of bars spent in each regime.
    """
    def fitted(times: np.ndarray, values: np.ndarray) -> list[dict]:
        returns, rows = np.diff(np.log(values)), []
        for month, first, last in _month_ends(times[1:]) if len(returns) else []:
            seen = returns[first:last]
            if after is not None and month <= after or len(seen) < MIN_RETURNS or np.ptp(seen) <= 1e-12:  # equal up to rounding
                continue
            model, history = train(seen, regimes)
            total, chances, _, now = expect(seen, model)
            rows.append({"month": month, "returns": len(seen), "rounds": len(history), "log_likelihood": float(total[0]), "means": model.means[:, 0].tolist(),
                         "volatilities": np.sqrt(model.variances[:, 0]).tolist(), "moves": model.moves[:, :, 0].tolist(), "current": int(now[:, 0].argmax()),
                         "certainty": float(now.max()), "shares": chances[:, :, 0].mean(axis=1).tolist()})
        return rows

    return per_symbol(closes(feed), fitted, SCHEMA)


def regime_training_job(feed: DataFrame, target: str) -> DataFrame:
    """Train the months after the newest one in the table at ``target``, append them and return the whole table."""
    spark = feed.sparkSession
    newest = read_or_empty(spark, target, "month date").agg(F.max("month")).first()[0]
    append_sink(regime_training(feed, after=newest), target)
    return spark.read.parquet(target)
