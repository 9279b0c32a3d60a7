"""Runs of words that repeat with a fixed period, such as looped phrases and copied rows.

A run of period ``q`` repeats everything it holds ``q`` words later, window
minima included.  For each scale of periods, every stretch of words gets a hash,
and the least hash of each window of stretches marks a place.  Two marks in a
row with equal hashes, one period apart, are the seed of a run, which is then
extended to both sides.  A stretch is at least as long as the scale's
periods, so it cannot recur within one; windows are short enough that every run
of three periods holds a seed.  Periods too short for windows are found by
comparing each word with the one so many words later.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Texts, Words, groups_by_bytes, mix

#: A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Periods up to this one are found by direct comparison.
SCANNED_PERIODS = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _least_of_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span:]) if width > span else values


def _seeds(stretch: np.ndarray, width: int, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal window minima between ``shortest`` and ``longest`` words apart."""
    low = np.uint64((1 << len(stretch).bit_length()) - 1)
    least = _least_of_windows(stretch & ~low | np.arange(len(stretch), dtype=np.uint64), width) & low
    places = least[np.concatenate([[True], least[1:] != least[:-1]])].astype(np.int64)
    order = np.argsort(stretch[places], kind="stable")
    places, hashes = places[order], stretch[places[order]]
    distance = places[1:] - places[:-1]
    use = (hashes[1:] == hashes[:-1]) & (distance >= shortest) & (distance <= longest)
    return places[:-1][use], distance[use]


def _extended(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The widest span around ``start`` to ``end`` in which every word equals the one ``period`` later."""
    step = 64
    while start:
        back = max(0, start - step)
        differ = np.flatnonzero(words[back:start] != words[back + period:start + period])
        start = back + int(differ[-1]) + 1 if len(differ) else back
        if len(differ):
            break
        step *= 2
    step = 64
    while end + period < len(words):
        stop = min(end + step, len(words) - period)
        differ = np.flatnonzero(words[end:stop] != words[end + period:stop + period])
        end = end + int(differ[0]) if len(differ) else stop
        if len(differ):
            break
        step *= 2
    return start, end


def _is_least_period(cycle: np.ndarray) -> bool:
    """Whether a repeated cycle is not itself made of equal parts."""
    size, left, prime = len(cycle), len(cycle), 2
    while left > 1:
        if prime * prime > left:
            prime = left
        if left % prime == 0:
            if np.array_equal(cycle, np.roll(cycle, size // prime)):
                return False
            while left % prime == 0:
                left //= prime
        prime += 1
    return True


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every run in texts laid end to end, as rows of ``(start, length, period)``.

    ``lengths`` counts each text's words with one closing value that occurs nowhere
    else, so no run crosses texts; texts come longest first.
    """
    found: list[tuple[int, int, int]] = []
    for period in range(1, min(SCANNED_PERIODS, len(words) - 1) + 1):
        breaks = np.flatnonzero(words[:-period] != words[period:])
        edges = np.concatenate([[-1], breaks, [len(words) - period]])
        same = np.diff(edges) - 1
        for k in np.flatnonzero(same + period >= max(MIN_WORDS, MIN_PERIODS * period)):
            found.append((int(edges[k]) + 1, int(same[k]) + period, period))
    below, span, hashes, ends = SCANNED_PERIODS, 1, words, np.cumsum(lengths)
    while True:
        enough = int(np.count_nonzero(lengths > MIN_PERIODS * (below + 1)))
        if not enough:
            break
        longest = below * 3 // 2
        while 2 * span <= longest:
            hashes = mix(hashes[:-span] * _ODD + hashes[span:])
            span *= 2
        count = int(ends[enough - 1]) - longest + 1
        stretch = mix(hashes[:count] * _ODD + hashes[longest - span: longest - span + count])
        width = 2 * (below + 1) - longest + 1
        place, period = _seeds(stretch, width, below + 1, longest)
        order = np.lexsort((place, period))
        place, period = place[order], period[order]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (period[1:] != period[:-1]) | (place[1:] > place[:-1] + longest)
        first = np.flatnonzero(new)
        start, end = place[first], place[np.append(first[1:], len(place)) - 1] + longest if len(first) else place[first]
        period = period[first]
        # Windows reach within their width of either end of a run.
        may = end - start + 2 * width >= (MIN_PERIODS - 1) * period
        for s, e, p in zip(start[may].tolist(), end[may].tolist(), period[may].tolist(), strict=True):
            s, e = _extended(words, s, e, p)
            if e - s + p >= max(MIN_WORDS, MIN_PERIODS * p):
                found.append((s, e - s + p, p))
        below = longest
    return np.array(sorted({r for r in found if _is_least_period(words[r[0]:r[0] + r[2]])}), dtype=np.int64).reshape(-1, 3)


def _text_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the run (start in the text, length, period) of every run, ordered by text, start and period."""
    long = np.flatnonzero(words.counts >= MIN_WORDS)
    long = long[np.argsort(-words.counts[long], kind="stable")]
    if not len(long):
        return np.zeros(0, dtype=np.int64), np.zeros((0, 3), dtype=np.int64)
    lengths = words.counts[long] + 1
    starts = np.cumsum(lengths) - lengths
    first = (np.cumsum(words.counts) - words.counts)[long]
    source = np.arange(lengths.sum()) + np.repeat(first - starts, lengths)
    row = words.hashes[np.minimum(source, len(words.hashes) - 1)]
    row[starts + lengths - 1] = mix(np.arange(len(long), dtype=np.uint64) + _ODD)
    runs = find_runs(row, lengths)
    at = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[at]
    order = np.lexsort((runs[:, 2], runs[:, 0], long[at]))
    return long[at][order], runs[order]


def _collapsed(texts: Texts, words: Words, owner: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts with one space between words and without the words that runs repeat."""
    first = np.cumsum(words.counts) - words.counts
    cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(cover, first[owner] + runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, first[owner] + runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
    starts, ends, text = words.starts[kept], words.ends[kept], words.text[kept]
    later = np.zeros(len(kept), dtype=bool)
    later[1:] = text[1:] == text[:-1]
    edge = np.zeros(len(texts.bytes) + 1, dtype=np.int8)
    np.add.at(edge, starts - later, 1)  # with the white space before each word but a text's first
    np.add.at(edge, ends, -1)
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    data = np.where(texts.word_bytes(), texts.bytes, np.uint8(0x20))[inside]
    offsets = np.concatenate([[0], np.cumsum(texts.count(inside))])
    return pa.LargeStringArray.from_buffers(texts.n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, runs, longest, text)`` for every row.

    Words are separated by ASCII white space.  A run is a stretch of at least
    ``MIN_WORDS`` words and ``MIN_PERIODS`` periods that no neighbouring word
    continues; ``runs`` lists ``(start, length, period)`` by start and period, with
    starts counted in words from 0.  ``longest`` is the run with the most periods
    (ties: least start, then least period), null without runs.  ``text`` keeps only the first period of
    every run, with one space between words.  Null and blank texts have no runs and become empty.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "length", "period")
        for batch in batches:
            for group in groups_by_bytes(batch, "text"):
                texts = Texts(group["text"])
                words = Words(texts)
                owner, runs = _text_runs(words)
                ends = np.searchsorted(owner, np.arange(texts.n + 1))
                longest: list[dict | None] = [None] * texts.n
                for t in np.unique(owner).tolist():
                    rows = runs[ends[t]:ends[t + 1]].tolist()
                    longest[t] = dict(zip(names, min(rows, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])), strict=True))
                kind = pa.struct([(n, pa.int64()) for n in names])
                listed = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], fields=list(kind))
                yield pa.record_batch([group["id"], pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), listed),
                                       pa.array(longest, kind), _collapsed(texts, words, owner, runs)], names=["doc_id", "runs", "longest", "text"])

    kind, run = documents.schema[id_column].dataType.simpleString(), "struct<start: long, length: long, period: long>"
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        collapsed, f"doc_id {kind}, runs array<{run}>, longest {run}, text string")
