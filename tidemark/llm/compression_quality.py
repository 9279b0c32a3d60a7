"""Quality scores from how well good and bad text compress a document.

Two zstandard dictionaries are built, one from text labelled good and one
from text labelled bad.  A document is compressed in short windows with both;
the difference of the two sizes per byte tells which kind it resembles.  A
rising curve fitted on labelled texts that no dictionary has seen turns the
difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import balanced_sample
from .words import groups_by_bytes

#: Bytes compressed on their own; short enough that the dictionary and not the text before decides the size.
WINDOW_BYTES = 512
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
#: Labelled texts used to fit, per class; each is read as a whole, as its label judges it.
FIT_ROWS = 2000


def _windows(text: bytes) -> list[bytes]:
    return [text[i:i + WINDOW_BYTES] for i in range(0, len(text), WINDOW_BYTES)]


class _Gauge:
    """Measures texts with both dictionaries; lives in one Python worker."""

    def __init__(self, bad: bytes, good: bytes):
        self.coders = []
        for content in (bad, good):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            self.coders.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False))

    def difference(self, text: bytes) -> float:
        """Compressed size with the bad dictionary minus that with the good one, per byte."""
        bad, good = self.coders
        return sum(len(bad.compress(w)) - len(good.compress(w)) for w in _windows(text)) / max(len(text), 1)


@dataclass(frozen=True)
class CompressionQuality:
    """A fitted scorer: the two dictionaries and the calibration curve's points."""

    bad: bytes
    good: bytes
    differences: np.ndarray
    probabilities: np.ndarray

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return np.interp(difference, self.differences, self.probabilities)


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train on."""
    windows = [w for t in texts for w in _windows(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, windows).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[-DICTIONARY_BYTES:]


def _rising_curve(x: np.ndarray, good: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """The share of good texts as a rising function of ``x`` (pool adjacent violators), as points to interpolate.

    ``prior`` is the share of good texts among all labels; the sample holds both kinds evenly.
    """
    weight = np.where(good == 1, prior / good.mean(), (1 - prior) / (1 - good.mean()))
    pools: list[list[float]] = []  # sums of weight, of weight * good and of weight * x
    for i in np.argsort(x, kind="stable"):
        pools.append([weight[i], weight[i] * good[i], weight[i] * x[i]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    total, share, place = np.array(pools).T
    return place / total, (share + 0.5 * prior) / (total + 0.5)


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", fit_rows: int = FIT_ROWS) -> CompressionQuality:
    """Fit on about ``fit_rows`` whole texts of each label.

    ``labels`` holds ids with 1 (good) or 0 (bad); other labels, null ids and
    ids without a document are not used.  Half of the texts build the
    dictionaries, the rest fit the curve.  Without both classes every score is
    the share of good labels, or 0.5 without any label.
    """
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
             .where(F.col("id").isNotNull() & F.col("label").isin(0, 1)))
    good_share = known.agg(F.avg("label")).first()[0]
    prior = 0.5 if good_share is None else float(good_share)
    chosen = balanced_sample(known, "label", "id", fit_rows)
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(chosen.dropDuplicates(["id"])), "id").where(F.length("text") > 0).collect())
    rows = sorted((r.id, r.text.encode(), r.label) for r in rows)
    build, curve = rows[::2], rows[1::2]
    if len({label for _, _, label in build}) < 2 or len({label for _, _, label in curve}) < 2:
        return CompressionQuality(b"", b"", np.zeros(1), np.full(1, prior))
    bad, good = (_dictionary([t for _, t, label in build if label == k]) for k in (0, 1))
    gauge = _Gauge(bad, good)
    curve_points = _rising_curve(np.array([gauge.difference(t) for _, t, _ in curve]),
                                 np.array([label for _, _, label in curve], dtype=float), prior)
    return CompressionQuality(bad, good, *curve_points)


def score(documents: DataFrame, model: CompressionQuality, threshold: float | Column = 0.5,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` for every row.

    ``score`` is the probability that the text is good; ``predicted`` is 1 from
    ``threshold`` on.  Null and empty texts compress to nothing and are scored by
    the calibration curve at difference 0.  Other columns are not read.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gauge = _Gauge(model.bad, model.good)
        for batch in batches:
            for rows in groups_by_bytes(batch, "text"):
                difference = np.array([gauge.difference(t or b"") for t in rows["text"].to_pylist()], dtype=float)
                yield pa.record_batch([rows["id"], pa.array(model.probability(difference))], names=["doc_id", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = documents.schema[id_column].dataType.simpleString()
    return (rows.mapInArrow(scored, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
