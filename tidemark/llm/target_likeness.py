"""Rule-based quality decisions with a corpus-wide n-gram likelihood ratio.

Two multinomials over hashed word n-grams are counted: one over trusted
target texts, one over the whole raw corpus.  A document's score is the mean
log ratio of the two over its n-grams, so long and short texts compare.  The
verdict is a fixed threshold on the score, after a few plain rules on length
and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored
from .listed_rows import listed_rows
from .words import Texts, Words, groups_by_bytes, lines, repeats

#: Hash buckets of the two multinomials.
BUCKETS = 1 << 16
#: A document stays when its mean log ratio per n-gram is at least this.
MIN_RATIO = -0.2
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every word and every two-word window."""
    at, pairs = words.ngrams(2)
    hashes = np.concatenate([words.hashes, pairs])
    return np.concatenate([words.text, words.text[at]]), (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _counted(texts: DataFrame) -> DataFrame:
    """``(bucket, n)``: the n-grams of all texts; every task sends at most one row per bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for group in groups_by_bytes(batch, "text"):
                total += np.bincount(_buckets(Words(Texts(group["text"])))[1], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    return texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def ngram_counts(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(bucket, raw, target)``: n-grams of all texts and of the trusted ones.

    ``trusted`` names target documents by id and may be of any size.  Nearly all
    texts are counted where they lie.
    """
    ids = stored(trusted.select(F.col(id_column).alias("id")).where(F.col("id").isNotNull()).distinct(), "trusted")
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    target = _counted(listed_rows(rows, ids, "id").select("text")).withColumnRenamed("n", "target")
    return (_counted(rows.select("text")).withColumnRenamed("n", "raw").join(target, "bucket", "left")
            .select("bucket", "raw", F.coalesce("target", F.lit(0)).alias("target")))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Smoothed log ratio of target to raw share per bucket; all zero without any target text."""
    rows = counts.collect()  # at most BUCKETS rows
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for r in rows:
        raw[r.bucket] += r.raw
        target[r.bucket] += r.target
    if target.sum() == BUCKETS:
        return np.zeros(BUCKETS, dtype=np.float32)
    return (np.log(target / target.sum()) - np.log(raw / raw.sum())).astype(np.float32)


def judge(documents: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, score and decision of every row.

    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    score, base_failed, kept)``.  Words are runs without ASCII white space.  A
    text fails the base rules with under ``MIN_WORDS`` words or with over
    ``MAX_REPEATED_PERCENT`` % of its words in repeated three-word windows; null
    and empty texts have no words, score 0 and fail.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in groups_by_bytes(batch, "text"):
                texts = Texts(group["text"])
                words = Words(texts)
                inside = texts.word_bytes()
                owner, hashes = lines(texts)
                extra, _ = repeats(owner, hashes)
                at, windows = words.ngrams(3)
                _, shared = repeats(words.text[at], windows)
                repeated = np.zeros(len(words.hashes), dtype=bool)
                for k in range(3):
                    repeated[at[shared] + k] = True
                grams, bucket = _buckets(words)
                total = np.bincount(grams, ratios[bucket], minlength=texts.n)
                mean = total / np.maximum(np.bincount(grams, minlength=texts.n), 1)
                yield pa.record_batch([
                    group["id"], pa.array(words.counts), pa.array(texts.count(inside & ((texts.bytes & 0xC0) != 0x80))),
                    pa.array(texts.count(_SYMBOL[texts.bytes])), pa.array(np.bincount(owner[extra], minlength=texts.n)),
                    pa.array(np.bincount(words.text[repeated], minlength=texts.n)), pa.array(mean.astype(float)),
                ], names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    counts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        judged, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, score double"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_ratio))
