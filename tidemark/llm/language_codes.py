"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1 bits.  One linear classifier per
bit reads a text's character n-grams and predicts that bit; the language
whose codeword costs least under an exponential loss of all predicted bits is
chosen, so single wrong bits are corrected.  A small lead over the runner-up
marks the answer as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import balanced_sample
from .words import Texts, groups_by_bytes

UNDETERMINED = "und"
FEATURES = 2048
#: Texts used to fit, per language; each is read as a whole.
FIT_ROWS = 1000
#: Mean loss by which the best codeword must lead the next one.
MIN_LEAD = 0.1
RIDGE = 1.0

_FOLDED = np.array([b if b > 127 else b | 32 if chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def features(column: pa.Array) -> np.ndarray:
    """Square-root shares of hashed one-, two- and three-byte grams, one row per text.

    ASCII letters are lower-cased and everything else in ASCII reads as a blank.
    """
    texts = Texts(column)
    data = _FOLDED[texts.bytes]
    owner = np.repeat(np.arange(texts.n), np.diff(texts.offsets))
    counts = np.zeros(texts.n * FEATURES)
    gram = np.zeros(len(data) + 1, dtype=np.uint32)
    for n in range(1, 4):
        gram = gram[:-1] * np.uint32(256) + data[n - 1:]
        if not len(gram):
            break
        whole = owner[:len(gram)] == owner[n - 1:]
        place = (gram + np.uint32(n << 28)) * np.uint32(2654435761) >> np.uint32(21)
        counts += np.bincount((owner[:len(gram)] * FEATURES + place)[whole], minlength=len(counts))
    counts = counts.reshape(texts.n, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def codewords(classes: int, seed: int = 0, tries: int = 300) -> np.ndarray:
    """A ``classes`` x bits matrix of +1 and -1 with the widest smallest distance among random draws."""
    bits = max(15, 4 * int(np.ceil(np.log2(max(classes, 2)))))
    draws, best, widest = np.random.default_rng(seed), None, -1
    for _ in range(tries):
        code = draws.choice(np.array([-1.0, 1.0]), size=(classes, bits))
        if classes > 1:
            agree = code @ code.T
            np.fill_diagonal(agree, -bits)
            distance = int((bits - agree.max()) // 2) if (np.abs(code.sum(axis=0)) < classes).all() else 0
        else:
            distance = 0
        if distance > widest:
            best, widest = code, distance
    return best


@dataclass(frozen=True)
class LanguageCodes:
    """The learned languages, their codewords and a weight column per bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its share among all languages and its lead over the next."""
        bits = np.clip(rows @ self.weights, -4, 4)
        loss = np.exp(-bits[:, None, :] * self.code[None]).mean(axis=2)
        order = np.sort(loss, axis=1)
        share = np.exp(-4 * (loss - order[:, :1]))
        lead = order[:, 1] - order[:, 0] if loss.shape[1] > 1 else np.full(len(loss), np.inf)
        return loss.argmin(axis=1), 1 / share.sum(axis=1), lead


def fit(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
        fit_rows: int = FIT_ROWS) -> LanguageCodes:
    """Learn from about ``fit_rows`` whole texts per language.

    Rows without a language, an id or a letter are not used; no such row at all
    gives a model that knows no language.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"),
                            F.col(text_column).alias("text"))
    rows = balanced_sample(rows.where(F.col("id").isNotNull() & F.col("language").isNotNull()), "language", "id", fit_rows)
    found = sorted((r.language, r.id, r.text) for r in rows.where(F.col("text").rlike(r"\p{L}")).collect())
    languages = tuple(sorted({language for language, _, _ in found}))
    if not languages:
        return LanguageCodes((), np.zeros((0, 1)), np.zeros((FEATURES, 1)))
    code = codewords(len(languages))
    texts = pa.record_batch([pa.array([text for _, _, text in found])], names=["text"])
    x = np.concatenate([features(group["text"]) for group in groups_by_bytes(texts, "text")])
    y = code[[languages.index(language) for language, _, _ in found]]
    balance = np.sqrt(len(found) / np.bincount([languages.index(language) for language, _, _ in found]))
    weight = np.array([balance[languages.index(language)] for language, _, _ in found], dtype=np.float32)[:, None]
    x *= weight
    gram = (x.T @ x).astype(np.float64)
    gram[np.diag_indices(FEATURES)] += RIDGE
    weights = np.linalg.solve(gram, x.T @ (y * weight))
    return LanguageCodes(languages, code, weights.astype(np.float32))


def identify(documents: DataFrame, model: LanguageCodes, id_column: str = "doc_id", text_column: str = "text",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row, after the columns named in ``keep``.

    ``score`` is the chosen language's share of the evidence.  A null text or one
    without a letter is ``und`` with score 0 and not ambiguous; so is every text
    for a model that knows no language.
    """
    fields = {name: documents.schema[name].dataType for name in keep}
    sent = list(dict.fromkeys([*keep, id_column, text_column]))  # each column once: texts fill the batches
    ids, texts = f"_{sent.index(id_column)}", f"_{sent.index(text_column)}"
    rows = documents.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(sent)],
                            F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in groups_by_bytes(batch, texts):
                known = group["_letters"].to_numpy(zero_copy_only=False)
                if model.languages:
                    best, share, lead = model.decide(features(group[texts]))
                    names = np.where(known, np.array(model.languages, dtype=object)[best], UNDETERMINED)
                    share, unsure = np.where(known, share, 0.0), known & (lead < MIN_LEAD)
                else:
                    names, share = np.full(len(group), UNDETERMINED, dtype=object), np.zeros(len(group))
                    unsure = np.zeros(len(group), dtype=bool)
                kept = [group[f"_{i}"] for i in range(len(keep))]
                yield pa.record_batch(
                    [*kept, group[ids], pa.array(names, pa.string()), pa.array(share, pa.float64()), pa.array(unsure)],
                    names=[*[f"_{i}" for i in range(len(keep))], "_doc", "_pred", "_score", "_ambiguous"])

    kinds = [f"_{i} {kind.simpleString()}" for i, kind in enumerate(fields.values())]
    found = rows.mapInArrow(identified, ", ".join(
        [*kinds, f"_doc {documents.schema[id_column].dataType.simpleString()}", "_pred string", "_score double", "_ambiguous boolean"]))
    return found.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], F.col("_doc").alias("doc_id"),
                        F.col("_pred").alias("lang_pred"), F.col("_score").alias("score"), F.col("_ambiguous").alias("ambiguous"))
