"""Ready-made runs of each corpus operator over a folder of tables.

``documents``, ``labels`` and ``pages`` are read as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import join_path, let_workers_import
from . import (
    archives,
    common_lines,
    compression_quality,
    exact_duplicates,
    language_codes,
    licences,
    mixing,
    packing,
    similar_sets,
    target_likeness,
    tokens,
)
from .samples import is_fold

#: Folds of ids kept out of training: every fifth for quality labels, every fourth for languages.
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
QUALITY_THRESHOLD = 0.3
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def compression_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by how good and bad labelled text compress it."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = is_fold("doc_id", QUALITY_FOLDS, QUALITY_HELD_OUT)
    model = compression_quality.fit(documents, labels.where(~held_out))
    scores = compression_quality.score(documents, model, QUALITY_THRESHOLD)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def target_likeness_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by length, repetition and likeness to documents labelled good."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    ratios = target_likeness.log_ratios(target_likeness.ngram_counts(documents, labels.where("quality = 1")))
    return target_likeness.judge(documents, ratios)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document."""
    return tokens.count_tokens(table(spark, folder, "documents"), vocabulary_path())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by 85 % or more common four-word shingles."""
    return similar_sets.similar_groups(table(spark, folder, "documents"), words_per_ngram=4, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack(table(spark, folder, "documents"), vocabulary_path())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back through the capture index."""
    return archives.archive_round_trip(table(spark, folder, "pages"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Interleave all documents so that large sources do not crowd out small ones."""
    return mixing.interleave(table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents equal but for the case of A-Z and keep the newest of each group."""
    return exact_duplicates.duplicate_groups(table(spark, folder, "documents"), keep="largest")


def licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that are or carry a known licence text or notice."""
    return licences.scan(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    documents = table(spark, folder, "documents")
    held_out = is_fold("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    model = language_codes.fit(documents.where(~held_out))
    found = language_codes.identify(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the lines that three or more documents share from all but the newest of them."""
    cleaned = common_lines.drop_common_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
