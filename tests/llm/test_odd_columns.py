"""Extra columns, repeated rows and rows without an id change nothing about the other rows' results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import (archives, common_lines, compression_quality, exact_duplicates, language_codes, licences, mixing, packing,
                          periodic_runs, runs, similar_sets, target_likeness, tokens)

#: Names that the operators use for columns of their own.
CLASHING = ("id", "key", "name", "number", "block", "bucket", "place", "before", "whole", "size", "digest", "licence", "form", "line", "lines",
            "n", "piece", "start", "length", "part", "rank", "score", "predicted", "kept", "keep_id", "text_sha256", "payload", "host", "component")


def _documents(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = [(i, " ".join(draw.choices(words, k=70)) + "\nthis line stands in every document\n", "xa", f"s{i % 2}", i % 2) for i in range(12)]
    rows += [rows[3], rows[3], (20, rows[4][1], "xa", None, None), (21, None, None, "s1", None), (22, "", None, "s1", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")


def _fit_and_score(documents):
    return compression_quality.score(documents, compression_quality.fit(documents, documents.select("doc_id", "quality").distinct()))


def _fit_and_judge(documents):
    counts = target_likeness.ngram_counts(documents, documents.where("quality = 1").select("doc_id"))
    return target_likeness.judge(documents, target_likeness.log_ratios(counts))


OPERATORS = {
    "quality": _fit_and_score,
    "likeness": _fit_and_judge,
    "tokens": lambda d: tokens.count_tokens(d, runs.vocabulary_path()),
    "similar": similar_sets.similar_groups,
    "packing": lambda d: packing.pack(d, runs.vocabulary_path()).drop("sequence_id", "offset"),
    "archives": lambda d: archives.archive_round_trip(d, id_column="doc_id", url_column="source", html_column="text"),
    "mixture": lambda d: mixing.interleave(d, block_documents=2),
    "copies": exact_duplicates.duplicate_groups,
    "licences": licences.scan,
    "languages": lambda d: language_codes.identify(d, language_codes.fit(d)),
    "lines": common_lines.drop_common_lines,
    "runs": periodic_runs.collapse_runs,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_matter(spark, name):
    documents = _documents(spark)
    plain = OPERATORS[name](documents)
    extra = OPERATORS[name](documents.select(*[F.lit("made up").alias(c) for c in CLASHING], "*"))
    assert extra.columns == plain.columns
    rows = sorted(map(repr, plain.collect()))
    assert sorted(map(repr, extra.collect())) == rows
