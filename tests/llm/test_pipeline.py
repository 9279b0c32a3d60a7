"""The corpus pipeline's result, and valid rows that are easily lost, on made-up documents."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import archives, listed_rows, mixing, runs, tokens
from tidemark.session import BATCH_BYTES

SCHEMA = "doc_id long, text string, lang string, source string, slot string"


def _rows() -> list[tuple]:
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(400)]
    rows = [(i, " ".join(draw.choices(words, k=80)), None, f"s{i % 3}", "given") for i in range(60)]
    rows += [(100 + i, rows[i][1].upper(), None, "copies", None) for i in range(20)]
    rows += [(200 + i, rows[20 + i][1] + " more", None, None, None) for i in range(20)]
    return [*rows, (300, None, None, None, None), (301, "12 !!", None, "s1", None), (302, "", None, None, None), rows[5], rows[5]]


def _packed(spark, rows, folder) -> list:
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    return corpus_pipeline.run(spark, folder).collect()


def test_pipeline_packs_every_text_once(spark, workdir):
    """No row has a language; some are copies, near copies, repeated, empty or without a letter; one column has the name of an added one."""
    pieces = _packed(spark, _rows(), workdir)
    assert sorted(p.doc_id for p in pieces if p.piece == 0) == list(range(60))
    assert all(p.length <= 1024 for p in pieces)


def test_pipeline_takes_an_empty_table(spark, workdir):
    assert _packed(spark, [], workdir) == []


def test_workers_get_long_texts_in_small_batches(spark):
    corpus_pipeline.identify_language(spark, spark.createDataFrame(_rows(), SCHEMA), "")
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.record_batch([pa.array([len(b) * 10_000])], names=["size"]) for b in batches), "size long").collect()
    assert sum(r.size for r in sizes) == 30_000_000 and max(r.size for r in sizes) < 2 * BATCH_BYTES


def test_texts_between_languages_are_dropped(spark):
    """Two made-up languages with different letters, and texts that mix them half and half."""
    draw = random.Random(3)
    words = {lang: ["".join(draw.choices(letters, k=5)) for _ in range(50)] for lang, letters in (("xa", "abcdefgh"), ("xb", "qrstuvwx"))}
    rows = [(i, " ".join(draw.choices(words[lang], k=60)), lang, "s", None) for i, lang in enumerate(["xa", "xb"] * 60)]
    mixed = [(900 + i, " ".join(x for pair in zip(draw.choices(words["xa"], k=40), draw.choices(words["xb"], k=40), strict=True) for x in pair), None, "s", None) for i in range(5)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame([*rows, *mixed], SCHEMA), "")
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(120)) <= ids and len(ids) < 125


def test_rows_are_split_by_listed_ids(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    maybe, others = listed_rows.split_by_ids(rows, rows.where("doc_id % 100 = 7").select("doc_id"))
    found, rest = {r.doc_id for r in maybe.collect()}, {r.doc_id for r in others.collect()}
    assert set(range(7, 5000, 100)) <= found and not found & rest and len(found | rest) == 5000 and len(found) < 1000
    ids = rows.where("doc_id % 3 = 1").select("doc_id")
    assert sorted(r.doc_id for r in listed_rows.listed_rows(rows.union(rows.limit(10)), ids).collect()) == sorted([*range(1, 5000, 3), 1, 4, 7])


def test_very_long_white_space_is_counted(spark):
    path = runs.vocabulary_path()
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 300_000, "word " * 200_000]
    got = {r.doc_id: r.n_tokens for r in tokens.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()}
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(path)
    assert got == {i: len(reference.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_hosts_with_white_space_keep_their_pages(spark):
    urls = ["https://a\tb.org/x", "https://a\nb.org/x", "https://ab.org/\tx", "\t", None]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)], "page_id long, url string, html string")
    assert sorted(r.page_id for r in archives.archive_round_trip(pages).collect()) == list(range(len(urls)))


def test_weights_must_be_above_zero(spark):
    with pytest.raises(ValueError, match="above zero"):
        mixing.interleave(spark.createDataFrame([(1, "a")], "doc_id long, source string"), {"a": 0.0})
