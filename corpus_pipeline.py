"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which is stored before the next stage reads it.  All but the last
return the columns they were given; the source mixture adds each document's
``slot``, by which the last stage packs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import components, exact_duplicates, language_codes, mixing, packing, runs, similar_sets
from tidemark.llm.listed_rows import split_by_ids
from tidemark.session import let_workers_import, limit_batches, scratch_path

#: Slots of the source mixture that are packed together.
STRETCH_SLOTS = 256
#: The column that the source mixture adds; one of that name in the documents is replaced.
SLOT = "slot"


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; only those that may be in it are shuffled."""
    maybe, others = split_by_ids(docs, dropped)
    return others.unionByName(maybe.join(dropped, "doc_id", "left_anti"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: texts without a letter, and texts that two languages fit about equally.

    Without any known language only texts without a letter go.
    """
    let_workers_import(spark)
    limit_batches(spark)
    found = language_codes.identify(docs, language_codes.fit(docs), keep=tuple(docs.columns))
    names = [f"_c{i}" for i in range(len(docs.columns))]
    rows = found.toDF(*names, "_doc", "_language", "_score", "_ambiguous")
    kept = rows.where(~F.col("_ambiguous") & F.col(names[docs.columns.index("text")]).rlike(r"\p{L}"))
    return kept.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True)])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts, and repeated rows once."""
    groups = exact_duplicates.duplicate_groups(docs).groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n"), F.min("kept").alias("kept"))
    changed = components.stored(groups.where("NOT kept OR n > 1"), "copies")
    maybe, others = split_by_ids(docs, changed)
    copies = changed.where("NOT kept").select(F.col("doc_id").alias("_copy"), F.col("text_sha256").alias("_sha"))
    same = maybe["doc_id"].eqNullSafe(F.col("_copy")) & (F.sha2(exact_duplicates.folded("text"), 256) == F.col("_sha"))
    return others.unionByName(maybe.join(copies, same, "left_anti").dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by similar word sets."""
    let_workers_import(spark)
    limit_batches(spark)
    groups = similar_sets.similar_groups(docs)
    return _without(docs, components.stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a ``slot`` so that every stretch of slots holds the sources in their target shares."""
    given = [c for c in docs.columns if c != SLOT]
    found = mixing.interleave(docs, keep=tuple(given))
    return found.toDF(*[f"_c{i}" for i in range(len(given))], "_id", "_source", SLOT, "_block", "_place").select(
        *[F.col(f"_c{i}").alias(c) for i, c in enumerate(given)], SLOT)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens that follow the source mixture; one row per piece."""
    let_workers_import(spark)
    limit_batches(spark)
    return packing.pack_stretches(docs, runs.vocabulary_path(), F.floor(F.col(SLOT) / STRETCH_SLOTS))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return the packed pieces."""
    docs = runs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
