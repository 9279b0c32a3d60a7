"""The write-once JSON document archive.

Documents are JSON lines partitioned by kind, source and run date (not by
ticker, which would make many small files).  Each line holds the
document's relative key ``path`` (``kind/source/run_date/ticker/name.json``)
and the ``document`` as UTF-8 JSON text with nulls kept.  A key already
stored is skipped unless ``overwrite``; an empty document is never written.

The keys also stand in a small Parquet index, ``_keys``, so that no document is
opened to find out whether a key is stored.  A write adds its keys after its
documents.  Documents younger than the index therefore come from a write that was
cut off in between; the next use of the index reads them once and adds their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import archive_key
from ..session import checkpoint_root
from .snapshot import files_since, finished_at

ARCHIVE_SCHEMA = "path STRING, document STRING, kind STRING, source STRING, run_date DATE"
PARTITIONS = ("kind", "source", "run_date")
KEY_SCHEMA = "path STRING, run_date DATE"


def _documents(spark: SparkSession, base: str) -> DataFrame | None:
    """The stored documents; None before the first write."""
    try:
        return spark.read.schema(ARCHIVE_SCHEMA).json(base)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


def read_archive(spark: SparkSession, base: str, kind: str | None = None) -> DataFrame:
    """The stored documents: ``path, document`` and the partition columns."""
    stored = _documents(spark, base)
    if stored is None:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return stored.where(F.col("kind") == kind) if kind else stored


def _keys_path(base: str) -> str:
    return f"{base.rstrip('/')}/_keys"


def _add_keys(keys: DataFrame, base: str) -> None:
    keys.select("path", "run_date").hint("rebalance", F.col("run_date")).write.mode("append").partitionBy("run_date").parquet(_keys_path(base))


def archived_keys(spark: SparkSession, base: str, days: list | None = None) -> DataFrame:
    """``path, run_date`` of every stored document, or of those of the run dates in ``days``."""
    documents = _documents(spark, base)
    if documents is None:
        return spark.createDataFrame([], KEY_SCHEMA)
    listed = finished_at(spark, _keys_path(base))
    unlisted = files_since(documents, listed)
    if listed is None or not unlisted.isEmpty():
        _add_keys(unlisted, base)
    keys = spark.read.schema(KEY_SCHEMA).parquet(_keys_path(base))
    return keys if days is None else keys.where(F.col("run_date").isin(days))


def document_rows(docs: DataFrame, kind: str, source: str, name: str | None = None,
                  name_col: str | None = None) -> DataFrame:
    """Archive lines for documents that carry ``run_date`` and ``ticker`` columns.

    The file name is ``name`` for every document, or the ``name_col`` value,
    given without its extension (``.json`` is added).
    The document holds every column, nulls written as JSON null.
    """
    file_name = F.lit(name) if name else F.col(name_col)
    doc = F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"})
    return docs.select(
        archive_key(kind, source, F.col("run_date"), F.col("ticker"), file_name).alias("path"),
        doc.alias("document"),
        F.lit(kind).alias("kind"), F.lit(source).alias("source"), F.col("run_date"))


def _append(new: DataFrame, base: str) -> DataFrame:
    new = new.checkpoint()
    new.write.mode("append").option("encoding", "UTF-8").partitionBy(*PARTITIONS).json(base)
    _add_keys(new, base)
    return new


def json_archive(lines: DataFrame, base: str, overwrite: bool = False, only_new: bool = False) -> DataFrame:
    """Write archive lines; return the lines that were new or replaced.

    Without ``overwrite`` keys already stored are skipped (an anti join with
    the key index of the run dates being written) and the rest are
    appended.  ``only_new`` says that the caller has left out the keys in
    ``archived_keys`` already, so they are not looked up again.  The new
    lines are checkpointed to the shared checkpoint folder first, so the
    documents are computed once, the write survives a lost executor without
    recomputing them, and the returned rows are fixed before the archive
    changes.  With ``overwrite`` the touched run-date
    partitions are rewritten: new documents replace stored ones of the same
    key, other stored documents stay.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    fresh = lines.where(F.col("document").isNotNull() & (F.col("document") != "{}"))
    if only_new and not overwrite:
        return _append(fresh, base)
    # Only the run dates being written can hold a clashing key.  The list is
    # bounded by the days in one write, and needs only the key columns of the
    # lines, not their documents.
    days = [r[0] for r in lines.select("run_date").distinct().collect()]
    keys = archived_keys(spark, base, days)
    if not overwrite:
        return _append(fresh.join(keys.select("path"), "path", "left_anti"), base)
    fresh = fresh.checkpoint()
    touched = fresh.select(*PARTITIONS).distinct()
    kept = (read_archive(spark, base).where(F.col("run_date").isin(days)).join(touched, list(PARTITIONS), "left_semi")
            .join(fresh.select("path"), "path", "left_anti"))
    merged = fresh.select(*kept.columns).unionByName(kept).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("encoding", "UTF-8").partitionBy(*PARTITIONS).json(base))
    _add_keys(fresh.join(keys.select("path"), "path", "left_anti"), base)
    return fresh
