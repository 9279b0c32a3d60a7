"""Held-out rows and bounded, balanced samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(column: str, folds: int) -> Column:
    """The fold of an id, ``crc32(id as text) mod folds``; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def is_fold(column: str, folds: int, fold: int) -> Column:
    """Whether an id belongs to ``fold``; rows without an id belong to none."""
    return F.coalesce(id_fold(column, folds) == fold, F.lit(False))


def balanced_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every label, chosen by a hash of ``key``.

    Every class is counted over all rows; a row stays when its key's hash falls
    under its class's share, so the choice needs no sort and repeats exactly.
    The counts have one row per label and are broadcast.
    """
    share = F.lit(float(per_class)) / F.col("_rows")
    counts = rows.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"))
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return (rows.join(F.broadcast(counts), F.col(label) == F.col("_label"))
            .where(place < share).drop("_label", "_rows"))
