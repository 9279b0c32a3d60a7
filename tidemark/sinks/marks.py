"""Newest stored bar per symbol, kept beside a bars table.

Loads resume from these marks instead of reading the bars that the table has
gathered over the years.  The marks are a snapshot in the table's ``_marks``
folder.  Bars in files younger than the snapshot count as well, so the marks are
right whether or not the last load came to renew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import read_or_empty
from .snapshot import current_version, files_since, finished_at, read_snapshot, snapshot_replace, version_path

BARS_SCHEMA = "Symbol STRING, UTCDatetime TIMESTAMP"


def _marks_path(table: str) -> str:
    return f"{table.rstrip('/')}/_marks"


def stored_marks(spark: SparkSession, table: str) -> DataFrame:
    """``(symbol, max_time)``: the newest bar of every symbol in the bars table at ``table``."""
    bars = read_or_empty(spark, table, BARS_SCHEMA)
    version = current_version(spark, _marks_path(table))
    if version is not None:
        bars = files_since(bars, finished_at(spark, version_path(_marks_path(table), version)))
    rows = bars.select(F.col("Symbol").alias("symbol"), F.col("UTCDatetime").alias("max_time"))
    if version is not None:
        rows = rows.unionByName(read_snapshot(spark, _marks_path(table), version))
    return rows.groupBy("symbol").agg(F.max("max_time").alias("max_time"))


def renew_marks(spark: SparkSession, table: str) -> None:
    """Write the marks anew from the last ones and the bars stored since."""
    snapshot_replace(stored_marks(spark, table), _marks_path(table), keep="all")
