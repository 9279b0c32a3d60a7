"""Telling rows with listed ids from the others without shuffling the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored

#: Most bits of the map of ids, which is broadcast as words of 64 (a million rows).
MAX_BITS = 1 << 26
BITS_PER_ID = 16


def split_by_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """``(maybe, others)``: rows whose id may be in ``ids`` (a stored table), and rows whose id is not.

    Each listed id sets a bit at its hash's place.  ``maybe`` also holds the rows that share a
    bit with a listed id, so an exact join has to follow; ``others`` holds no listed id.
    """
    bits = min(1 << max(10, (BITS_PER_ID * ids.count()).bit_length()), MAX_BITS)
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    words = (ids.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(_place % 64)))").alias("_marks")))
    marked = (rows.withColumn("_place", place).withColumn("_word", F.expr("_place div 64")).join(F.broadcast(words), "_word", "left")
              .withColumn("_listed", F.coalesce(F.expr("shiftrightunsigned(_marks, int(_place % 64)) & 1L"), F.lit(0)) == 1))
    return tuple(marked.where(keep).select(*rows.columns) for keep in (F.col("_listed"), ~F.col("_listed")))


def listed_rows(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose id is in ``ids``, a stored table with that column and each id once.

    Ids that only share a bit with a listed one are found first, by ids alone.  Whole
    rows are then shuffled only where they may have one of these.
    """
    maybe, _ = split_by_ids(rows, ids, column)
    strangers = stored(maybe.select(column).join(ids, column, "left_anti").distinct(), "strangers")
    unsure, sure = split_by_ids(maybe, strangers, column)
    return sure.unionByName(unsure.join(ids, column, "left_semi"))
