"""Connected components of a graph given as pairs of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder under the shared checkpoint folder and read them back."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _star(pairs: DataFrame, large: bool) -> DataFrame:
    """Link every id's neighbours (the larger ones, or itself and the smaller ones) to its least neighbour."""
    if large:
        both = pairs.union(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("at")).agg(F.least(F.min("low"), F.col("at")).alias("least"))
        linked = both.join(least, F.col("high") == F.col("at")).where("low > at").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        least = pairs.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least"))
        near = pairs.join(least, F.col("high") == F.col("at")).where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        linked = near.union(least.select(F.col("at").alias("high"), F.col("least").alias("low")))
    return linked.where("low <> high").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``pairs (a, b)``; the component is its least id.

    Alternates two star contractions until nothing changes.  Every round keeps at
    most as many pairs as the one before and is stored, so nothing is collected and
    a lost executor costs one round.
    """
    edges = stored(pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("low <> high").distinct(), "links")
    state = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.union(edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
