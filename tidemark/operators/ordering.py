"""Positions in a global order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the order column's range that one task numbers.
RANGE = 100_000


def zero_based_positions(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Add the zero-based rank of each row by ``order_col`` (whole numbers, unique).

    A global ``row_number()`` window would move every row into one task.
    Here rows are numbered within fixed ranges of the order column, and a range
    starts where the counts of the ranges before it end.  A row's range depends on
    its own value alone, so counting and numbering agree however the rows are split.
    """
    ranged = df.withColumn("__range", F.floor(F.col(order_col) / RANGE))
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("__range", F.coalesce(before, F.lit(0)).alias("__start"))
    local = F.row_number().over(Window.partitionBy("__range").orderBy(order_col)) - 1
    return (ranged.withColumn("__local", local).join(starts, "__range")
            .withColumn(name, (F.col("__start") + F.col("__local")).cast("bigint"))
            .drop("__range", "__local", "__start"))
