"""Tables read through SQL: parameterized Spark SQL over DataFrames, and JDBC.

Parameters are bound by name (``:name`` markers), never pasted into the
query text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_table_scan(spark: SparkSession, query: str, args: dict | None = None,
                   tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """The result of a SQL query over the given DataFrames.

    The query names each DataFrame as ``{name}``; Spark substitutes a view
    of its own for it, so no view is left registered in the session.
    Values are bound to ``:name`` markers from ``args``.
    """
    return spark.sql(query, args=args or {}, **(tables or {}))


def jdbc_table_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A database table or subquery read in parallel ranges of a numeric or date column.

    Without a partition column the read is a single task; give one (with
    its bounds and a partition count) for any table of size.  Filters and
    column selections on the result are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
