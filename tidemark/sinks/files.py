"""Plain file writers: append by column name, CSV per symbol, JSON lines per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from ..functions import wall_clock

FOLDER_COLUMN = "folder"


def append_sink(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Append rows by column name, without deduplication.

    Parquet, ORC, JSON and Avro files name their columns, and readers match
    them by name, so rows are appended as they are.  For positional formats
    (CSV, text) the batch is reordered to the existing table's columns
    first.  Each task commits its own files, so a lost executor's task is
    simply rerun.
    """
    spark = df.sparkSession
    out = df
    if fmt not in ("parquet", "orc", "json", "avro"):
        try:
            existing = spark.read.format(fmt).option("header", True).load(path).columns
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            existing = None
        if existing:
            missing = [c for c in existing if c not in df.columns]
            if missing:
                raise ValueError(f"batch lacks columns of {path}: {missing}")
            out = df.select(*existing)
    writer = out.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def csv_export(df: DataFrame, path: str, partition_by: str | None = "Symbol") -> None:
    """CSV files with a header row, one folder per value of ``partition_by``.

    Times are written as text with as many fractional digits as they have;
    instants as UTC wall-clock whatever the session time zone.  ``partition_by``
    stays a data column, because a folder name cannot tell an empty text from
    null.  Rows of one folder are brought together first, and a folder that
    outgrows a task is split.  The export folder must not exist yet.
    """
    def text(field) -> F.Column:
        column = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            column = wall_clock(column, "UTC")
        return column.cast("string").alias(field.name) if isinstance(field.dataType, TimestampType | TimestampNTZType) else column

    rows = df.select(*[text(f) for f in df.schema.fields])
    if partition_by:
        rows = rows.withColumn(FOLDER_COLUMN, F.col(partition_by)).hint("rebalance", F.col(FOLDER_COLUMN))
    writer = rows.write.mode("errorifexists").option("header", True)
    if partition_by:
        writer = writer.partitionBy(FOLDER_COLUMN)
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV folder back as text; ``columns`` are its data columns in file order."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    # Any text that no field holds: the reader then tells an empty field (null) from a quoted empty text.
    return spark.read.option("header", True).option("nullValue", "\x00").schema(schema).csv(path).select(*columns)


def keyed_json_export(keyed: DataFrame, path: str) -> None:
    """One JSON line per key, the ``json`` column written as is, into a new folder."""
    keyed.select("json").write.mode("errorifexists").text(path)


def read_keyed_json(spark: SparkSession, path: str, key: str = "Symbol") -> DataFrame:
    """Read a keyed JSON-lines export back as ``(key, json)``."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").alias(key), F.col("value").alias("json"))


def read_or_empty(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The columns of ``schema`` of a table that may not exist yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
