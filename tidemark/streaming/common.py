"""Schemas of landed feeds and helpers shared by the streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# File streams need their schema up front; these are the landed feed layouts.
LANDED_SCHEMAS = {
    "bar_feed": ("symbol STRING, interval STRING, bar_time TIMESTAMP, open DOUBLE, high DOUBLE, "
                 "low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT, fetched_at TIMESTAMP"),
    "quote_polls": "requested STRING, polled_at TIMESTAMP, payload STRING",
    "news_feed": ("ticker STRING, run_date DATE, polled_at TIMESTAMP, news ARRAY<STRUCT<uuid: STRING, "
                  "title: STRING, link: STRING, publisher: STRING, providerPublishTime: BIGINT, "
                  "relatedTickers: ARRAY<STRING>>>"),
}


def _top_level_fields(schema: str) -> list[str]:
    """Split a DDL schema string at its top-level commas."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(schema):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(schema[start:i].strip())
            start = i + 1
    fields.append(schema[start:].strip())
    return fields


def landed_stream(spark: SparkSession, feed: str, landing: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files landed for one feed, in folders of any depth."""
    reader = spark.readStream.schema(LANDED_SCHEMAS[feed]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    columns = [f.split(" ", 1)[0] for f in _top_level_fields(LANDED_SCHEMAS[feed])]
    return reader.parquet(landing).select(*columns)


def run_available_now(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, then raise its error if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def latest_committed_batch(spark: SparkSession, path: str, before: int) -> int | None:
    """The highest batch id below ``before`` whose folder under ``path`` was committed.

    Folder names are listed once and probed from the newest down; a folder counts
    once its ``_SUCCESS`` marker exists, so a crashed attempt is never read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    batches = sorted((int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")), reverse=True)
    return next((b for b in batches if b < before and fs.exists(jvm.org.apache.hadoop.fs.Path(batch_path(path, b), "_SUCCESS"))), None)


def state_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The state a stream committed in its last batch before ``batch_id`` (no rows if none).

    Each batch writes the whole state it reached into its own folder, so
    only one folder is read however long the stream has run.
    """
    last = latest_committed_batch(spark, path, batch_id)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(path, last))


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"
