"""The news archive as a stream of polled responses.

Every micro-batch archives the first arrival of each (run date, ticker,
item id) that is not stored yet; the archive's key index is the state, so a
batch replayed after a failure finds its items already stored and writes
nothing twice, and no batch opens stored documents.  Documents land in the write-once JSON archive, partitioned
by kind, source and run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import news
from ..sinks.archive import archived_keys, document_rows, json_archive, read_archive
from .common import landed_stream


def news_archive_stream(spark: SparkSession, landing: str, pages: DataFrame, archive: str,
                        source: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream that stores each news item once per run date and ticker."""

    def store(batch: DataFrame, batch_id: int) -> None:
        days = [row.run_date for row in batch.select("run_date").distinct().collect()]
        rows = news.news_archive_rows(None, batch, pages, archived_keys(spark, archive, days), source, ticker_filter=False)
        json_archive(document_rows(rows, "news", source, name_col="id"), archive, only_new=True)

    stream = landed_stream(spark, "news_feed", landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_news_archive(spark: SparkSession, archive: str, schema) -> DataFrame:
    """The archived news items as rows of ``schema`` (the item columns)."""
    stored = read_archive(spark, archive, "news")
    return stored.select(F.from_json("document", schema).alias("d")).select("d.*")
