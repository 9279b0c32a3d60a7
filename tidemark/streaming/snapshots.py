"""The equity quote snapshot as a stream of poll rounds.

A round ends at a full UTC hour and holds the polls of the hour up to it, a poll
exactly on the hour included.  Each micro-batch records the
newest round seen so far (one row, carried from batch to batch), buffers its
own polls of that round (older rounds can never become the snapshot again),
then rebuilds the snapshot from every buffered poll of the round, so a round
split across micro-batches is still read whole.  Only that round's folders
are read.  The snapshot is a new table version per batch
(pinned to the batch id, so a replay rewrites its own version); symbols
absent from the newest round disappear with the old version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import wall_clock
from ..operators import quotes
from ..sinks import read_snapshot, snapshot_replace
from .common import LANDED_SCHEMAS, batch_path, landed_stream, state_before

ROUND_SCHEMA = "round STRING"
ROUND_FORMAT = "yyyyMMddHH"
BUFFER_SCHEMA = f"{LANDED_SCHEMAS['quote_polls']}, batch BIGINT, round STRING"


def quote_snapshot_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``target/snapshot`` at the newest round's quotes."""
    root = target.rstrip("/")
    buffer_path, rounds_path, snapshot_path = f"{root}/polls", f"{root}/rounds", f"{root}/snapshot"

    def replace(batch: DataFrame, batch_id: int) -> None:
        polls = batch.withColumn("round", F.date_format(wall_clock(F.col("polled_at") - F.expr("INTERVAL 1 MICROSECOND"), "UTC"), ROUND_FORMAT))
        seen = state_before(spark, rounds_path, ROUND_SCHEMA, batch_id)
        (seen.unionByName(polls.select("round")).agg(F.max("round").alias("round"))
         .write.mode("overwrite").parquet(batch_path(rounds_path, batch_id)))
        newest = spark.read.parquet(batch_path(rounds_path, batch_id)).first()[0]
        if newest is None:
            return
        # Only the newest round can become the snapshot again, so only its polls are kept.
        (polls.where(F.col("round") == newest)
         .write.mode("overwrite").partitionBy("round").parquet(batch_path(buffer_path, batch_id)))
        round_glob = f"{buffer_path}/batch=*/round={newest}"
        round_polls = (spark.read.schema(BUFFER_SCHEMA).option("basePath", buffer_path).parquet(round_glob)
                       .where(F.col("batch") <= batch_id)
                       .select("requested", "polled_at", "payload"))
        as_of = dt.datetime.strptime(newest, "%Y%m%d%H") + dt.timedelta(hours=1)
        snapshot, _, _ = quotes.round_snapshot(round_polls, as_of.strftime("%Y-%m-%d %H:%M:%S"))
        snapshot_replace(snapshot, snapshot_path, keep="all", version=batch_id + 1)

    stream = landed_stream(spark, "quote_polls", landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(replace).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The current snapshot the stream wrote (empty before its first round)."""
    current = read_snapshot(spark, f"{target.rstrip('/')}/snapshot")
    if current is None:
        schema = ", ".join(f"`{c}` {'STRING' if c in ('Symbol', 'name', 'timestamp', 'quoteType') else 'DOUBLE'}"
                           for c in quotes.SNAPSHOT_COLUMNS)
        return spark.createDataFrame([], schema)
    return current.select(*quotes.SNAPSHOT_COLUMNS)
