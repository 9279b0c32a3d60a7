"""Incremental 30-minute bars as a stream.

Bars arrive in landing (``fetched_at``) order.  A bar is new when its time
is later than every bar of the same symbol landed before it, that is later
than the symbol's high-water mark at the time it arrives; the first arrival
of a new bar wins and later or corrected copies are dropped.

State is one row per symbol: its newest landing, the mark before that landing
and the mark with it.  A landing that arrives as several files over several
batches is therefore judged by the mark that held when it began.  The bars
already stored from a symbol's newest landing are kept beside it, so a bar that
the landing repeats is stored once.  Each micro-batch writes its bars and the
state it reached to its own folders; the next batch reads only the last
committed state.  Inside a batch, landings are first reduced to one row per
(symbol, landing) before the per-symbol running maximum, so a symbol that
holds a large share of the rows still costs one row per landing there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import bars, universe
from .common import batch_path, landed_stream, state_before

MARK_SCHEMA = "symbol STRING, landed TIMESTAMP, before TIMESTAMP, mark TIMESTAMP"
RECENT_SCHEMA = "symbol STRING, bar_time TIMESTAMP"


def new_bars_in_batch(batch: DataFrame, marks: DataFrame, recent: DataFrame) -> DataFrame:
    """Bars of a batch that are past their symbol's mark when they land; first arrival wins.

    ``marks`` and ``recent`` are the state of earlier batches.  The bound of a
    row is the newest bar time of its symbol's strictly earlier landings, in this
    batch or before it; ``recent`` are bars stored from a landing that goes on.
    """
    landings = batch.groupBy("symbol", "fetched_at").agg(F.max("bar_time").alias("__landing_max"))
    earlier = Window.partitionBy("symbol").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    stored = F.when(F.col("fetched_at") > F.col("landed"), F.col("mark")).otherwise(F.col("before"))
    bounds = (landings.withColumn("__prior", F.max("__landing_max").over(earlier))
              .join(marks, "symbol", "left")
              .select("symbol", "fetched_at", F.greatest("__prior", stored).alias("__bound")))
    kept = (batch.join(bounds, ["symbol", "fetched_at"])
            .where(F.col("__bound").isNull() | (F.col("bar_time") > F.col("__bound")))
            .drop("__bound").join(recent, ["symbol", "bar_time"], "left_anti"))
    others = [c for c in batch.columns if c not in ("symbol", "bar_time", "fetched_at")]
    first = F.min(F.struct("fetched_at", *others)).alias("__f")
    return (kept.groupBy("symbol", "bar_time").agg(first)
            .select("symbol", "bar_time", *[F.col(f"__f.{c}").alias(c) for c in ["fetched_at", *others]]))


def marks_after(batch: DataFrame, marks: DataFrame) -> DataFrame:
    """The marks reached with a batch: newest landing, mark before it and mark with it, per symbol."""
    landings = (batch.groupBy("symbol", "fetched_at").agg(F.max("bar_time").alias("reached"))
                .unionByName(marks.select("symbol", F.col("landed").alias("fetched_at"), F.col("mark").alias("reached")))
                .unionByName(marks.select("symbol", F.lit(None).cast("timestamp").alias("fetched_at"), F.col("before").alias("reached"))))
    newest = F.max("fetched_at").over(Window.partitionBy("symbol"))
    earlier = F.when(F.col("fetched_at").isNull() | (F.col("fetched_at") < F.col("landed")), F.col("reached"))
    return (landings.withColumn("landed", newest).groupBy("symbol")
            .agg(F.max("landed").alias("landed"), F.max(earlier).alias("before"), F.max("reached").alias("mark")))


def incremental_bars_stream(spark: SparkSession, landing: str, tickers: DataFrame, zones: DataFrame,
                            list_name: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends each regional symbol's new bars to ``target/bars``.

    ``target/marks`` and ``target/recent`` keep the state reached by each batch.  Symbols outside
    the regional universe, or without an exchange or zone, are not stored.
    """
    zoned, _ = universe.regional_symbols(tickers, zones, list_name)
    zoned = zoned.cache()
    bars_path, marks_path, recent_path = (f"{target.rstrip('/')}/{name}" for name in ("bars", "marks", "recent"))

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col("interval") == "30m")
                .join(zoned.select("symbol"), "symbol", "left_semi"))
        marks = state_before(spark, marks_path, MARK_SCHEMA, batch_id)
        recent = state_before(spark, recent_path, RECENT_SCHEMA, batch_id)
        new = new_bars_in_batch(rows, marks, recent)
        out = bars.bar_normalize(new, zoned, keep=("fetched_at",))
        out.write.mode("overwrite").parquet(batch_path(bars_path, batch_id))
        marks_after(rows, marks).write.mode("overwrite").parquet(batch_path(marks_path, batch_id))
        # Bars stored from the landing that each symbol is at, now and in the batches before.
        reached = spark.read.schema(MARK_SCHEMA).parquet(batch_path(marks_path, batch_id))
        stored = spark.read.parquet(batch_path(bars_path, batch_id)).select(
            F.col("Symbol").alias("symbol"), F.col("UTCDatetime").alias("bar_time"), "fetched_at")
        going_on = recent.join(marks.select("symbol", F.col("landed").alias("fetched_at")), "symbol")
        (stored.unionByName(going_on).join(reached.select("symbol", F.col("landed").alias("fetched_at")), ["symbol", "fetched_at"])
         .select("symbol", "bar_time").write.mode("overwrite").parquet(batch_path(recent_path, batch_id)))

    stream = landed_stream(spark, "bar_feed", landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_bars(spark: SparkSession, target: str) -> DataFrame:
    """Every bar the stream stored, in the bars schema."""
    return spark.read.parquet(f"{target.rstrip('/')}/bars").select(*bars.BARS_COLUMNS)
