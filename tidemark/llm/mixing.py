"""Interleaving sources so that every stretch of the output holds their target shares.

The output is a row of slots, each taken by one block of documents of one
source.  Imagine all sources flowing in at once, each at its exact weight, and
the rest sharing the flow when one runs out.  A block may take a slot once its
first part flows in (its release) and must have one when its last part has (its
deadline); the released block with the earliest deadline goes first.  The flow
itself fits these limits, so whole blocks do too, and at any slot every source
is less than one block away from its share, however many sources there are.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents per block.
BLOCK_DOCUMENTS = 16
#: Slots of one source that the timetable keeps in one row.
ROW_SLOTS = 1024
#: Rows that one task numbers on its own.
BUCKET_ROWS = 20_000
#: Release times and deadlines this close to a whole slot are taken as whole.
ROUNDING = 1e-6


def timetable(blocks: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, np.ndarray]:
    """The slot of every block of each source, by earliest deadline among released blocks."""
    sources = [s for s, n in blocks.items() if n]
    if not sources:
        return {}
    n, w = np.array([blocks[s] for s in sources]), np.array([weights[s] for s in sources], dtype=float)
    ends = np.unique(n / w)  # when each source runs out, in blocks per unit of weight
    order = np.argsort(n / w)
    at = np.searchsorted((n / w)[order], ends, side="right")
    gone = np.concatenate([[0], np.cumsum(n[order])])[at]
    left = np.concatenate([np.cumsum(w[order][::-1])[::-1], [0]])[at]
    times, flowed = np.concatenate([[0], ends]), np.concatenate([[0], gone + left * ends])
    owner = np.repeat(np.arange(len(n)), n)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    release = np.floor(np.interp(number / w[owner], times, flowed) + ROUNDING).astype(np.int64)
    deadline = np.ceil(np.interp((number + 1) / w[owner], times, flowed) - ROUNDING).astype(np.int64)
    total = len(owner)
    coming, urgent = np.argsort(release, kind="stable"), deadline * total + np.arange(total)
    starts, keys = release[coming].tolist(), urgent[coming].tolist()
    ready: list[int] = []
    taken, k = np.zeros(total, dtype=np.int64), 0
    for slot in range(total):
        while k < total and starts[k] <= slot:
            heapq.heappush(ready, keys[k])
            k += 1
        taken[heapq.heappop(ready) % total] = slot
    return dict(zip(sources, np.split(taken, np.cumsum(n)[:-1]), strict=True))


def tempered(counts: dict[str | None, int], exponent: float = 0.5) -> dict[str | None, float]:
    """Target weights that flatten the sources' sizes: each size to the power ``exponent``."""
    return {s: n ** exponent for s, n in counts.items()}


def named(source: Column) -> Column:
    """A join key that is never null and tells a null source from an empty name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def interleave(documents: DataFrame, weights: dict[str | None, float] | None = None, keep: tuple[str, ...] = (),
               block_documents: int = BLOCK_DOCUMENTS, bucket_rows: int = BUCKET_ROWS,
               id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """``(doc_id, source, slot, block, place)`` for every row, after the columns named in ``keep``.

    ``slot`` orders the blocks, ``block`` numbers them within their source and
    ``place`` orders the documents of a block.  Sources missing from ``weights``
    (all, without it) weigh by :func:`tempered` size; weights must be above zero; rows without a source form
    one of their own.  No row is dropped or repeated.  Within a source the order is
    by a hash of the id.  Rows that repeat an id take places next to each other.
    """
    if any(not w > 0 for w in (weights or {}).values()):
        raise ValueError("every weight must be above zero; leave out the documents of sources that are not wanted")
    source, key = F.col(source_column), F.xxhash64(F.col(id_column).cast("string"))
    sizes = {r[0]: r[1] for r in documents.groupBy(source).agg(F.count("*")).collect()}  # one row per source
    spark = documents.sparkSession
    target = tempered(sizes) | {s: w for s, w in (weights or {}).items() if s in sizes}
    slots = timetable({s: -(-n // block_documents) for s, n in sizes.items()}, target)  # one number per block
    parts = [(s, k, taken[k * ROW_SLOTS:(k + 1) * ROW_SLOTS]) for s, taken in slots.items() for k in range(-(-len(taken) // ROW_SLOTS))]
    plan = spark.createDataFrame(pa.table({
        "p_source": pa.array([s for s, _, _ in parts], pa.string()), "p_part": pa.array([k for _, k, _ in parts], pa.int64()),
        "slots": pa.array([taken for _, _, taken in parts], pa.list_(pa.int64()))}))
    buckets = max(1, -(-max(sizes.values(), default=0) // bucket_rows))
    kept = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)]
    rows = documents.select(*kept, F.col(id_column).alias("doc_id"), source.cast("string").alias("source"),
                            named(source).alias("name"), key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"))
    earlier = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("name", "bucket").agg(F.count("*").alias("n"))
              .select("name", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    number = F.row_number().over(Window.partitionBy("name", "bucket").orderBy("key", "doc_id")) - 1
    placed = (rows.withColumn("number", number).join(before, ["name", "bucket"])
              .withColumn("number", F.col("number") + F.col("before")))
    placed = placed.withColumn("block", F.floor(F.col("number") / block_documents))
    slot = F.element_at("slots", (F.col("block") % ROW_SLOTS + 1).cast("int"))
    same = (F.col("name") == named(F.col("p_source"))) & (F.floor(F.col("block") / ROW_SLOTS) == F.col("p_part"))
    return (placed.join(F.broadcast(plan), same)
            .select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], "doc_id", "source", slot.alias("slot"),
                    "block", (F.col("number") % block_documents).alias("place")))
