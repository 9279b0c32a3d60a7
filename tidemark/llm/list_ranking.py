"""Positions and running totals along one linked list that is spread over many tasks.

Every task joins the pieces of the list that it holds and keeps only their
heads, which point on to the next piece.  Fewer heads remain each round.  The
first round deals rows out by a column that keeps neighbours together; later
ones send about half of the heads to where their successors are.  When one head is left, the
rounds are undone in reverse, and every row learns its distance from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored

#: Rows that a task joins at once.
PIECE_ROWS = 1 << 20
#: Heads that are joined in one place in the last round.
LAST_ROWS = 1 << 13
END = -1


def join_pieces(ids: np.ndarray, following: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join rows whose successor is among them.

    Returns, per row, the id that it now points to (for heads the successor of their
    piece, for others their head), whether it was joined to a head, and its totals:
    of the whole piece for heads, from the head up to the row for others.
    """
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids[order], following), len(ids) - 1)]
    near = ids[at] == following
    head, before = np.arange(len(ids)), np.zeros_like(totals)
    head[at[near]] = np.flatnonzero(near)
    before[:, at[near]] = totals[:, near]
    while not np.array_equal(further := head[head], head):
        before += before[:, head]
        head = further
    joined, last = head != np.arange(len(ids)), np.flatnonzero(~near)
    other, result = ids[head], before.copy()
    other[head[last]], result[:, head[last]] = following[last], before[:, last] + totals[:, last]
    return other, joined, result


def running_totals(links: DataFrame, totals: list[str], near: list[str]) -> DataFrame:
    """``(id, *totals)``: the sum of each of the ``totals`` over all rows before every row.

    ``links`` has the columns ``id``, ``next`` (the following row's id, ``END`` for the last) and
    the whole numbers ``totals``; its rows form one list.  Rows close to each other by the
    columns ``near`` should mostly be close in the list; the result does not depend on it.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def result() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            values = np.array([rows[c].to_numpy() for c in totals])
            other, inside, values = join_pieces(rows["id"].to_numpy(), rows["next"].to_numpy(), values)
            held.clear()
            return pa.record_batch([rows["id"].combine_chunks(), pa.array(other), pa.array(inside), *map(pa.array, values)], names=["id", "next", "joined", *totals])

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= PIECE_ROWS:
                yield result()
        if held:
            yield result()

    schema = ", ".join(["id long, next long, joined boolean", *[f"{c} long" for c in totals]])
    rows, rounds = links.repartitionByRange(*near).sortWithinPartitions(*near), []
    while True:
        rounds.append(stored(rows.select("id", "next", *totals).mapInArrow(joined, schema), "pieces"))
        heads = rounds[-1].where("NOT joined").drop("joined")
        count = heads.count()
        if count <= 1:
            break
        if count <= LAST_ROWS:
            rows = heads.repartition(1)
        else:
            moves = (F.xxhash64("id", F.lit(len(rounds))) % 2 == 0) & (F.col("next") != END)
            rows = heads.withColumn("place", F.when(moves, F.col("next")).otherwise(F.col("id"))).repartition("place").sortWithinPartitions("place")
    found = heads.select("id", *[F.lit(0).cast("long").alias(c) for c in totals])
    for rows in reversed(rounds):
        before = found.select(F.col("id").alias("next"), *[F.col(c).alias(f"_{c}") for c in totals])
        inside = rows.where("joined").join(before, "next").select("id", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in totals])
        found = stored(found.union(inside), "totals")
    return found
