"""Packing tokenized documents into as few fixed-length sequences as possible.

Best-fit decreasing: the longest piece goes first, each into the open sequence
with the least room that still holds it, which a segment tree over remaining
capacities finds in logarithmic time.  Pieces of one length are
interchangeable, so the tree places whole runs of them at once and needs only
the number of pieces per length.  The resulting plan is bounded by the
sequence length, not by the data; every piece then finds its place from its
length and its rank among pieces of that length.

Documents in a meaningful order are packed stretch by stretch, so that the
sequences keep that order but for places within a stretch.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .tokens import load_tokenizer, token_ids
from .words import groups_by_bytes

SEQUENCE_TOKENS = 1024
SEPARATOR = 2


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree to find the tightest fit."""

    def __init__(self, capacity: int):
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.leaves = 1 << capacity.bit_length()
        self.tree = np.zeros(2 * self.leaves, dtype=bool)

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.tree[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences numbered from ``first`` with ``room`` tokens left."""
        if count and room:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, size: int) -> int | None:
        """The least remaining capacity of at least ``size`` that some sequence has."""
        node = self.leaves + size
        while not self.tree[node]:
            while node & 1:  # a right child, or the rightmost path
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.tree[2 * node])
        return node - self.leaves


def plan_best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where runs of equally long pieces go: rows of ``(length, from_rank, per_sequence, first_sequence, offset)``.

    The piece of rank ``r`` in a run goes to sequence ``first_sequence + (r -
    from_rank) // per_sequence``, ``(r - from_rank) % per_sequence`` pieces after
    ``offset``.
    """
    sequences, opened, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left, room = counts[length] - rank, sequences.tightest(length)
            each = (room or capacity) // length
            needed = -(-left // each)
            if room is None:
                room, first, there = capacity, opened, needed
                opened += needed
            else:
                first, there = sequences.take(room)
            used = min(needed, there)
            placed = min(left, used * each)
            plan.append((length, rank, each, first, capacity - room))
            full, rest = divmod(placed, each)
            sequences.add(room, first + used, there - used)
            sequences.add(room - each * length, first, full)
            sequences.add(room - rest * length, first + full, 1 if rest else 0)
            rank += placed
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def _finder(plan: np.ndarray) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from lengths and ranks of pieces to their sequences and offsets."""
    lengths, ranks, each, first, offset = plan[np.lexsort((plan[:, 1], plan[:, 0]))].T
    spread = np.int64(1 << 48)  # more than the pieces of any length
    keys = lengths * spread + ranks

    def find(length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(keys, length * spread + rank, side="right") - 1
        turn = rank - ranks[run]
        return first[run] + turn // each[run], offset[run] + turn % each[run] * length

    return find


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, separator: int,
                 id_column: str, text_column: str, stretch: Column | None = None) -> DataFrame:
    """Every document's tokens and a closing ``separator`` in pieces of at most ``capacity``.

    Only the first piece may be shorter.  ``part`` and ``rank`` number pieces of
    one length within a task, so the rows must be stored before they are read twice.
    ``stretch`` is a whole number of the document that its pieces carry, 0 by default.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seen = load_tokenizer(tokenizer_path), TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for group in groups_by_bytes(batch, "text"):
                rows, owner = [], []
                for i, text in enumerate(group["text"].to_pylist()):
                    ids = np.append(token_ids(tokenizer, text), np.uint32(separator)).astype("<u4")
                    start, end = 0, (len(ids) - 1) % capacity + 1
                    while start < len(ids):
                        length = end - start
                        rows.append((start, length, zlib.crc32(ids[start:end]), seen[length]))
                        owner.append(i)
                        seen[length] += 1
                        start, end = end, end + capacity
                starts, lengths, sums, ranks = np.array(rows, dtype=np.int64).T
                owners = np.array(owner)
                first = np.searchsorted(owners, owners)
                yield pa.record_batch(
                    [group["id"].take(pa.array(owners)), pa.array((np.arange(len(owners)) - first).astype(np.int32)), pa.array(starts),
                     pa.array(lengths), pa.array(sums), pa.array(np.full(len(owners), part, dtype=np.int32)), pa.array(ranks),
                     group["stretch"].take(pa.array(owners))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank", "stretch"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            (F.lit(0) if stretch is None else stretch).cast("long").alias("stretch")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long, stretch long")


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one row per
    piece.  Null and empty texts hold only the ``separator`` token.  Repeated rows
    are packed as often as they occur.  Pieces are stored under the session's
    checkpoint folder, so no text is tokenized twice.
    """
    spark = documents.sparkSession
    stored = scratch_path(spark, "pieces")
    token_pieces(documents, tokenizer_path, capacity, separator, id_column, text_column).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    totals = per_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()  # one row per length
    plan = plan_best_fit({r.length: r.pieces for r in totals}, capacity)
    find = _finder(plan)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            yield pa.record_batch(
                [*batch.columns[:5], *map(pa.array, find(length, rank))],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return (pieces.join(before, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
            .mapInArrow(placed, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def pack_stretches(documents: DataFrame, tokenizer_path: str, stretch: Column, capacity: int = SEQUENCE_TOKENS,
                   separator: int = SEPARATOR, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same columns as :func:`pack`, with sequences that follow the order of ``stretch``.

    Documents with one value of ``stretch`` are packed among themselves, in one
    task that holds a row per piece and no text.  Sequences are numbered by stretch.
    """
    spark = documents.sparkSession
    stored, placed = scratch_path(spark, "pieces"), scratch_path(spark, "places")
    token_pieces(documents, tokenizer_path, capacity, separator, id_column, text_column, stretch).write.parquet(stored)
    pieces = spark.read.parquet(stored).select("doc_id", "piece", "start", "length", "ids_crc32", "stretch")

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
        length = table["length"].to_numpy()
        sizes, first, counts = np.unique(length, return_index=True, return_counts=True)
        find = _finder(plan_best_fit(dict(zip(sizes.tolist(), counts.tolist(), strict=True)), capacity))
        sequence, offset = find(length, np.arange(len(length)) - np.repeat(first, counts))
        return table.append_column("sequence", pa.array(sequence)).append_column("offset", pa.array(offset))

    kind = pieces.schema["doc_id"].dataType.simpleString()
    pieces.groupBy("stretch").applyInArrow(
        packed, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, stretch long, sequence long, offset long").write.parquet(placed)
    places = spark.read.parquet(placed)
    used = sorted(places.groupBy("stretch").agg(F.max("sequence") + 1).collect())  # one row per stretch
    before = np.cumsum([0, *[n for _, n in used]])[:-1].tolist()
    numbers = spark.createDataFrame([(s, n) for (s, _), n in zip(used, before, strict=True)], "stretch long, before long")
    return (places.join(F.broadcast(numbers), "stretch")
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset"))
