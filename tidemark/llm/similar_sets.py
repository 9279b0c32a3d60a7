"""Exact Jaccard join of documents on sets of word n-grams, as connected groups.

Every set is cut into segments by its members' hashes.  Two sets that differ in
at most ``d`` members must agree on a whole non-empty segment when there are
enough segments, so an index keyed by segment content finds every linked pair,
while a passage that many different documents share hardly ever fills a
segment.  Two relations between sets keep the index lists short:

* Lists are divided by set size, and a probe skips the blocks of sizes that
  cannot reach the threshold.
* All members of a list are compared with one pivot first.  Members found similar
  inherit the pivot's group and need no comparison among themselves; only lists
  that still hold several groups are searched on.

That search runs inside tasks on short sketches, whose distance is a lower bound
of the sets' own, and reports only pairs that the bound leaves open.  These are
decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components, stored
from .words import Texts, Words, groups_by_bytes, mix

NGRAM_WORDS = 5
MIN_PERCENT = 80
#: 64-bit words of the parity sketch that bounds how many members two sets differ in.
SKETCH_WORDS = 64
#: The search of long lists folds sketches to this many words.
FOLDED_WORDS = 16
#: Rows of a list that are compared in one place; longer lists are compared block by block.
BLOCK_ROWS = 2048
#: Open pairs reported per set in the first search of a list; each further search reports eight times as many.
FIRST_PARTNERS = 16
#: Bits of the map of wanted ids that is sent to every task (16 MB).
MAX_MAP_BITS = 1 << 27
SIZE_BITS = (1 << 31) - 1
#: Comparisons that one copy of a pivot's set serves.
PIVOT_ROWS = 2000


def ngram_sets(column: pa.Array, words_per_ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text, sorted within it, and the number of them per text.

    A text with fewer words is one n-gram of all its words.
    """
    words = Words(Texts(column).lower_ascii())
    owners, hashes = [], []
    for n in range(1, words_per_ngram + 1):
        at, value = words.ngrams(n)
        owner = words.text[at]
        use = words.counts[owner] >= n if n == words_per_ngram else words.counts[owner] == n
        owners.append(owner[use])
        hashes.append(value[use])
    owner, value = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(owner, kind="stable")
    owner, value = owner[order], value[order]
    ends = np.cumsum(np.bincount(owner, minlength=len(column)))
    for start, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
        value[start:end].sort()
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(column))


class SizeLevels:
    """Set sizes in levels such that only sets of the same or neighbouring levels can be linked."""

    def __init__(self, percent: int):
        self.percent, self.bounds = percent, [1]

    def difference(self, size: np.ndarray) -> np.ndarray:
        """Most members in which two linked sets of this size together differ."""
        return size * (100 - self.percent) // (100 + self.percent)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        while self.bounds[-1] <= sizes.max(initial=0):
            self.bounds.append(self.bounds[-1] * 100 // self.percent + 1)
        return np.searchsorted(self.bounds, sizes, side="right") - 1

    def segments(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments for pairs whose smaller set is in each level, and the most members they may differ in."""
        largest = np.array(self.bounds)[levels + 1] - 1
        differ = self.difference(largest + largest * 100 // self.percent)
        return np.where(differ == 0, 1, differ + 2 + differ // 50), differ


def segment_keys(value: np.ndarray, sizes: np.ndarray, levels: np.ndarray, rules: SizeLevels) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of every set for one level each: set index and key.

    Sets with level -1 are left out.  With so many empty segments that two sets could
    agree on those alone, the hashes that a linked set must share one of are keys too.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    use = levels[owner] >= 0
    owner, value = owner[use], value[use]
    if not len(owner):
        return owner, value
    count, differ = rules.segments(np.maximum(levels, 0))
    segment = ((value >> np.uint64(32)) * count[owner].astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (segment[1:] != segment[:-1])
    starts = np.flatnonzero(new)
    place = mix(segment[starts] * np.uint64(1 << 12) + levels[owner[starts]].astype(np.uint64))
    keys, holder = mix(np.add.reduceat(mix(value), starts) + place), owner[starts]
    few = np.bincount(holder, minlength=len(sizes)) <= differ
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sizes)))])[:-1]
    rank = np.arange(len(owner)) - first[owner]
    prefix = few[owner] & (rank <= sizes[owner] - -(-sizes[owner] * rules.percent // 100))
    extra = mix(value[prefix] + mix(levels[owner[prefix]].astype(np.uint64) + np.uint64(1 << 40)))
    return np.concatenate([holder, owner[prefix]]), np.concatenate([keys, extra])


def index_rows(documents: DataFrame, words_per_ngram: int, percent: int) -> DataFrame:
    """``(key, whole, id)`` rows of every document's set.

    ``whole`` is 0 but for one row per document, where the key stands for the entire
    set and ``whole`` holds more of its hash above its size in the low 31 bits.
    """
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = SizeLevels(percent)
        for batch in batches:
            for group in groups_by_bytes(batch, "text"):
                value, sizes = ngram_sets(group["text"], words_per_ngram)
                filled = np.flatnonzero(sizes)
                if not len(filled):
                    continue
                level = rules.of(sizes)
                smallest = -(-sizes * percent // 100)  # of a set that could be linked
                below = np.where((level > 0) & (smallest < np.array(rules.bounds)[level]), level - 1, -1)
                own, keys = segment_keys(value, sizes, np.where(sizes > 0, level, -1), rules)
                other, more = segment_keys(value, sizes, below, rules)
                starts = np.concatenate([[0], np.cumsum(sizes)])[:-1][filled]
                entire, second = np.add.reduceat(mix(value), starts), mix(np.add.reduceat(mix(value + np.uint64(1)), starts))
                second = second & ~np.uint64(SIZE_BITS) | sizes[filled].astype(np.uint64)
                holder = np.concatenate([own, other, filled])
                yield pa.record_batch(
                    [pa.array(np.concatenate([keys, more, entire]).view(np.int64)),
                     pa.array(np.concatenate([np.zeros(len(own) + len(other), dtype=np.uint64), second]).view(np.int64)),
                     group["id"].take(pa.array(holder))], names=["key", "whole", "id"])

    return documents.mapInArrow(indexed, "key long, whole long, id long")


def set_rows(documents: DataFrame, wanted: DataFrame, words_per_ngram: int, whole: bool) -> DataFrame:
    """``(id, size, sketch)`` of the wanted documents' sets, or ``(id, members)`` of ``whole`` ones.

    A parity sketch bounds from below in how many members two sets differ.

    The wanted ids are sent as a bit map of their hashes, which needs no shuffle of the
    texts.  It never exceeds ``MAX_MAP_BITS``; ids that share a bit with a wanted one
    bring along a set that nobody asks for.
    """
    bits = min(1 << max(16, (16 * wanted.count()).bit_length()), MAX_MAP_BITS)
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    marks = (wanted.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("marks")).toArrow())
    bitmap = np.zeros(bits // 64, dtype=np.int64)
    bitmap[marks["word"].to_numpy()] = marks["marks"].to_numpy()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["place"].to_numpy()
            batch = batch.filter(pa.array((bitmap[at // 64] >> (at % 64) & 1).astype(bool)))
            for group in groups_by_bytes(batch, "text"):
                value, sizes = ngram_sets(group["text"], words_per_ngram)
                if whole:
                    ends = np.concatenate([[0], np.cumsum(sizes)])
                    yield pa.record_batch([group["id"], pa.array([value[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], names=["id", "members"])
                    continue
                owner = np.repeat(np.arange(len(sizes)), sizes)
                bits = np.bincount(owner * SKETCH_WORDS * 64 + (value % np.uint64(SKETCH_WORDS * 64)).astype(np.int64), minlength=len(sizes) * SKETCH_WORDS * 64)
                sketch = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)
                yield pa.record_batch(
                    [group["id"], pa.array(sizes.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(sketch))], names=["id", "size", "sketch"])

    return documents.select("id", "text", place.alias("place")).mapInArrow(described, "id long, members binary" if whole else "id long, size long, sketch array<long>")


def ends_of(pairs: DataFrame) -> DataFrame:
    """The ids that occur in pairs."""
    return pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()


def linked(pairs: DataFrame, sketches: DataFrame, documents: DataFrame, words_per_ngram: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the threshold.

    Sizes and sketches exclude most others before whole sets are made and moved.  A pivot in
    very many pairs has its set copied once per ``PIVOT_ROWS`` of them.
    """
    side = lambda c: sketches.select(F.col("id").alias(c), F.struct("size", "sketch").alias(f"set_{c}"))
    sizes = F.col("set_a.size") + F.col("set_b.size")
    differ = F.aggregate(F.zip_with("set_a.sketch", "set_b.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 * F.least("set_a.size", "set_b.size") >= percent * F.greatest("set_a.size", "set_b.size"))
                   & ((100 + percent) * differ <= (100 - percent) * sizes)).select("a", "b"))
    near = stored(near, "near-pairs")
    sets = stored(set_rows(documents, ends_of(near), words_per_ngram, whole=True), "sets").dropDuplicates(["id"])
    copies = near.groupBy("a").agg(F.ceil(F.count("*") / PIVOT_ROWS).cast("int").alias("copies"))
    pivots = (copies.join(sets.select(F.col("id").alias("a"), F.col("members").alias("of_a")), "a")
              .select("a", "of_a", "copies", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")))
    spread = near.join(copies, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("copies")).cast("int").alias("copy"))
    whole = (spread.join(pivots.drop("copies"), ["a", "copy"])
             .join(sets.select(F.col("id").alias("b"), F.col("members").alias("of_b")), "b").select("a", "b", "of_a", "of_b"))

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch["of_a"], batch["of_b"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (one, two))
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return whole.mapInArrow(decided, "a long, b long")


def several_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """``(key, id, component, block, blocks)`` of the lists whose members are not all in one group."""
    by_key = Window.partitionBy("key")
    rows = lists.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    block = F.floor((F.row_number().over(by_key.orderBy("id")) - 1) / BLOCK_ROWS).cast("int")
    rows = rows.withColumns({"least": F.min("component").over(by_key), "most": F.max("component").over(by_key),
                             "block": block, "blocks": F.ceil(F.count("*").over(by_key) / BLOCK_ROWS).cast("int")})
    return rows.where("least <> most").select("key", "id", "component", "block", "blocks")


def different_lists(lists: DataFrame) -> DataFrame:
    """The lists ``(key, id)`` without those whose members another list has too."""
    members = lists.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("b"))
    return lists.join(members.groupBy("n", "a", "b").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def search(lists: DataFrame, sketches: DataFrame, percent: int, partners: int) -> DataFrame:
    """``(a, b, more)``: pairs of different groups in one list that size and sketch leave open.

    Every set reports its ``partners`` nearest; ``more`` marks one that has others.
    Each pair of blocks of a list meets in one place.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = lists.select("key", "id", "component", "block", other.alias("other")).select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("place"), "id", "component")
    rows = placed.join(sketches, "id").select("place", "id", "component", "size", "sketch")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, groups, sizes, sketch in _places(batches):
            order = np.argsort(sizes, kind="stable")
            ids, groups, sizes, sketch = ids[order], groups[order], sizes[order], sketch[order]
            folded = np.ascontiguousarray(np.bitwise_xor.reduce(sketch.reshape(len(sketch), -1, FOLDED_WORDS), axis=1))
            signs = np.unpackbits(folded.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
            reach = np.searchsorted(sizes, sizes * 100 // percent, side="right")
            for start in range(0, len(ids), 256):
                stop = min(start + 256, len(ids))
                near = slice(start, reach[stop - 1])  # larger sets out of reach are skipped as a block
                distance = (signs.shape[1] - signs[start:stop] @ signs[near].T) / 2
                allowed = (100 - percent) * (sizes[start:stop, None] + sizes[None, near])
                may = ((100 + percent) * distance <= allowed) & (groups[start:stop, None] != groups[None, near])
                may &= np.arange(start, near.stop)[None] > np.arange(start, stop)[:, None]
                one, two = np.nonzero(may)
                for part in range(0, len(one), BLOCK_ROWS):  # most pairs that folded sketches leave open differ on whole ones
                    a, b = one[part:part + BLOCK_ROWS], two[part:part + BLOCK_ROWS]
                    distance[a, b] = np.bitwise_count(sketch[start + a] ^ sketch[start + b]).sum(axis=1)
                may[one, two] = (100 + percent) * distance[one, two] <= allowed[one, two]
                more = may.sum(axis=1) > partners
                for row in np.flatnonzero(more):
                    far = np.argsort(np.where(may[row], distance[row], np.inf), kind="stable")[partners:]
                    may[row, far] = False
                one, two = np.nonzero(may)
                if len(one):
                    yield pa.record_batch([pa.array(ids[start + one]), pa.array(ids[start + two]), pa.array(more[one])], names=["a", "b", "more"])

    return (rows.repartition("place").sortWithinPartitions("place")
            .mapInArrow(compared, "a long, b long, more boolean"))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The rows of each place, from batches sorted by it: ids, groups, sizes and sketches."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not len(batch):
            continue
        now = [batch[c].to_numpy() for c in ("place", "id", "component", "size")]
        now.append(batch["sketch"].flatten().to_numpy().reshape(len(batch), -1))
        held = now if held is None else [np.concatenate(x) for x in zip(held, now, strict=True)]
        ends = np.flatnonzero(held[0][1:] != held[0][:-1]) + 1
        for start, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True) if len(ends) else ():
            yield tuple(x[start:end] for x in held[1:])
        held = [x[ends[-1]:] for x in held] if len(ends) else held
    if held is not None:
        yield tuple(held[1:])


def similar_groups(documents: DataFrame, words_per_ngram: int = NGRAM_WORDS, percent: int = MIN_PERCENT,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row.

    Texts are split at ASCII white space after lower-casing A-Z.  Two documents are
    linked when ``100 * common >= percent * union`` of their n-gram sets;
    ``component_id`` is the least id that links lead to.  Null and blank texts have no
    n-grams and no links.  Rows that repeat an id count as one document, with the
    largest of their sets' sizes; a row without an id has no set, links or component.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    named = rows.where(F.col("id").isNotNull())
    lists = Window.partitionBy("key", "whole")
    shared = (index_rows(named, words_per_ngram, percent)
              .withColumns({"pivot": F.min("id").over(lists), "last": F.max("id").over(lists)})
              .where("pivot <> last OR whole <> 0").select("key", "whole", "id", "pivot"))
    shared = stored(shared, "index-lists")
    copies = shared.where("whole <> 0 AND id <> pivot").select("id", F.col("pivot").alias("first")).distinct()
    open_lists = shared.where("whole = 0").join(copies.select("id"), "id", "left_anti").select("key", "id", "pivot")
    links = copies.select(F.col("id").alias("a"), F.col("first").alias("b"))
    pairs = stored(open_lists.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    sketches = stored(set_rows(named, ends_of(pairs), words_per_ngram, whole=False), "sketches").dropDuplicates(["id"])
    links = stored(links.union(linked(pairs, sketches, named, words_per_ngram, percent)), "links")
    groups = stored(components(links), "groups")
    open_lists = different_lists(stored(open_lists.where("id <> pivot").select("key", "id"), "long-lists"))
    partners, more = FIRST_PARTNERS, True
    while more:
        open_lists = stored(several_groups(open_lists, groups), "open-lists")
        found = stored(search(open_lists, sketches, percent, partners), "open-pairs")
        more, partners = not found.where("more").isEmpty(), partners * 8
        links = stored(links.union(linked(found.select("a", "b").distinct(), sketches, named, words_per_ngram, percent)), "links")
        groups = stored(components(links), "groups")
        open_lists = open_lists.select("key", "id")
    sizes = (shared.where("whole <> 0").groupBy("id").agg(F.max(F.col("whole").bitwiseAND(SIZE_BITS)).alias("size"))
             .join(groups, "id", "left").withColumnRenamed("id", "at"))
    return rows.select("id").join(sizes, F.col("id") == F.col("at"), "left").select(
        F.col("id").alias("doc_id"), F.coalesce("size", F.lit(0)).alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
