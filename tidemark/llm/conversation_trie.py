"""The prefix trie of conversations: what a cache of shared beginnings would save.

Conversations that begin with the same turns share the nodes of these turns.
Subtree sums come from an Euler tour: an arc enters every node and another one
leaves it, and each arc names the next.  Ranking that list gives the totals of
leaves and savings before every arc; what lies between a node's two arcs is its subtree's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import stored
from .list_ranking import END, running_totals
from .spread_join import spread_join

NODE = ["depth", "a", "b"]


def _dealt(rows: DataFrame, order: list[str], label: str) -> DataFrame:
    """The rows in parts that follow each other in ``order``, numbered by the column ``part``."""
    return stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), label)


def _running(rows: DataFrame, order: str | list[str], combine: Callable[[Column], Column], add: Callable[[Column, Column], Column],
             values: dict[str, Column]) -> DataFrame:
    """Running values within each conversation, which may span many parts.

    Each part's own values are completed by those of earlier parts; only the
    first conversation of a part has any, so these are few enough to broadcast.
    """
    own = Window.partitionBy("part", "conv_id").orderBy(*([order] if isinstance(order, str) else order)).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_{n}": v for n, v in values.items()})
    ends = rows.groupBy("part", "conv_id").agg(*[combine(F.col(f"_{n}")).alias(n) for n in values])
    before = ends.select("part", "conv_id", *[combine(F.col(n)).over(earlier).alias(f"before_{n}") for n in values])
    before = before.where(reduce(Column.__or__, [F.col(f"before_{n}").isNotNull() for n in values]))
    found = rows.withColumns({n: combine(F.col(f"_{n}")).over(own) for n in values}).join(F.broadcast(before), ["part", "conv_id"], "left")
    return found.withColumns({n: F.coalesce(add(F.col(n), F.col(f"before_{n}")), F.col(n)) for n in values}).drop(*[f"before_{n}" for n in values])


def prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, a, b, parent_a, parent_b, cost)``: a row for every turn.

    ``a`` and ``b`` are a 128-bit hash of all turns up to this one, the combined
    hashes of each turn with its place.  ``cost`` is the turn's length in code points.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two"), F.length(text).alias("cost"))
    dealt = _dealt(rows, ["conv_id", "turn", "one", "two"], "turns")
    numbered = _running(dealt, ["turn", "one", "two"], F.sum, Column.__add__, {"depth": F.lit(1).cast("long")})
    hashed = _running(numbered, "depth", F.bit_xor, Column.bitwiseXOR,
                      {"a": F.xxhash64("depth", "one", "two"), "b": F.xxhash64("two", "depth", "one")})
    return hashed.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("_a")).alias("parent_a"),
                         F.col("b").bitwiseXOR(F.col("_b")).alias("parent_b"), "cost")


def _next_siblings(children: DataFrame) -> DataFrame:
    """``(id, parent, parent_conv_id, sibling)``, siblings in the order of ``conv_id``; nodes may have any number of children."""
    dealt = _dealt(children.select("id", "conv_id", "parent", "parent_conv_id"), ["parent", "conv_id"], "siblings")
    row = F.struct("parent", "conv_id", "id")
    starts = dealt.groupBy("part").agg(F.min(row).alias("start"))  # a row per part
    following = starts.select("part", F.lead("start").over(Window.orderBy("part")).alias("later"))
    near = F.lead(row).over(Window.partitionBy("part").orderBy("parent", "conv_id"))
    after = dealt.withColumn("near", near).join(F.broadcast(following), "part", "left").withColumn("after", F.coalesce("near", "later"))
    return after.select("id", "parent", "parent_conv_id", F.when(F.col("after.parent") == F.col("parent"), F.col("after.id")).alias("sibling"))


def _tree(found: DataFrame, ends: DataFrame) -> DataFrame:
    """Every node with its numbers of conversations and children, and the nodes that the tour reaches from it."""
    inner = found.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("cost").cast("long").alias("cost"),
                                     F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"))
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", zero.alias("cost"), F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"))
    nodes = stored(inner.unionByName(root).withColumn("id", F.monotonically_increasing_id()), "nodes")
    children = nodes.where("depth > 0").select("id", "conv_id", (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    families = children.groupBy(*NODE).agg(F.count("*").alias("n_children"), F.min(F.struct("conv_id", "id")).alias("first"))
    parents = stored(nodes.select(*NODE, F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id")).join(families, NODE), "parents")
    siblings = _next_siblings(spread_join(children, parents.drop("first"), NODE, "n_children"))
    own = parents.select(F.col("parent").alias("id"), "n_children", F.col("first.id").alias("child"))
    return stored(nodes.join(siblings, "id", "left").join(own, "id", "left"), "tree")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, with what it and its continuations share.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are ordered by
    ``turn`` (null first), equal ones by a hash of their content.  Null roles and texts are empty.
    ``conversations`` may name further ids (``conv_id``) that have no turns.  Rows without a
    ``conv_id`` are left out; without any conversation there are no nodes.

    A node is named by its smallest conversation and its depth.  Columns: ``conv_id,
    depth, parent_conv_id, n_convs, n_children, n_leaves, n_nodes, saved, ends_sha256``.
    ``n_leaves``, ``n_nodes`` and ``saved`` cover the node's subtree; ``saved`` adds up,
    per node, the code points of its last text for every conversation but one.
    ``ends_sha256`` is the digest of the ids that end exactly here (see :func:`list_digests`).
    """
    found = stored(prefixes(turns), "prefixes")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    last = found.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node"))
    ends = stored(ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col(f"node.{c}"), F.lit(0)).alias(c) for c in NODE]), "ends")
    tree = _tree(found, ends)
    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    arcs = F.array(
        F.struct(enter.alias("id"), F.coalesce(F.col("child") * 2, leave).alias("next"), one.alias("n_nodes"),
                 F.when(F.col("child").isNull(), one).otherwise(none).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("cost")).alias("saved")),
        F.struct(leave.alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(END)).alias("next"), none.alias("n_nodes"),
                 none.alias("n_leaves"), none.alias("saved")))
    sums = ["n_nodes", "n_leaves", "saved"]
    before = running_totals(tree.select("conv_id", "depth", F.explode(arcs).alias("arc")).select("conv_id", "depth", "arc.*"), sums, ["conv_id", "depth"])
    within = before.groupBy(F.expr("id div 2").alias("id")).agg(*[(F.max(c) - F.min(c)).alias(c) for c in sums])
    digests = list_digests(ends.select(*NODE, F.col("conv_id").alias("value")), NODE)
    return tree.join(within, "id").join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), *[sums[k] for k in (1, 0, 2)],
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def list_digests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, sha256)``: the lowercase SHA-256 of each key's values in ascending order, in decimal and joined by commas.

    A key may have any number of values: they are joined to stretches in many tasks,
    and one task then runs over a key's stretches without holding them.  Keys and values are whole numbers.
    """
    names = [*keys, "first", "listed"]

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            at, value = list(zip(*[batch[k].to_pylist() for k in keys], strict=True)), batch["value"].to_pylist()
            starts = [0, *[i for i in range(1, len(at)) if at[i] != at[i - 1]], len(at)]
            spans = list(zip(starts, starts[1:], strict=False))
            yield pa.record_batch([*[pa.array([at[i][k] for i, _ in spans]) for k in range(len(keys))], pa.array([value[i] for i, _ in spans]),
                                   pa.array([",".join(map(str, value[i:j])) for i, j in spans])], names=names)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *now, text in zip(*[batch[c].to_pylist() for c in (*keys, "listed")], strict=True):
                if now == key:
                    state.update(b",")
                else:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = now, hashlib.sha256()
                state.update(text.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], names=[*keys, "sha256"])
        if key is not None:
            yield pa.record_batch([pa.array([x]) for x in (*key, state.hexdigest())], names=[*keys, "sha256"])

    types = ", ".join(f"{k} long" for k in keys)
    listed = (rows.repartitionByRange(*keys, "value").sortWithinPartitions(*keys, "value")
              .mapInArrow(stretches, f"{types}, first long, listed string"))
    return listed.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(digests, f"{types}, sha256 string")
