"""The prefix trie and list ranking against plain Python, on made-up conversations and lists."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidemark.llm import conversation_trie, list_ranking, spread_join

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """Every node's columns by (smallest conversation, depth)."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    result = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        result[min(ids), len(node)] = (min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), len(below), saved,
                                       hashlib.sha256(ends.encode()).hexdigest())
    return result


def _conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations: half begin with the same turn, some are equal, some have no turns and one is long."""
    draw = random.Random(seed)
    found = {}
    for c in range(-3, n):
        turns = [("user", "hello")] if c % 2 else []
        turns += [(draw.choice(["user", "", "bot"]), draw.choice(["", "é", "yes", "no no"])) for _ in range(draw.randint(0, 4))]
        found[c] = turns if c % 7 else found.get(c - 7, [])
    return found | {n: [("user", "again")] * 150}


@pytest.mark.parametrize("small", [False, True])
def test_trie_matches_plain_python(spark, monkeypatch, small):
    if small:  # many pieces, rounds and frequent keys
        monkeypatch.setattr(list_ranking, "LAST_ROWS", 3)
        monkeypatch.setattr(spread_join, "FREQUENT_KEYS", 20)
    talks = _conversations(4, 250)
    rows = [(c, t, role or None, text or None) for c, turns in talks.items() for t, (role, text) in enumerate(turns, 5)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = conversation_trie.prefix_trie(turns, ids).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.n_nodes, r.saved, r.ends_sha256) for r in found}
    assert got == _plain(talks) and len(found) == len(got)


def test_turns_without_number_come_first_and_repeated_rows_count(spark):
    rows = [(1, None, "a", "x"), (1, 0, "a", "y"), (2, 3, "a", "x"), (2, 3, "a", "x"), (3, 1, "a", "x"), (3, 2, "a", "y")]
    got = {(r.conv_id, r.depth): r.n_convs for r in conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0): 3, (1, 1): 3, (1, 2): 2, (2, 2): 1}


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5000])
def test_running_totals_do_not_depend_on_where_rows_lie(spark, monkeypatch, size):
    monkeypatch.setattr(list_ranking, "LAST_ROWS", 100)
    order = random.Random(size).sample(range(10 * size), size)
    rows = [(a, b, a % 5) for a, b in zip(order, [*order[1:], list_ranking.END], strict=True)]
    got = {r.id: r.w for r in list_ranking.running_totals(spark.createDataFrame(rows, "id long, next long, w long"), ["w"], ["id"]).collect()}
    want, total = {}, 0
    for a in order:
        want[a] = total
        total += a % 5
    assert got == want


def test_digests_of_long_lists(spark):
    values = [(1, v) for v in range(25_000)] + [(2, 5), (-1, -7), (-1, 12)]
    rows = spark.createDataFrame(random.Random(1).sample(values, len(values)), "k long, value long")
    want = {k: hashlib.sha256(",".join(str(v) for v in sorted(v for key, v in values if key == k)).encode()).hexdigest() for k in (1, 2, -1)}
    assert {r.k: r.sha256 for r in conversation_trie.list_digests(rows, ["k"]).collect()} == want
