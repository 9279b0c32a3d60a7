"""Joining rows to a table with one row per key when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most keys that are broadcast; each of the others has at most this share of the rows to one.
FREQUENT_KEYS = 20_000


def spread_join(rows: DataFrame, table: DataFrame, keys: list[str], matches: str) -> DataFrame:
    """``rows`` joined to ``table`` on ``keys``; rows without a partner are left out.

    ``table`` has one row per key and its column ``matches`` says how many of the
    rows carry that key.  Keys of more than ``1 / FREQUENT_KEYS`` of all matches
    number at most ``FREQUENT_KEYS``, so they are broadcast and their rows stay
    where they are; only rows of rarer keys are shuffled.  Both inputs should be
    stored tables, as they are read more than once.
    """
    total = table.agg(F.sum(matches)).first()[0] or 0
    many = F.col(matches) > max(total // FREQUENT_KEYS, 1)
    frequent = F.broadcast(table.where(many).drop(matches))
    rare = rows.join(F.broadcast(table.where(many).select(*keys)), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(rare.join(table.where(~many).drop(matches), keys))
