"""Exact duplicates by content hash, confirmed byte by byte.

Rows are grouped by a 128-bit hash together with the text itself: equal hashes
bring candidates together and comparing the text inside a hash group keeps
colliding ones apart.  Copies collapse before the shuffle, so a text with
millions of copies sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: str) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower())


def duplicate_groups(documents: DataFrame, keep: str = "smallest",
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    The row with the ``smallest`` (or ``largest``) id of each group of equal
    texts is kept.  Rows that repeat one id and text are one document: they count
    separately in ``group_size`` and share their decision.  A row without an id is
    kept only in a group where no row has one.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    choose = F.min if keep == "smallest" else F.max
    text = documents.select(F.col(id_column).alias("doc_id"), folded(text_column).alias("body"))
    rows = text.select("doc_id", "body", F.sha2(F.col("body"), 256).alias("text_sha256"))
    content = F.unhex(F.substring("text_sha256", 1, 32))
    groups = (rows.groupBy(content.alias("content"), "body", "text_sha256")
              .agg(choose("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("text_sha256", "keep_id", "group_size"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return (rows.select("doc_id", "text_sha256").join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"))
