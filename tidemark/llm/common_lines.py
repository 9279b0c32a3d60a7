"""Removal of lines that many documents share, such as menus, notices and footers.

Lines are compared by a 128-bit hash of their stripped, lower-cased text.  The
documents of every hash are counted over the whole corpus; then each document
learns the positions of its common lines and is put together again from the
others.  Only hashes travel for the counts; texts move once, to meet the
positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored
from .exact_duplicates import folded
from .spread_join import spread_join

#: Code points of a line's stripped text from which on it is looked at.
MIN_LINE_CHARS = 20
#: Documents with a line from which on it counts as common.
MIN_DOCUMENTS = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _line_keys(text: str, min_chars: int) -> Column:
    """The hash of every line of a text, null for lines that are too short."""
    def key(line: Column) -> Column:
        return F.when(F.length(line) >= min_chars, F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")))

    stripped = F.transform(F.split(folded(text), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(stripped, key)


def _without(lines: Column, dropped: Column) -> Column:
    """The lines at all other positions, joined again."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")


def drop_common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_LINE_CHARS,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for every row, with common lines removed from ``text``.

    Lines end at ``\\n`` and are compared without white space at their ends and
    with A-Z lower-cased.  A line of at least ``min_chars`` code points that is in
    at least ``min_documents`` documents stays only in the one with the largest id,
    there as often as it occurs.  Null and empty texts are one empty line.  Rows that repeat an
    id count as one document; rows without an id count for no line and lose none.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                            F.xxhash64(F.col(text_column)).alias("copy"))
    lines = stored(rows.where("doc_id IS NOT NULL").select("doc_id", "copy", F.posexplode(_line_keys("text", min_chars)).alias("line", "key"))
                   .where("key IS NOT NULL").select("doc_id", "copy", "line", "key.*"), "lines")
    common = stored(lines.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"), F.count("*").alias("lines"))
                    .where(F.col("documents") >= min_documents).drop("documents"), "common-lines")
    dropped = (spread_join(lines, common, ["a", "b"], "lines").where("doc_id <> last")
               .groupBy("doc_id", "copy").agg(F.collect_set("line").alias("dropped")))
    # Lambda variables hold the split text, so that it is split once and not once per line.
    cleaned = F.get(F.transform(F.array(F.split("text", "\n")), lambda parts: _without(parts, F.col("dropped"))), 0)
    return rows.join(dropped, ["doc_id", "copy"], "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(cleaned).alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
