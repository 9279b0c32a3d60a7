"""Pipe-delimited quote messages: ``header|subject|tag|value|tag|value...``.

Decoding stays in Spark's higher-order array functions: the tokens are split
once, tags and values are picked by position, and each named tag takes the
value of its last pair.  An unpaired last token is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feed tag number -> column name, for the quote snapshot.
TAG_NAMES = {
    "0": "Symbol", "1": "bid", "2": "ask", "3": "last", "16": "bidvol", "17": "volume",
    "19": "askvol", "21": "name", "30": "t30", "31": "pclose", "32": "low", "33": "timestamp",
    "37": "high", "127": "close", "133": "open",
}


def decode_pairs(message) -> F.Column:
    """The message's (tag, value) pairs after the header and subject, in order."""
    tokens = F.split(message, r"\|", -1)
    n = F.size(tokens)
    tags = F.filter(tokens, lambda x, i: (i >= 2) & (i % 2 == 0) & (i + 1 < n))
    values = F.filter(tokens, lambda x, i: (i >= 3) & (i % 2 == 1))
    return F.arrays_zip(tags.alias("tag"), values.alias("value"))


def tag_value(pairs: F.Column, tag: str) -> F.Column:
    """The value of the last pair with this tag, null when there is none."""
    matches = F.filter(pairs, lambda p: p["tag"] == F.lit(tag))
    return F.try_element_at(matches, F.lit(-1))["value"]


def tagged_message_decode(messages: DataFrame, tag_names: dict[str, str] | None = None,
                          keep: tuple[str, ...] = ("seq",), with_tags: bool = False) -> DataFrame:
    """One row per message: kept columns, header, subject and one text column per named tag.

    ``with_tags`` adds ``tags``, the tag numbers the message carries, so a
    completeness test is one expression over one array instead of a null
    test per tag column (which the optimizer would inline into as many
    copies of the decoding).
    """
    names = tag_names or TAG_NAMES
    tokens = F.split(F.col("message"), r"\|", -1)
    with_pairs = messages.select(
        *keep,
        F.get(tokens, 0).alias("header"),
        F.get(tokens, 1).alias("subject"),
        decode_pairs(F.col("message")).alias("__pairs"),
    )
    tags = [F.transform(F.col("__pairs"), lambda p: p["tag"]).alias("tags")] if with_tags else []
    return with_pairs.select(
        *keep, "header", "subject",
        *[tag_value(F.col("__pairs"), tag).alias(name) for tag, name in names.items()],
        *tags,
    )
