"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are encoded in Arrow batches and only lengths come back.  Long texts are
cut where the vocabulary's own splitting always cuts (before a single blank
between two non-blank characters), so the pieces' lengths add up exactly, and
pieces are encoded in batches of about the same number of characters.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import groups_by_bytes

#: Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 64 * 1024

#: Pieces that hold no such place for this many characters go to the slower of two encoders, which takes any length.
MOST_CHARS = 4 * PIECE_CHARS
#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SAFE = re.compile(r"(?<=\S)[ \n](?=\S)")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others as characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Token ids of texts; special strings inside a text become their own ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        if described["model"]["type"] != "BPE" or (described["pre_tokenizer"] or {}).get("type") != "ByteLevel" or described["normalizer"]:
            raise ValueError(f"{path} does not describe a plain byte-level BPE vocabulary")
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        of = _byte_of_character()
        ranks = {bytes(of[c] for c in token): n for token, n in described["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._path, self._any_length = path, None
        self._special = re.compile("|".join(map(re.escape, special))) if special else None

    def encode(self, text: str) -> list[int]:
        if len(text) > MOST_CHARS:
            if self._any_length is None:
                self._any_length = tokenizers.Tokenizer.from_file(self._path)
                self._any_length.no_truncation()
                self._any_length.no_padding()
            return self._any_length.encode(text, add_special_tokens=False).ids
        if self._special and self._special.search(text):
            return self._encoding.encode(text, allowed_special="all")
        return self._encoding.encode_ordinary(text)

    def lengths(self, texts: Sequence[str]) -> list[int]:
        """The number of tokens of every text of a batch."""
        return [len(self.encode(text)) for text in texts]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``tokenizers`` JSON file, read once per Python worker."""
    return Tokenizer(path)


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text into pieces of ``size`` characters or more whose tokens join to the text's own."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def piece_batches(texts: list[str | None], size: int = PIECE_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The pieces of all texts with their text's place, in batches of ``size`` characters or one piece more."""
    batch, held = [], 0
    for place, text in enumerate(texts):
        for piece in safe_pieces(text or "", size):
            batch.append((place, piece))
            held += len(piece)
            if held >= size:
                yield batch
                batch, held = [], 0
    if batch:
        yield batch


def token_ids(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    """All token ids of a text; null has none."""
    pieces = [np.array(tokenizer.encode(piece), dtype=np.uint32) for piece in safe_pieces(text or "")]
    return pieces[0] if len(pieces) == 1 else np.concatenate(pieces)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row.

    No begin, end or padding tokens are added.  Null and empty texts have 0
    bytes and 0 tokens.  ``tokenizer_path`` must be readable on every executor.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for group in groups_by_bytes(batch, "text"):
                counts = np.zeros(len(group), dtype=np.int64)
                for pieces in piece_batches(group["text"].to_pylist()):
                    places, texts = zip(*pieces, strict=True)
                    np.add.at(counts, list(places), tokenizer.lengths(texts))
                yield pa.record_batch([group["id"], group["n_bytes"], pa.array(counts)],
                                      names=["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema[id_column].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return (documents.select(F.col(id_column).alias("id"), size.alias("n_bytes"), F.col(text_column).alias("text"))
            .mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
