"""Words, lines and word n-grams of whole Arrow text columns, as numpy arrays.

A batch of texts is handled as one byte buffer: word borders, 64-bit word
hashes and n-gram hashes come from a fixed number of vectorised passes, so
the cost is per byte and not per Python object.  White space is ASCII
(``\\t\\n\\v\\f\\r`` and space), which makes byte-wise splitting exact for UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked through in groups of about this many bytes; a longer text forms its own group.
GROUP_BYTES = 2 * 1024 * 1024
#: Most texts in a group, however short.
GROUP_ROWS = 1024

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.array([b | 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_WORD_VALUE = np.where(_SPACE, np.uint64(0), _BYTE_VALUE)
_LINE_VALUE = _BYTE_VALUE.copy()
_LINE_VALUE[0x0A] = 0


def groups_by_bytes(batch: pa.RecordBatch, column: str, limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = min(max(start + 1, int(np.searchsorted(ends, done + limit, side="right"))), start + GROUP_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


class Texts:
    """The bytes of a text column and where each text begins; null counts as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
        self.offsets = at - at[0]
        self.bytes = (np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]] if data is not None and at[-1] > at[0]
                      else np.zeros(0, dtype=np.uint8))
        self.n = len(column)

    def lower_ascii(self) -> Texts:
        """Lower-case A-Z in place."""
        self.bytes = _LOWER[self.bytes]
        return self

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def _hashes(self, starts: np.ndarray, begins: np.ndarray, longest: int, value: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span between ``starts``; bytes of value 0 do not count."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        place = np.arange(len(self.bytes)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(longest, _MULTIPLIER)]), dtype=np.uint64)
        terms = value[self.bytes] * power[np.clip(place, 0, longest)]
        return mix(np.add.reduceat(terms, starts))

    def word_bytes(self) -> np.ndarray:
        """Flags of the bytes that are not white space."""
        return ~_SPACE[self.bytes]

    def text_starts(self) -> np.ndarray:
        flags = np.zeros(len(self.bytes) + 1, dtype=bool)
        flags[self.offsets[:-1]] = True
        return flags[:-1]


class Words:
    """Every word of a :class:`Texts`: its text's index, its byte span and its hash."""

    def __init__(self, texts: Texts):
        inside = texts.word_bytes()
        first = texts.text_starts()
        before = np.concatenate([[False], inside[:-1]])[: len(inside)]
        begins = inside & (~before | first)
        after = np.concatenate([inside[1:] & ~first[1:], [False]])[: len(inside)]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.text = np.searchsorted(texts.offsets, self.starts, side="right") - 1
        longest = int((self.ends - self.starts).max()) if len(self.starts) else 0
        self.hashes = texts._hashes(self.starts, begins, longest, _WORD_VALUE)
        self.counts = np.bincount(self.text, minlength=texts.n).astype(np.int64)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that begin an ``n``-word window of one text, and the windows' hashes."""
        m = len(self.hashes) - n + 1
        if m <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.text[:m] == self.text[n - 1:])
        value = self.hashes[at]
        for k in range(1, n):
            value = mix(value * _MULTIPLIER + self.hashes[at + k])
        return at, value


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every ``\\n``-split line that holds a word."""
    if not len(texts.bytes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    begins = texts.text_starts()
    begins[1:] |= texts.bytes[:-1] == 0x0A
    starts = np.flatnonzero(begins)
    longest = int(np.diff(np.concatenate([starts, [len(texts.bytes)]])).max())
    hashes = texts._hashes(starts, begins, longest, _LINE_VALUE)
    has_word = np.add.reduceat(texts.word_bytes().astype(np.int64), starts) > 0
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    return owner[has_word], hashes[has_word]


def repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of all but one of each text's equal values, and of all values that equal another one."""
    key = mix(hashes + mix(owner.astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    later = np.zeros(len(key), dtype=bool)
    later[order[1:]] = same
    shared = later.copy()
    shared[order[:-1]] |= same
    return later, shared
