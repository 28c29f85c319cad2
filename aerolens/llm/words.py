"""Vectorised word splitting and hashing for Arrow batches of texts.

Texts are handled as UTF-8 bytes. A 256-entry translation table turns every
separator into a blank, so one pass of numpy over a slice of about a megabyte
finds and hashes all its words; memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Words are runs of digits, letters a-z and non-ASCII characters; A-Z count as a-z.
LETTER_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
#: Like LETTER_WORDS, but digits separate words.
PURE_WORDS = bytes(32 if 48 <= c <= 57 else LETTER_WORDS[c] for c in range(256))
#: Words are runs of anything but blank, tab, line feed, vertical tab, form feed and return.
BLANK_WORDS = bytes(32 if c == 32 or 9 <= c <= 13 else c for c in range(256))

_RNG = np.random.default_rng(20240229)
_CHAR = _RNG.integers(1, 2**64, 256, dtype=np.uint64)
_STEP = np.multiply.accumulate(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_LEAP = np.multiply.accumulate(np.full(1 << 16, 0xD1342543DE82EF95, np.uint64))


class Words(NamedTuple):
    """Words of several texts: the text each stands in, its hash, each text's word count, and the words' bytes."""

    doc: np.ndarray
    hash: np.ndarray
    per_doc: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the non-empty byte ranges ``data[start:end]``, which must not overlap."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    chars = data[place + np.repeat(start, size)]
    return mix(np.add.reduceat(_CHAR[chars] * _STEP[place & 0xFFFF] * _LEAP[(place >> 16) & 0xFFFF], first))


def split_words(texts: list[bytes], table: bytes = LETTER_WORDS) -> Words:
    """Find and hash all words of ``texts``, with separators given by ``table``."""
    data = np.frombuffer(b" ".join(texts).translate(table) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff((data != 32).view(np.int8), prepend=0))
    start, end = edges[::2], edges[1::2]
    bounds = np.cumsum([len(t) + 1 for t in texts])
    doc = np.searchsorted(bounds, start, "right")
    return Words(doc, spans_hash(data, start, end), np.bincount(doc, minlength=len(texts)), data, start, end)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of ``n`` words within one text, in order of position."""
    count = max(len(words.doc) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = mix(total + words.hash[k : k + count])
    inside = words.doc[:count] == words.doc[n - 1 : n - 1 + count]
    return np.flatnonzero(inside), total[inside]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into slices of about ``max_bytes`` of text; null texts count as empty.

    A text longer than ``max_bytes`` gets a slice of its own and is kept whole.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    lo = 0
    while lo < len(texts):
        done = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield batch.slice(lo, hi - lo), [t or b"" for t in texts.slice(lo, hi - lo).to_pylist()]
        lo = hi
