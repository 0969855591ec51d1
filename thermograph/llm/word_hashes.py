"""Hashes of words and word shingles for whole Arrow batches of texts, in NumPy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z. A word's hash is a
polynomial over its bytes, taken from one running sum over the batch, so the
cost is a few array passes and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 250_000
SEPARATORS = (0x20, *range(0x09, 0x0E))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@cache
def _is_word_byte() -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[list(SEPARATORS)] = False
    return inside


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice of ``values``, one value per byte, from one running sum over all of them."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _running_powers(_BASE, len(values))[:-1], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _running_powers(_BASE_INVERSE, len(values))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


_powers: dict[int, np.ndarray] = {}


def _running_powers(base: np.uint64, length: int) -> np.ndarray:
    """base**0 .. base**length modulo 2**64, kept for later slices."""
    known = _powers.get(int(base))
    if known is None or len(known) <= length:
        known = np.full(max(length, SLICE_BYTES) + 1, base, dtype=np.uint64)
        known[0] = 1
        _powers[int(base)] = np.cumprod(known, dtype=np.uint64)
    return _powers[int(base)][:length + 1]


def utf8_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes and the offsets of each text in them, a slice of texts at a time.

    A null counts as an empty text. A text longer than a slice makes up a slice of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    # Workers live on between batches; what Arrow has freed goes back to the system.
    pa.default_memory_pool().release_unused()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and for each text the position of its first word (one more at the end)."""
    inside = _is_word_byte()[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return slice_hashes(_byte_values()[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``width`` words.

    A text with fewer words has its whole sequence as one shingle, a text without words none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    factors |= np.uint64(1)
    for data, offsets in utf8_slices(texts):
        words, firsts = word_hashes(data, offsets)
        windows = max(len(words) - width + 1, 0)
        shingles = np.zeros(windows, dtype=np.uint64)
        for k in range(width):
            shingles += words[k:k + windows] * factors[k]
        shingles = mix(shingles)
        for first, end in zip(firsts[:-1], firsts[1:]):
            if end - first >= width:
                yield np.unique(shingles[first:end - width + 1])
            elif end > first:
                few = words[first:end]
                yield mix((few * factors[:len(few)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(few)))
            else:
                yield words[:0]
