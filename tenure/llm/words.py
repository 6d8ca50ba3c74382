"""Vectorised word and shingle hashes over Arrow string columns.

Words are maximal runs of bytes other than space and the five control characters
from tab to carriage return, with A-Z lowered.  Every word becomes a 64-bit hash, so
documents of any length are compared and counted as integer arrays, without one Python
object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.full(count, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(_BASE, -1, 2**64)
_LOW, _LOW_INVERSE = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets that part them; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the index of its first word (with a final bound)."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # a word that runs over the border of two texts is two words
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    return starts, ends, np.searchsorted(starts, offsets, side="left")


class ByteSums:
    """Running sums over bytes from which the 64-bit hash of any span follows at once; A-Z count as a-z if ``fold``."""

    def __init__(self, data: np.ndarray, fold: bool = True):
        values = _FOLDED_VALUE if fold else _BYTE_VALUE
        blocks = len(data) // _BLOCK + 1
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        high = _powers(pow(_BASE, _BLOCK, 2**64), blocks)
        self.high_inverse = _powers(pow(_INVERSE, _BLOCK, 2**64), blocks)
        for k in range(blocks):
            part = values[data[k * _BLOCK:(k + 1) * _BLOCK]]
            self.sums[k * _BLOCK + 1:k * _BLOCK + 1 + len(part)] = part * _LOW[:len(part)] * high[k]
        np.cumsum(self.sums, out=self.sums)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _LOW_INVERSE[starts % _BLOCK]
                   * self.high_inverse[starts // _BLOCK])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts end to end, and for each text the index of its first word."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    return ByteSums(data).hashes(starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words within each text, and the texts' bounds in them.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], n)
    ends = np.repeat(first[1:], n)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        here = at + k
        inside = here < ends
        word = words[np.minimum(here, max(len(words) - 1, 0))] if len(words) else total
        total = np.where(inside, mix(total + word + np.uint64(k + 1)), total)
    return total, bounds
