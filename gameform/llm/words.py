"""Word positions and 64-bit word hashes of many texts at once, on the UTF-8 bytes of an Arrow string column.

A word is a maximal run of bytes of one class. The hash of a word is a polynomial in its bytes, read off one running
sum over the whole buffer, so no Python code runs per word. Texts are handled in slices of bounded size; a text
longer than a slice is one slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_space = np.zeros(256, bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words parted by ASCII white space.
NOT_SPACE = ~_space
#: Bytes of words of lower-case ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Words of some consecutive texts: ``first[i]:first[i + 1]`` are the words of the i-th text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, _INVERSE):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = (tables[0], tables[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = word_bytes[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    closes = inside[:n] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def text_words(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray, lower: bool = True) -> Iterator[Words]:
    """Words of every text in order, in slices of consecutive texts; a null text has none. ``lower`` folds A-Z."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1] if len(chunk) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        i = 0
        while i < len(chunk):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
            data = raw[offsets[i] : offsets[j]]
            yield _words(LOWER[data] if lower else data, offsets[i : j + 1] - offsets[i], word_bytes)
            i = j


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, and where each text's runs begin (one entry more than texts)."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], counts)
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        h = mix(h * np.uint64(_BASE) + words.hashes[at + k])
    return h, bounds


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct run hashes of each text; a text of fewer words has its whole sequence as its one run."""
    h, bounds = shingles(words, size)
    for i in range(len(words.first) - 1):
        if bounds[i] < bounds[i + 1]:
            yield np.unique(h[bounds[i] : bounds[i + 1]])
        else:
            whole = np.zeros(min(1, int(words.first[i + 1] - words.first[i])), np.uint64)
            for w in words.hashes[words.first[i] : words.first[i + 1]]:
                whole = mix(whole * np.uint64(_BASE) + w)
            yield whole
