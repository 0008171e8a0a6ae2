"""Hashed words of whole texts, for kernels that run on Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Every word becomes one 64-bit hash,
so later steps (shingles, word features) work on integer arrays only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # bytes hashed at a time; bounds the memory of the kernels

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset at which each row begins (and the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and the index of each row's first word (and the end)."""
    data, offsets = text_bytes(column)
    hashes, begins = [], []
    at, end = int(offsets[0]), int(offsets[-1])
    rows = offsets[:-1]
    while at < end:
        stop = min(at + SLICE_BYTES, end)
        while stop < end and not _SPACE[data[stop]]:  # a slice never ends inside a word
            spaces = np.flatnonzero(_SPACE[data[stop:stop + 1024]])
            stop = min(stop + (int(spaces[0]) if len(spaces) else 1024), end)
        part = data[at:stop]
        word = ~_SPACE[part]
        cuts = rows[np.searchsorted(rows, at):np.searchsorted(rows, stop)] - at
        starts = word.copy()
        starts[1:] &= ~word[:-1]
        starts[cuts] = word[cuts]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        before = cuts[cuts > 0] - 1
        ends[before] = word[before]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends)
        if len(first):
            room = max(len(part), 2 * SLICE_BYTES)  # one table of powers serves nearly all slices
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[part] * _powers(_BASE, room)[:len(part)], out=sums[1:])
            hashes.append(mix((sums[last + 1] - sums[first]) * _powers(_BASE_INVERSE, room)[first]))
            begins.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for j, factor in enumerate(factors):
        runs += words[j:j + n] * factor
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def row_groups(column: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of consecutive groups with about ``size`` bytes of text; a longer text stands alone."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, min(stop, len(column)) - at
        at = stop
