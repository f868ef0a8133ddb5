"""Sets of word shingles as 64-bit hashes, many texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from payprep.llm.arrays import offsets_of, text_bytes

_MIX, _STEP = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each, and each text's offsets in them.

    Words lie between ASCII white space and are lower-cased in A-Z. A text of
    fewer than ``size`` words has them all as one shingle; one without words
    has none.
    """
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    data = _LOWER[data]
    inside = (data != 32) & ((data < 9) | (data > 13))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    opens[edge] = inside[edge]
    first = np.flatnonzero(opens)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    starts = np.zeros(len(data), np.int64)
    starts[first] = first
    place = (np.arange(len(data)) - np.maximum.accumulate(starts)).astype(np.uint64)
    letters = mix((place + np.uint64(1)) * _STEP + data)
    letters[~inside] = 0
    words = mix(np.add.reduceat(letters, first))
    text = np.searchsorted(offsets, first, side="right") - 1
    counts = np.bincount(text, minlength=n)
    taken = np.minimum(counts, size)
    number = np.arange(len(first)) - offsets_of(counts)[:-1][text]
    begin = np.flatnonzero(number + taken[text] <= counts[text])
    hashes = np.zeros(len(begin), np.uint64)
    for step in range(size):
        live = taken[text[begin]] > step
        hashes[live] = mix(hashes[live] * _STEP + words[begin[live] + step] + np.uint64(step))
    text = text[begin]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[keep], offsets_of(np.bincount(text[keep], minlength=n))
