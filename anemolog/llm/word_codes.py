"""Stable 64-bit codes of words and word runs, computed for a whole text at a time."""

from __future__ import annotations

import numpy as np


def random_odd(seed: int, size: int, kind: type) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, np.iinfo(kind).max, size, kind) | kind(1)


_BYTE, _PLACE, _ORDER, _MIX = (random_odd(seed, size, np.uint64) for seed, size in ((1, 256), (2, 4096), (3, 64), (4, 2)))
_BYTE[[9, 10, 11, 12, 13, 32]] = 0


def word_codes(text: bytes) -> np.ndarray:
    """64-bit code of every word of a text in UTF-8, A-Z taken as a-z; the same on every machine."""
    chars = np.frombuffer(text.lower(), np.uint8)
    inside = _BYTE[chars] != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    chars = chars[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(chars)) - np.repeat(starts, np.diff(np.append(starts, len(chars))))
    factors = _PLACE[place & 4095]
    if place.max() > 4095:
        # Very long words: every further stretch of 4096 bytes has factors of its own.
        stretch = (place >> 12).astype(np.uint64) * _MIX[0]
        factors = factors * ((stretch ^ stretch >> np.uint64(31)) << np.uint64(1) | np.uint64(1))
    codes = np.add.reduceat(_BYTE[chars] * factors, starts)
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX[0]
    return codes ^ (codes >> np.uint64(29))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct codes of all runs of ``words`` words; a shorter text is one run."""
    codes = word_codes(text)
    if not len(codes):
        return codes
    size = min(words, len(codes))
    runs = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        runs += codes[k:k + len(runs)] * _ORDER[k % 64]
    runs = (runs ^ (runs >> np.uint64(31))) * _MIX[1]
    return np.unique(runs ^ (runs >> np.uint64(32)))
