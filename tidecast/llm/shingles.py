"""Hashes of words and word shingles of one text, computed on whole arrays."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 2**64)
# A random value for each byte; A-Z draw those of a-z.
_VALUES = np.random.default_rng(7_919).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64, kept for the next text."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(1 << max(16, (size - 1).bit_length()), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:size]


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def word_bounds(raw: np.ndarray, separates: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text's bytes start and end; ``separates`` says which bytes are
    in no word, by default ASCII white space."""
    outside = np.ones(len(raw) + 2, bool)
    outside[1:-1] = separates[raw]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    return edges[::2], edges[1::2]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``values``, in the same time for long and short ones."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    h = (sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(values))[starts]
    return (h ^ (h >> np.uint64(29))) * MIX


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same for A-Z and a-z."""
    return range_hashes(_VALUES[raw], starts, ends)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring hashes."""
    out = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for j in range(width):
        out = (out ^ (out >> np.uint64(31))) * MIX + hashes[j : j + len(out)]
    out ^= out >> np.uint64(32)
    return out * MIX


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in order; a plain sort is faster than ``numpy.unique`` here."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes


def shingles(text: str, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words as sorted 64-bit hashes.

    A-Z count as lower case. A text of fewer words is one shingle; a text without words
    has none.
    """
    raw = text_bytes(text)
    starts, ends = word_bounds(raw)
    if not len(starts):
        return np.empty(0, np.uint64)
    return distinct(windows(word_hashes(raw, starts, ends), min(width, len(starts))))
