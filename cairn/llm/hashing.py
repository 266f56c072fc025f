"""Polynomial hashes of byte ranges, words and word shingles, in numpy.

Arithmetic is modulo 2**64, so the hash of any range comes from two prefix
sums and the inverse power of its start.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORD_BASE = 0xD6E8FEB86659FD93


@lru_cache(maxsize=3)
def _powers(base: int, exponent: int) -> np.ndarray:
    steps = np.full(1 << exponent, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    return _powers(base, max(21, int(n).bit_length()))[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums of ``(byte + 1) * BASE**position``, one more than bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; equal ranges have equal hashes anywhere."""
    return (prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts]


def lowered(data: np.ndarray) -> np.ndarray:
    """ASCII capitals made small; every other byte stays."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``width`` words.

    Words are runs without ASCII white space, ASCII capitals made small. A text
    of fewer words gives one shingle, a text without words or null none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    text_ends = np.cumsum(lengths + 1)
    data = lowered(np.frombuffer(b" ".join(raw) + b" ", np.uint8))
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).astype(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    words = mixed(range_hashes(prefix_hashes(data), starts, ends))
    bounds = np.searchsorted(starts, np.concatenate(([0], text_ends)))
    rolled = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(powers(WORD_BASE, width)):
        rolled[: max(0, len(words) - k)] += words[k:] * factor
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            short = (words[a:b] * powers(WORD_BASE, b - a)).sum(dtype=np.uint64)
            sets.append(mixed(np.array([short + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
