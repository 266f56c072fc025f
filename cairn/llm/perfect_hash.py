"""Minimal perfect hash of distinct 128-bit keys, built and probed in numpy.

Each level hashes the keys left into twice as many bits and settles those that
land alone; the others go on to the next level. A key's number is the count of
set bits before its own. It takes about three to four bits a key. Other keys get
some number too, or none, so the caller keeps a fingerprint for each number.
"""

from __future__ import annotations

import numpy as np

from cairn.llm.hashing import mixed

U = np.uint64


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return mixed(high + mixed(low + U(level + 1))) % U(size)


def build(high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """The levels, as 64-bit words, for keys given as two halves of unsigned 64 bits."""
    levels = []
    while len(high):
        size = 64 * (len(high) // 32 + 1)
        places = _places(high, low, len(levels), size)
        alone = np.bincount(places.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        again = ~alone[places]
        high, low = high[again], low[again]
    return levels


def number(levels: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Each key's number from 0, -1 for some keys that were not built in."""
    out = np.full(len(high), -1, np.int64)
    left, before = np.arange(len(high)), 0
    for level, words in enumerate(levels):
        places = _places(high[left], low[left], level, 64 * len(words))
        word, bit = words[places >> U(6)], U(1) << (places & U(63))
        ends = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        here = (word & bit) != 0
        rank = ends[places >> U(6)] - np.bitwise_count(word & ~(bit - U(1)))
        out[left[here]] = before + rank[here]
        left, before = left[~here], before + int(ends[-1])
    return out
