"""Sort suffixes by hash-compared merges.

Two suffixes are compared by their longest common extension, found by binary
search over hashes of ranges of 32, 16, 8, 4, 2 and 1 bytes; the byte behind it
decides. Equality found by hashes is verified on the bytes.
"""

from __future__ import annotations

import numpy as np

from cairn.llm.hashing import prefix_hashes, range_hashes

STEPS = (32, 16, 8, 4, 2, 1)
LONGEST = sum(STEPS)


class Suffixes:
    """Suffixes of ``data`` that count as equal after ``length`` equal bytes."""

    def __init__(self, data: np.ndarray, length: int):
        if length > LONGEST:
            raise ValueError(f"length must be at most {LONGEST}")
        self.length = length
        self.data = np.concatenate([data, np.zeros(LONGEST + 1, np.uint8)])
        prefix, at = prefix_hashes(self.data), np.arange(len(data) + LONGEST + 1)
        self.ranges = [range_hashes(prefix, at[:-k], at[k:]) for k in STEPS]

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of each pair, at most ``LONGEST``."""
        common = np.zeros(len(a), np.int64)
        for step, hashes in zip(STEPS, self.ranges):
            common += step * (hashes[a + common] == hashes[b + common])
        return common

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether ``a`` sorts before ``b``, or is equal where that counts."""
        common = self.extension(a, b)
        return np.where(common >= self.length, or_equal, self.data[a + common] < self.data[b + common])

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of ``starts`` within each group; ``group`` must be ascending.

        All runs of one width are merged at once: an element's new place is its
        place in its run plus its rank in the run beside it.
        """
        order = np.arange(len(starts))
        if not len(starts):
            return order
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[first, len(group)])
        base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
        local, width = order - base, 1
        active = np.flatnonzero(size > 1)
        while len(active):
            place, begin, total = local[active], base[active], size[active]
            run = place // width
            low = np.minimum((run ^ 1) * width, total)
            start, high = low.copy(), np.minimum(low + width, total)
            own, later = starts[order[active]], (run & 1).astype(bool)
            while (low < high).any():
                middle = (low + high) // 2
                other = starts[order[np.minimum(begin + middle, len(order) - 1)]]
                right = self.before(other, own, later) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right, high, np.minimum(middle, high))
            target = begin + (run & ~1) * width + (place - run * width) + (low - start)
            merged = order.copy()
            merged[target] = order[active]
            order, width = merged, 2 * width
            active = active[total > width]
        return order

    def same_as_previous(self, starts: np.ndarray) -> np.ndarray:
        """Whether each suffix equals the one before it, verified on the bytes."""
        same = np.zeros(len(starts), bool)
        if len(starts) > 1:
            same[1:] = self.extension(starts[1:], starts[:-1]) >= self.length
        at = np.flatnonzero(same)
        for k in range(self.length):
            same[at] &= self.data[starts[at] + k] == self.data[starts[at - 1] + k]
        return same
