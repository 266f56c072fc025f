"""One-bit codes of rotated vectors, with bounds on the inner products they estimate.

A vector is rotated and written as a sum of sign vectors: the signs of what is
left so far, times their alignment with it. Four such codes take four bits a
component and leave about an eighth of the length. A query, rotated alike and
rounded to 64 steps, meets the codes by counting common bits. What rounding and
codes leave out is bounded by the product of the lengths (Cauchy-Schwarz), so
the true inner product surely lies in the interval returned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEVELS, QUERY_BITS = 4, 6


class Codes(NamedTuple):
    """``signs`` (row, level, word), ``alignment`` (row, level), and the lengths
    of the coded part and of the rest, (row, 2)."""

    signs: np.ndarray
    alignment: np.ndarray
    lengths: np.ndarray

    def at(self, rows: np.ndarray) -> Codes:
        return Codes(*(part[rows] for part in self))


def words(dims: int) -> int:
    return -(-dims // 64)


def rotation(dims: int, seed: int = 1) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags (row, component) as 64-bit words, the last one filled up with zeros."""
    out = np.zeros((len(flags), 8 * words(flags.shape[1])), np.uint8)
    found = np.packbits(flags, axis=1, bitorder="little")
    out[:, :found.shape[1]] = found
    return out.view(np.uint64)


def encode(rotated: np.ndarray) -> Codes:
    rest, signs, alignment = rotated.astype(np.float64), [], []
    for _ in range(LEVELS):
        positive = rest >= 0
        weight = np.abs(rest).mean(axis=1)
        rest = rest - np.where(positive, weight[:, None], -weight[:, None])
        signs.append(_bits(positive))
        alignment.append(weight)
    lengths = np.stack([np.linalg.norm(rotated - rest, axis=1), np.linalg.norm(rest, axis=1)], axis=1)
    return Codes(np.stack(signs, axis=1), np.stack(alignment, axis=1), lengths)


def bounds(queries: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of each rotated query with each coded vector."""
    least = queries.min(axis=1, keepdims=True)
    step = np.maximum(queries.max(axis=1, keepdims=True) - least, 1e-300) / ((1 << QUERY_BITS) - 1)
    steps = np.rint((queries - least) / step).astype(np.uint8)
    rounded = least + step * steps
    planes = [_bits((steps >> b) & 1) for b in range(QUERY_BITS)]
    estimate = np.zeros((len(queries), len(codes.signs)))
    for level in range(LEVELS):
        signs = codes.signs[:, level]
        common = np.zeros(estimate.shape, np.int32)
        for b, plane in enumerate(planes):
            for word in range(signs.shape[1]):
                common += np.bitwise_count(plane[:, word, None] & signs[:, word]).astype(np.int32) << b
        positive = np.bitwise_count(signs).sum(axis=1, dtype=np.int64)
        estimate += codes.alignment[:, level] * (
            2 * (step * common + least * positive) - rounded.sum(axis=1, keepdims=True))
    length = np.linalg.norm(queries, axis=1, keepdims=True)
    coded, rest = codes.lengths.T
    # The last term covers the rounding of doubles.
    slack = (length * rest + np.linalg.norm(queries - rounded, axis=1, keepdims=True) * coded
             + 1e-9 * length * (coded + rest))
    return estimate - slack, estimate + slack
