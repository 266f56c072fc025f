"""Embedding vectors as whole numbers, for exact distances and inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Larger components would let a squared distance of 64 of them outgrow a long.
LARGEST = float(1 << 19)
SCALE = 256


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are numbers below ``LARGEST`` in size."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)), F.lit(False))


def whole(vector: str) -> Column:
    """Each component x as the integer floor(256 * x)."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("int"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of integer lists as rows of ``width``, shorter lists filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int32)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with the rows of ``b``.

    Doubles, which multiply faster, hold them exactly while no sum can reach 2**53.
    """
    peak = [int(np.abs(m).max(initial=0)) for m in (a, b)]
    kind = np.float64 if peak[0] * peak[1] * a.shape[1] < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    rows = np.ascontiguousarray(rows)
    width = rows.strides[0] if rows.size else 0
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def unpacked(column: pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    """The matrix whose rows ``packed`` made the values of ``column``."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)
