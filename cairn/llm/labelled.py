"""Labelled rows to learn from, and rows held out for measuring."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A row's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                  per_class: int) -> DataFrame:
    """Up to ``per_class`` texts for each of the labels 0 and 1, as ``text``
    and ``label``.

    Rows are taken in order of a hash of their id from those where ``learn``
    holds. The chosen ids, at most twice ``per_class``, are broadcast, so texts
    never shuffle.
    """
    known = labels.filter(learn).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = [known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for value in (0, 1)]
    ids = chosen[0].union(chosen[1]).distinct()
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")


def logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Coefficients of a weighted logistic regression, the intercept last."""
    x = np.column_stack([features, np.ones(len(features))])
    out, penalty = np.zeros(x.shape[1]), np.diag([1e-3] * features.shape[1] + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ out, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - penalty @ out
        bend = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty
        out = out + np.linalg.solve(bend, slope)
    return out
