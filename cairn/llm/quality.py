"""Score texts for quality with gradient-boosted trees over their statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.batches import by_text_size
from cairn.llm.labelled import fold, labelled_rows
from cairn.sources.tables import read_table

PER_CLASS = 8000
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.2
STATISTICS = ["log_words", "word_length", "distinct_words", "distinct_pairs", "commonest_word",
              "distinct_lines", "line_words", "capitals", "digits", "stops", "commas", "marks",
              "symbols", "beyond_ascii", "spaces", "longest_word", "short_words"]


def statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS``; shares are of words, lines or bytes."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, lengths = max(1, len(words)), list(map(len, words)) or [0]
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(data, minlength=256) / max(1, len(data))
    uses: dict[str, int] = {}
    for word in words:
        uses[word] = uses.get(word, 0) + 1
    symbols = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    return [np.log1p(len(words)), sum(lengths) / n, len(uses) / n, len(set(zip(words, words[1:]))) / n,
            max(uses.values(), default=0) / n, len(set(lines)) / len(lines), n / len(lines),
            counts[65:91].sum(), counts[48:58].sum(), counts[46], counts[44], counts[33] + counts[63],
            symbols - counts[46] - counts[44], counts[128:].sum(), counts[32], max(lengths),
            sum(size <= 3 for size in lengths) / n]


@dataclass
class Trees:
    """Complete binary trees as arrays: row t holds tree t, node k's children
    are 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train_trees(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> Trees:
    """Boost trees on histograms of the columns of ``x`` for labels 0 and 1."""
    share = np.clip(np.average(y, weights=weights) if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2 ** DEPTH - 1
    features, thresholds, leaves = [], [], []
    if len(np.unique(y)) == 2:
        cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
        total = np.full(len(y), base)
        columns = np.arange(x.shape[1]) * BINS
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            slope, bend = weights * (y - p), weights * p * (1 - p)
            node = np.zeros(len(y), np.int64)
            feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
            for depth in range(DEPTH):
                first, width = 2 ** depth - 1, 2 ** depth
                key = ((node - first)[:, None] * (x.shape[1] * BINS) + columns + binned).ravel()
                shape = (width, x.shape[1], BINS)
                g, h = (np.cumsum(np.bincount(key, np.repeat(v, x.shape[1]), width * x.shape[1] * BINS)
                                  .reshape(shape), axis=2) for v in (slope, bend))
                all_g, all_h = g[:, :, -1:], h[:, :, -1:]
                gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
                gain[(h < 1) | (all_h - h < 1)] = 0
                best = gain[:, :, :-1].reshape(width, -1)
                at = best.argmax(axis=1)
                column, cut = np.divmod(at, BINS - 1)
                splits = best[np.arange(width), at] > 1e-6
                own = slice(first, first + width)
                feature[own], threshold[own] = column, np.where(splits, cuts[column, cut], np.inf)
                here = node - first
                right = binned[np.arange(len(y)), column[here]] > cut[here]
                node = 2 * node + 1 + (right & splits[here])
            g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, bend))
            leaf = RATE * g / (h + 1)
            total += leaf[node - inner]
            features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return Trees(base, np.array(features, np.int64).reshape(-1, inner),
                 np.array(thresholds).reshape(-1, inner), np.array(leaves).reshape(-1, inner + 1))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                per_class: int = PER_CLASS) -> Trees:
    """Train on up to ``per_class`` labelled texts of each label, none of them
    from the held-out fold. Only their statistics reach the driver."""
    learn = fold("doc_id", folds) != held_out

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [[float(v) for v in statistics(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.list_(pa.float64())), batch.column("label")], ["numbers", "label"])
    rows = labelled_rows(docs, labels, "quality", learn, per_class) \
        .mapInArrow(measure, "numbers array<double>, label int").collect()
    share = labels.filter(learn).agg(F.avg("quality")).first()[0] or 0.0
    y = np.array([r.label for r in rows], np.float64)
    balance = {v: s / max(1, (y == v).sum()) * len(y) for v, s in ((1, share), (0, 1 - share))}
    return train_trees(np.array([r.numbers for r in rows]).reshape(-1, len(STATISTICS)), y,
                       np.array([balance[v] for v in y]))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted`` (1 from 0.5 on) to rows of
    ``doc_id`` and ``text``. Null counts as empty, and the empty text is scored
    by its statistics like any other; other columns are left out."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            scores = trees.score(np.array([statistics(t) for t in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    trees = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, trees).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
