"""Score texts for toxicity with a string-kernel support vector machine.

The kernel compares words by their common subsequences of three characters,
which may have gaps: each counts ``DECAY`` to the power of the characters it
spans, up to ``REACH + 1``. An insult therefore stays close to its spellings
with inserted or changed characters. Landmark words span the feature space
(Nyström), and as the kernel is a product of subsequence counts, the trained
machine folds into one weight for each subsequence.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.batches import by_text_size
from cairn.llm.labelled import fold, labelled_rows, logistic
from cairn.sources.tables import read_table

PER_CLASS = 3000
LANDMARKS = 160
CANDIDATES = 3000
PURITY = 3
DECAY = 0.7
REACH = 5
TOP = 3
GAPS = [(a, b) for a, b in combinations(range(1, REACH + 1), 2)]
PUNCTUATION = np.array([chr(c) in string.punctuation for c in range(129)], np.int8)
SPACE = 0
LETTERS = 64


def _characters(text: str) -> np.ndarray:
    """Character classes with one space at both ends and between words.

    ASCII punctuation is dropped, and so are spaces inside a word that is
    spelled out letter by letter.
    """
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    codes = codes[PUNCTUATION[np.minimum(codes, 128)] == 0]
    classes = np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 37).astype(np.int32)
    space = (codes <= 32) | (codes == 160)
    classes[space] = SPACE
    classes = classes[~(space & np.r_[False, space[:-1]])]
    space = classes == SPACE
    spelled = np.zeros(len(space), bool)
    spelled[2:-2] = space[2:-2] & space[:-4] & space[4:]
    return classes[~spelled]


def _subsequences(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each pair of gaps: the span, the starts and the numbers of the
    three-character subsequences within words, ends of words included."""
    spaces = np.flatnonzero(classes == SPACE)
    following = np.repeat(np.r_[spaces[1:], spaces[-1]], np.diff(np.r_[spaces, len(classes)]))
    room = following - np.arange(len(classes))
    high, middle = classes * (LETTERS * LETTERS), classes * LETTERS
    for b in range(2, REACH + 1):
        starts = np.flatnonzero(room >= b)
        ends = high[starts] + classes[starts + b]
        for a in range(1, b):
            yield b + 1, starts, ends + middle[starts + a]


def _scale(lengths: np.ndarray) -> np.ndarray:
    """Size of a word's subsequence vector, by the word's length."""
    # A word of n characters and its two ends has n + 2 - b starts of reach b.
    total = sum(np.maximum(lengths + 2 - b, 0) * DECAY ** (2 * (b + 1)) for _, b in GAPS)
    return np.sqrt(np.maximum(total, 1e-9))


def word_values(text: str, weights: np.ndarray) -> np.ndarray:
    """Weighted, normalised subsequence sums of each word of ``text``."""
    classes = _characters(text)
    values = np.zeros(len(classes), np.float64)
    for span, starts, numbers in _subsequences(classes):
        values[starts] += DECAY ** span * weights[numbers]
    spaces = np.flatnonzero(classes == SPACE)
    if len(spaces) < 2:
        return np.empty(0)
    return np.add.reduceat(values, spaces)[:-1] / _scale(np.diff(spaces) - 1)


@dataclass
class ToxicityModel:
    """Weights of subsequences and how the top words of a text make its score."""

    weights: np.ndarray
    offset: float
    combine: np.ndarray

    def features(self, text: str | None) -> np.ndarray:
        """The highest word values and the logarithm of the number of words."""
        values = word_values(text or "", self.weights) + self.offset
        count = len(values)
        values = np.sort(np.partition(values, -TOP)[-TOP:] if count > TOP else values)[::-1]
        padded = np.full(TOP, -1.5)
        padded[: len(values)] = np.maximum(values, -1.5)
        return np.r_[padded, np.log1p(count)]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.combine[:-1] + self.combine[-1], -30, 30))))


def _vectors(words: list[str], landmarks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel of words and landmarks; the landmarks' own subsequence vectors."""
    row = np.zeros(LETTERS ** 3, np.int32)
    held = np.unique(np.concatenate([n for w in landmarks for _, _, n in _subsequences(_characters(w))]))
    row[held] = np.arange(1, len(held) + 1)
    table = np.zeros((len(held) + 1, len(landmarks)), np.float32)
    for k, word in enumerate(landmarks):
        for span, _, numbers in _subsequences(_characters(word)):
            np.add.at(table[:, k], row[numbers], DECAY ** span)
    table[0] = 0
    table /= _scale(np.array([len(_characters(w)) - 2 for w in landmarks]))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for k, word in enumerate(words):
        classes = _characters(word)
        for span, _, numbers in _subsequences(classes):
            out[k] += DECAY ** span * table[row[numbers]].sum(axis=0)
        out[k] /= _scale(np.array([len(classes) - 2]))
    return out, held, table[1:]


def _machine(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    out, penalty = np.zeros(x.shape[1]), np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    for _ in range(20):
        inside = y * (x @ out) < 1
        own = x[inside] * weights[inside, None]
        new = np.linalg.solve(own.T @ x[inside] + penalty, own.T @ y[inside])
        if np.allclose(new, out, atol=1e-6):
            break
        out = new
    return out


def train_toxicity(rows: list[tuple[str | None, int]], toxic_share: float, landmark_chars: int = 40,
                   common_clean: int = 4000, other_clean: int = 12_000, candidates: int = CANDIDATES) -> ToxicityModel:
    """Learn from texts labelled 0 or 1; ``toxic_share`` is the share of ones
    to expect. Without rows of both labels every score is near zero.

    What bounds the training: landmarks are the first ``landmark_chars``
    characters of words; the clean examples are the ``common_clean`` commonest
    words of clean texts and an even spread of from ``other_clean`` to twice as
    many others; the toxic ones come from the ``candidates`` words that lean most
    to toxic texts. Scoring has no such bounds and reads every word whole.
    """
    texts = [(sorted(set((t or "").lower().split())), int(label)) for t, label in rows]
    counts = {k: Counter(w for words, label in texts if label == k for w in words) for k in (0, 1)}
    size = {k: max(1, sum(label == k for _, label in texts)) for k in (0, 1)}
    def lean(word: str) -> float:
        toxic, clean = counts[1][word] / size[1], counts[0][word] / size[0]
        return (toxic - PURITY * clean) / np.sqrt((toxic + clean) / size[1] + 1 / size[1] ** 2)

    leaning = sorted((w for w in counts[1] if lean(w) > 0), key=lambda w: (-lean(w), w))
    if not counts[0] or not leaning:
        return ToxicityModel(np.zeros(LETTERS ** 3, np.float32), -1.0, np.array([0.0] * (TOP + 1) + [-10.0]))
    common = [w for w, _ in counts[0].most_common(LANDMARKS // 4)]
    landmarks = list(dict.fromkeys(w[:landmark_chars] for w in leaning[: LANDMARKS - len(common)] + common))
    # Words of clean texts are clean; the commonest and an even spread count.
    words = sorted(counts[0], key=lambda w: (-counts[0][w], w))
    clean = words[:common_clean] + words[common_clean:: max(1, len(words) // other_clean)]
    # A toxic text's witnesses are the words that speak most against it, at
    # first those that lean most to toxic texts, then those the machine picks.
    own = leaning[:candidates]
    place, value = {w: k for k, w in enumerate(own)}, np.array([lean(w) for w in own])
    toxic = [known for words, label in texts if label
             and (known := np.array([place[w] for w in words if w in place], np.int64)).size]
    kernel, held, table = _vectors(landmarks, landmarks)
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    good = values > 1e-4
    root = vectors[:, good] / np.sqrt(values[good])
    clean_x, own_x = (_vectors(w, landmarks)[0] @ root for w in (clean, own))
    for _ in range(4):
        at, uses = np.unique(np.concatenate([k[np.argsort(-value[k])[:TOP]] for k in toxic]), return_counts=True)
        x = np.concatenate([clean_x, own_x[at]])
        y = np.r_[-np.ones(len(clean)), np.ones(len(at))]
        balance = np.r_[np.full(len(clean), 1.0), uses * len(clean) / uses.sum() / 4]
        machine = _machine(x, y, balance)
        value = own_x @ machine[:-1]
    weights = np.zeros(LETTERS ** 3, np.float32)
    weights[held] = table @ (root @ machine[:-1])
    model = ToxicityModel(weights, float(machine[-1]), np.zeros(TOP + 2))
    labels = np.array([label for _, label in rows], np.float64)
    share = np.where(labels == 1, toxic_share / size[1], (1 - toxic_share) / size[0]) * len(rows)
    model.combine = logistic(np.array([model.features(t) for t, _ in rows]), labels, share)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted`` (1 from 0.5 on) to rows of
    ``doc_id`` and ``text``. Null and empty texts are scored as texts without
    words; other columns are left out."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            scores = np.array([model.score(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below 0.5, with all columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text"):
            yield batch.filter(pa.array([model.score(t) < 0.5 for t in batch.column("text").to_pylist()]))
    return docs.mapInArrow(keep, docs.schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                 per_class: int = PER_CLASS) -> ToxicityModel:
    """Train on up to ``per_class`` labelled texts of each label, none of them
    from the held-out fold."""
    learn = fold("doc_id", folds) != held_out
    rows = labelled_rows(docs, labels, "toxic", learn, per_class).collect()
    share = labels.filter(learn).agg(F.avg("toxic")).first()[0]
    return train_toxicity([tuple(r) for r in rows], share or 0.0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
