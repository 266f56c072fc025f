"""Repeated lines against a plain version, and the perfect hash by itself."""

import hashlib
import string
from collections import defaultdict

import numpy as np
import pytest

from cairn.llm import perfect_hash, repeated_lines
from cairn.llm.repeated_lines import document_repeated_lines, without_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, n_lines string"


def plain(docs, min_docs=5):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(list)
    for i, text, _ in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    out = []
    for i, text, _ in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(k := key(line)) < 40 or len(holders[k]) < min_docs
                or i == max(holders[k], key=lambda d: -1 if d is None else d)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def docs():
    """Made-up documents out of shared and own lines, and odd ones."""
    rng = np.random.default_rng(3)
    shared = [f"Shared line {k} " + "with some words to make it long " * (k % 3) for k in range(60)]
    shared += ["É" * 39, "É" * 40, "é" * 40, " \t" + "x" * 40 + "\v", "X" * 40, "x" * 39, ""]
    out = []
    for i in range(300):
        lines = [shared[k] for k in (rng.zipf(1.4, 8) - 1) % len(shared)]
        lines += [f"Own line {i} {k} of this document and of no other one" for k in range(3)]
        rng.shuffle(lines)
        out.append((i, "\n".join(lines), "x"))
    return out + [(400, None, None), (401, "", None), (402, "\n\n", None), (403, "a\r\n" * 3, None),
                  (403, shared[1], None), (299, out[299][1], None), (None, shared[4], None),
                  (404, "\n".join([shared[5]] * 50_000), None)]


@pytest.mark.parametrize("frequent, pairs", [(10_000, 1 << 18), (20, 100), (1, 500)])
def test_lines_match_a_plain_version(spark, docs, monkeypatch, frequent, pairs):
    monkeypatch.setattr(repeated_lines, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_lines, "SHARD_PAIRS", pairs)
    got = without_repeated_lines(spark.createDataFrame(docs, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect()), key=repr) == plain(docs)


def test_tables_without_documents_or_repeats(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = [(1, "a line of text that is long enough to be looked at", None)]
    assert [tuple(r) for r in without_repeated_lines(spark.createDataFrame(alone, SCHEMA)).collect()] == plain(alone)


def test_document_repeated_lines(spark, docs, scratch):
    root = scratch()
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{root}/documents.parquet")
    got = sorted((tuple(r) for r in document_repeated_lines(spark, root).collect()), key=repr)
    assert got == sorted(((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in plain(docs)), key=repr)


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_numbers_every_key_once(n):
    high, low = np.random.default_rng(n).integers(0, 1 << 63, (2, n)).astype(np.uint64)
    high[: n // 2] = 7  # keys that agree in one half
    levels = perfect_hash.build(high, low)
    assert sorted(perfect_hash.number(levels, high, low)) == list(range(n))
    assert sum(w.nbytes for w in levels) * 8 < 5 * n + 200
    others = perfect_hash.number(levels, low, high)
    assert ((others >= -1) & (others < max(n, 1))).all()
