"""Clusters and hard negatives against plain versions."""

import hashlib
import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from cairn.llm import bit_codes, centroids, hard_negatives
from cairn.llm.centroids import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: many alike, some equal, and some that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 64))
    out = [(i, (centres[i % 6] + rng.normal(size=64) * 0.8).astype(np.float32).tolist(), int(rng.integers(4)), "x")
           for i in range(600)]
    out += [(600 + i, out[i % 3][1], i % 4, "copy") for i in range(40)]
    broken = [None, [], [1.0] * 63, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] + [0.0] * 63]
    out += [(700 + i, v, 1, None) for i, v in enumerate(broken)]
    out += [(800, [0.0] * 64, None, None), (900, [0.0] * 64, 2, None), (901, [-3.5] * 64, 2, None)]
    return out


def whole_numbers(vector):
    return [math.floor(256 * c) for c in vector]


def plain_clusters(rows, k, rounds):
    kept = [(i, whole_numbers(v)) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(c is not None and math.isfinite(c) for c in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]
    centres = [v for _, v in first]

    def assign():
        pairs = [[(sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)] for _, v in kept]
        return [min(p) for p in pairs]

    for _ in range(rounds):
        near = assign()
        for n in range(len(centres)):
            mine = [v for (_, v), (_, c) in zip(kept, near) if c == n]
            if mine:
                centres[n] = [sum(col) // len(mine) for col in zip(*mine)]
    return {i: (n, d) for (i, _), (d, n) in zip(kept, assign())}, centres


@pytest.mark.parametrize("columns, size", [(32, 4096), (24, 50)])
def test_clusters_match_a_plain_version(spark, rows, monkeypatch, columns, size):
    monkeypatch.setattr(centroids, "ROWS", size)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assigned, clusters = cluster_vectors(df, k=12, rounds=3, columns=columns)
    expected, centres = plain_clusters(rows, 12, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert [r.centroid for r in clusters.orderBy("cluster").collect()] == centres


def test_clusters_of_few_or_no_vectors(spark, rows):
    few, clusters = cluster_vectors(spark.createDataFrame(rows[:3], SCHEMA))
    assert sorted(r.distance for r in few.collect()) == [0, 0, 0] and clusters.count() == 3
    none, clusters = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert none.columns == ["vec_id", "cluster", "distance"]
    assert none.count() == clusters.count() == 0


def test_embedding_clusters(spark, data_dir, rows, scratch):
    root = scratch()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/embeddings.parquet")
    expected, centres = plain_clusters(rows, 40, 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    inertia = [sum(d for c, d in expected.values() if c == n) for n in range(40)]
    got = {tuple(r) for r in embedding_clusters(spark, root).collect()}
    assert got == {(i, c, d, inertia[c], sum(inertia), digests[c]) for i, (c, d) in expected.items()}


def plain_negatives(rows, is_anchor):
    kept = {i: (label, whole_numbers(v)) for i, v, label, _ in rows
            if label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)}
    out = []
    for a in filter(is_anchor, kept):
        scored = sorted((-sum(x * y for x, y in zip(kept[a][1], v)), i, label) for i, (label, v) in kept.items())
        same = [(i, -s) for s, i, label in scored if label == kept[a][0] and i != a][:5]
        for positive, top in same:
            fits = [(i, -s) for s, i, label in scored if label != kept[a][0] and 80 * top <= -100 * s <= 100 * top]
            out += [(a, positive, n + 1, i, top, s) for n, (i, s) in enumerate(fits[:5])]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 150])
def test_hard_negatives_match_a_plain_version(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    expected = plain_negatives(rows, lambda i: i % 20 == 0)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 300


def test_hard_negatives_of_few_or_no_rows(spark, rows):
    for few in ([], rows[:1], rows[:9]):
        got = hard_negatives.hard_negatives(spark.createDataFrame(few, SCHEMA), F.lit(True))
        assert sorted(map(tuple, got.collect())) == plain_negatives(few, lambda i: True)


@pytest.mark.parametrize("dims", [1, 64, 100])
def test_bounds_hold_every_inner_product(dims):
    rng = np.random.default_rng(dims)
    vectors, queries = rng.normal(size=(200, dims)) * 90, rng.normal(size=(30, dims)) * 90
    vectors[0], queries[0] = 0, 0
    turn = bit_codes.rotation(dims)
    low, high = bit_codes.bounds(queries @ turn, bit_codes.encode(vectors @ turn))
    true = queries @ vectors.T
    assert (low <= true + 1e-6).all() and (true <= high + 1e-6).all()
    lengths = np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(vectors, axis=1)
    assert ((high - low)[1:, 1:] / lengths[1:, 1:]).mean() < 0.45
