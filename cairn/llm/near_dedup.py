"""Near-duplicate documents by MinHash.

Each text becomes its set of five-word shingles and a signature of universal
hash minima. Bands of the signature put similar sets into common buckets,
signatures there pick the pairs worth comparing, and links are confirmed on the
full shingle sets before connected components join them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.batches import by_text_size
from cairn.llm.components import connected_components
from cairn.llm.hashing import shingle_sets
from cairn.llm.staging import staged
from cairn.sources.tables import read_table

ROWS = 5
MISS = 1e-6
SEED = 20_240_501
BLOCK = 4096


def band_count(threshold: float) -> int:
    """Bands that overlook a pair at the threshold with probability ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-threshold ** ROWS))


def signatures(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """Minima of ``bands * ROWS`` universal hashes of each non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    offsets = np.cumsum([0, *map(len, sets[:-1])])
    factors, shifts = np.random.default_rng(SEED).integers(
        0, 1 << 32, (2, bands * ROWS), np.uint32)
    out = np.empty((len(sets), bands * ROWS), np.uint32)
    for k, (factor, shift) in enumerate(zip(factors | np.uint32(1), shifts)):
        out[:, k] = np.minimum.reduceat(flat * factor + shift, offsets)
    return out


def _sign(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches, "text"):
        sets = shingle_sets(batch.column("text").to_pylist())
        full = [s for s in sets if len(s)]
        rows = iter(signatures(full, bands)) if full else iter(())
        signed = [next(rows).tobytes() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([blake2b(s, digest_size=16).digest() if len(s) else None for s in sets],
                     pa.binary()),
            pa.array(signed, pa.binary())], ["id", "n_shingles", "set_hash", "signature"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        minima = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
        minima = minima.reshape(batch.num_rows, -1, ROWS)
        keys = np.zeros(minima.shape[:2], np.uint64) + np.arange(minima.shape[1], dtype=np.uint64)
        for k in range(ROWS):
            keys = (keys ^ minima[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        ids = np.repeat(batch.column("class_id").to_numpy(), minima.shape[1])
        band = np.tile(np.arange(minima.shape[1], dtype=np.int32), batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(band), pa.array(keys.ravel().view(np.int64))],
            ["class_id", "band", "bucket"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches, "text"):
        sets = shingle_sets(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["class_id", "shingles"])


def _candidates(block: pa.Table, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Members of a block with the later ones that may be similar enough.

    Leaves out pairs whose sizes or signatures rule them out, pairs that an
    earlier band already brings together, and pairs inside one side of a block
    that compares two different parts of a bucket.
    """
    n = block.num_rows
    minima = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint32).reshape(n, -1)
    sizes = block.column("n_shingles").to_numpy()
    band, part = block.column("band")[0].as_py(), block.column("part").to_numpy()
    two_parts = part.min() != part.max()
    k = minima.shape[1]
    least = threshold - 4.5 * math.sqrt(threshold * (1 - threshold) / k)
    for i in range(n - 1):
        near = np.flatnonzero(np.minimum(sizes[i + 1:], sizes[i]) >=
                              threshold * np.maximum(sizes[i + 1:], sizes[i])) + i + 1
        if two_parts:
            near = near[part[near] != part[i]]
        same = minima[near] == minima[i]
        near, same = (x[same.sum(axis=1) >= least * k] for x in (near, same))
        if band:
            earlier = same[:, : band * ROWS].reshape(len(near), band, ROWS).all(axis=2).any(axis=1)
            near = near[~earlier]
        if len(near):
            yield i, near


def _promising(block: pa.Table, threshold: float) -> pa.Table:
    wanted = np.zeros(block.num_rows, bool)
    for i, near in _candidates(block, threshold):
        wanted[i] = wanted[near] = True
    return block.filter(pa.array(wanted))


def _confirmed(block: pa.Table, percent: int) -> pa.Table:
    """Links of a block confirmed on the full sets, enough to connect all that
    are linked in it."""
    ids = block.column("class_id").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for i, near in _candidates(block, percent / 100):
        for j in near.tolist():
            if root(i) == root(j):
                continue
            both = len(sets[i]) + len(sets[j])
            common = both - len(np.union1d(sets[i], sets[j]))
            if 100 * common >= percent * (both - common):
                parent[root(j)] = root(i)
                links.append((ids[i], ids[j]))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Words are runs without white space, ASCII capitals made small; similarity
    is the Jaccard index of the sets of five-word shingles, and a text of fewer
    words is one shingle. Texts that are null, empty or blank have no shingles
    and form groups of their own. Ids are longs; rows without an id are left
    out. Other columns are ignored.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the group) and ``kept`` (whether the row is that one). Documents with equal
    sets count once in all comparisons. A bucket of more than ``BLOCK``
    different sets is compared part against part in separate tasks.
    """
    bands = band_count(percent / 100)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .filter("id is not null")
    signed = staged(texts.mapInArrow(
        partial(_sign, bands=bands),
        "id long, n_shingles long, set_hash binary, signature binary"), "signatures")
    classes = (signed.filter("set_hash is not null").groupBy("set_hash")
               .agg(F.min("id").alias("class_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("signature").alias("signature")))
    classes = staged(classes, "shingle-classes")

    placed = classes.select("class_id", "signature").mapInArrow(
        _bands, "class_id long, band int, bucket long")
    # Merge hints: these id tables grow with the corpus and are never broadcast.
    shared = (placed.groupBy("band", "bucket").agg(F.count("*").alias("members"))
              .filter("members > 1")
              .withColumn("parts", F.ceil(F.col("members") / (BLOCK // 2)).cast("int")).hint("merge"))
    part = F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int")
    blocks = (placed.join(shared, ["band", "bucket"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("class_id", "band", "bucket", "part",
                      F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    members = blocks.join(classes.drop("set_hash"), "class_id")
    keys = ["band", "bucket", "low", "high"]
    threshold = percent / 100
    promising = staged(members.groupBy(*keys).applyInArrow(
        lambda block: _promising(block, threshold), members.schema), "promising")

    wanted = promising.select(F.col("class_id").alias("id")).distinct().hint("merge")
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(_sets, "class_id long, shingles binary")
    links = staged(promising.join(sets, "class_id").groupBy(*keys).applyInArrow(
        lambda block: _confirmed(block, percent), "a long, b long"), "links")
    found = connected_components(links)

    labelled = (classes.select("set_hash", "class_id")
                .join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
                .select("set_hash", F.coalesce("component", "class_id").alias("component")))
    component = F.coalesce("component", "id")
    return (signed.join(labelled, "set_hash", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
