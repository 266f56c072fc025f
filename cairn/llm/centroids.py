"""Lloyd's clustering with vectors cut into blocks of columns.

No task needs whole vectors or whole centroids. A task holds some columns of a
few thousand vectors and adds up their squared differences from the same columns
of every centroid. Partial distances of the blocks are summed by key, which gives
the nearest centroid; the choice goes back to the blocks, and each computes the
new values of its own columns. Only the centroids themselves, whose size the
parameters fix, pass through Spark's driver. All arithmetic is in whole numbers,
so results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.staging import staged
from cairn.llm.vectors import matrix, products, usable, whole
from cairn.sources.tables import read_table

#: Vectors that a block holds, and blocks in a partition.
ROWS, BLOCKS_PER_TASK = 4096, 32


def _blocks(dims: int, columns: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                piece = batch.slice(start, ROWS)
                values = matrix(piece.column(1), dims)
                ids = pa.ListArray.from_arrays([0, len(piece)], piece.column(0))
                for block, first in enumerate(range(0, dims, columns)):
                    cells = values[:, first:first + columns].tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part]), pa.array([block], pa.int32()),
                         pa.array([cells], pa.binary()), ids if block == 0 else pa.nulls(1, ids.type)],
                        ["part", "block", "cells", "ids"])
                part += 1
    return cut


def _distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    wide = cells.astype(np.int64)
    return ((wide ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1)
            - 2 * products(cells, centroids))


def _nearest(blocks: RDD, slices: dict[int, np.ndarray], parts: int) -> RDD:
    """(part, (cluster of each vector, its squared distance)); ties go to the smaller number."""
    partial = blocks.map(lambda b: (b[0][0], _distances(b[1], slices[b[0][1]])))
    return partial.reduceByKey(np.add, parts).mapValues(
        lambda d: (d.argmin(axis=1).astype(np.int32), d.min(axis=1)))


def _sums(cells: np.ndarray, clusters: np.ndarray, k: int) -> np.ndarray:
    """Per cluster the sum of its vectors' cells, with their number as last column."""
    out = np.zeros((k, cells.shape[1] + 1), np.int64)
    np.add.at(out, clusters, np.column_stack([cells, np.ones(len(cells), np.int64)]))
    return out


def _moved(old: np.ndarray, sums: np.ndarray) -> np.ndarray:
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), old)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding",
                    columns: int = 32) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors of ``dims`` components around ``k`` centroids.

    Returns the vectors (id, ``cluster``, squared ``distance``) and the clusters
    (``cluster``, ``centroid``). Components count as floor(256 * x). The first
    centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each
    round assigns all vectors and moves every centroid to the floor of its mean;
    one without vectors stays. A last assignment follows.

    Vectors that are null, of another length, or with a component that is null,
    not finite or 2**19 or more in size take no part. Rows are vectors of their
    own also where ids repeat or are null (such ids come last among the first
    centroids). Fewer vectors than ``k`` give fewer clusters, none give no rows.
    """
    spark = vectors.sparkSession
    kept = (vectors.where((F.size(vector_col) == dims) & usable(vector_col))
                   .select(F.col(id_col).alias("id"), whole(vector_col).alias("x")))
    first = (kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "x")
                 .limit(k).collect())
    start = np.array([r.x for r in first], np.int64).reshape(-1, dims)
    slices = {b: start[:, c:c + columns] for b, c in enumerate(range(0, dims, columns))}

    id_type = kept.schema["id"].dataType.simpleString()
    table = staged(kept.mapInArrow(_blocks(dims, columns),
                                   f"part long, block int, cells binary, ids array<{id_type}>"), "vector-blocks")
    widths = {b: s.shape[1] for b, s in slices.items()}
    parts = table.count() // BLOCKS_PER_TASK + 1
    blocks = (table.select("part", "block", "cells").rdd
              .map(lambda r: ((r[0], r[1]), np.frombuffer(r[2], np.int32).reshape(-1, widths[r[1]])))
              .partitionBy(parts).persist(StorageLevel.MEMORY_AND_DISK))
    for _ in range(rounds):
        chosen = _nearest(blocks, slices, parts).flatMap(lambda p: [((p[0], b), p[1][0]) for b in widths])
        # The blocks stay where they are: both sides are dealt out by the same key and number.
        sums = (blocks.join(chosen, parts)
                .map(lambda p: (p[0][1], _sums(*p[1], len(start)))).reduceByKey(np.add).collectAsMap())
        slices = {b: _moved(old, sums[b]) if b in sums else old for b, old in slices.items()}

    found = spark.createDataFrame(
        _nearest(blocks, slices, parts).map(lambda p: (p[0], p[1][0].tobytes(), p[1][1].tobytes())),
        "part long, clusters binary, distances binary")
    ids = table.where("block = 0").select("part", "ids")
    assigned = staged(ids.join(found, "part").select("ids", "clusters", "distances").mapInArrow(
        _rows, f"{id_col} {id_type}, cluster int, distance long"), "vector-clusters")
    blocks.unpersist()
    centroids = np.concatenate(list(slices.values()), axis=1).tolist()
    return assigned, spark.createDataFrame(list(enumerate(centroids)), "cluster int, centroid array<long>")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, clusters, distances in zip(*batch.columns):
            yield pa.RecordBatch.from_arrays(
                [ids.values, pa.array(np.frombuffer(clusters.as_py(), np.int32)),
                 pa.array(np.frombuffer(distances.as_py(), np.int64))], ["id", "cluster", "distance"])


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each vector of ``embeddings`` with its cluster, its squared distance and
    the distances summed over the cluster and over all vectors."""
    assigned, clusters = cluster_vectors(read_table(spark, root, "embeddings"))
    # One row for each of the k clusters.
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    sums = spark.createDataFrame([(*r, sum(t.cluster_inertia for t in totals)) for r in totals],
                                 "cluster int, cluster_inertia long, inertia long")
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    named = sums.join(clusters, "cluster").withColumn("centroid_sha256", digest).drop("centroid")
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
