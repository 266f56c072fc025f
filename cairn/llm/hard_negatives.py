"""Hard negatives: vectors of other labels nearly as close to an anchor as its own kind.

All rows are searched for every anchor, in blocks of rows against blocks of
anchors. Within a pair of blocks, one-bit codes bound each inner product; only
rows whose bounds reach the first places are scored, in whole numbers. Results
are therefore exact, whatever the codes are worth on the data at hand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.bit_codes import LEVELS, Codes, bounds, encode, rotation, words
from cairn.llm.staging import staged
from cairn.llm.vectors import matrix, packed, products, unpacked, usable, whole

#: Rows and anchors of a pair of blocks, and the estimates held at once.
BLOCK, TILE = 8192, 1 << 19
CODED = "values binary, signs binary, alignment binary, lengths binary"


def _encode(dims: int, turn: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("x"), dims)
            codes = encode(values @ turn)
            parts = [values, codes.signs.reshape(len(values), LEVELS * words(dims)), codes.alignment, codes.lengths]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "label", "anchor")), *map(packed, parts)],
                ["id", "label", "anchor", "values", "signs", "alignment", "lengths"])
    return code


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _reach(low: np.ndarray, k: int) -> float:
    """A score that k rows surely have."""
    return np.partition(low, len(low) - k)[-k] if len(low) >= k else -np.inf


def _search(dims: int, turn: np.ndarray, same_label: bool, pick: Callable) -> Callable:
    """Compare blocks of rows and anchors: ``pick`` gets an anchor's row, the ids,
    values and bounds of the rows of its label (or of all others), and gives result rows."""
    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        values = unpacked(rows.column("values"), np.int32, dims)
        codes = Codes(unpacked(rows.column("signs"), np.uint64, LEVELS * words(dims)).reshape(len(ids), LEVELS, -1),
                      unpacked(rows.column("alignment"), np.float64, LEVELS),
                      unpacked(rows.column("lengths"), np.float64, 2))
        queries = unpacked(anchors.column("values"), np.int32, dims)
        of_anchor = anchors.column("label").to_numpy()
        details = anchors.drop_columns(["values", "signs", "alignment", "lengths"]).to_pylist()
        found = []
        for label in np.unique(of_anchor):
            mine = np.flatnonzero((labels == label) == same_label)
            turned, asking = codes.at(mine), np.flatnonzero(of_anchor == label)
            size = max(1, TILE // max(1, len(mine)))
            for tile in (asking[s:s + size] for s in range(0, len(asking), size)):
                for a, low, high in zip(tile, *bounds(queries[tile] @ turn, turned)):
                    found += pick(details[a], queries[a], ids[mine], values[mine], low, high)
        return found
    return compare


def _positives(k: int):
    def pick(anchor, query, ids, values, low, high):
        low = np.where(ids == anchor["id"], -np.inf, low)
        near = np.flatnonzero((high >= _reach(low, k)) & (ids != anchor["id"]))
        scores = products(values[near], query[None])[:, 0]
        return [(anchor["id"], int(ids[near[i]]), int(scores[i])) for i in _first(scores, ids[near], k)]
    return pick


def _negatives(k: int, least: int, most: int):
    def pick(anchor, query, ids, values, low, high):
        out = []
        for positive in anchor["positives"]:
            score = positive["score"]
            floor, top = least * score / 100, most * score / 100
            inside = low[(low >= floor) & (high <= top)]
            near = np.flatnonzero((high >= max(floor - 1, _reach(inside, k))) & (low <= top + 1))
            scores = products(values[near], query[None])[:, 0]
            fits = (100 * scores >= least * score) & (100 * scores <= most * score)
            near, scores = near[fits], scores[fits]
            out += [(anchor["id"], positive["id"], score, int(ids[near[i]]), int(scores[i]))
                    for i in _first(scores, ids[near], k)]
        return out
    return pick


def _pairs_of_blocks(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], search: Callable,
                     schema: str) -> DataFrame:
    """Every block of rows meets every block of anchors in a task of its own."""
    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.withColumn("row_block", block(blocks[0])).withColumn("anchor_block", every(blocks[1]))
    right = anchors.withColumn("anchor_block", block(blocks[1])).withColumn("row_block", every(blocks[0]))
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64()] * len(names)

    def compare(of_rows: pa.Table, of_anchors: pa.Table) -> pa.Table:
        found = search(of_rows, of_anchors) if len(of_rows) and len(of_anchors) else []
        columns = zip(*found) if found else [[]] * len(names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    keys = ("row_block", "anchor_block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def _ranked(df: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same label,
    the first ``negatives`` rows of other labels whose score is from ``least`` to
    ``most`` percent of the positive's.

    ``anchors`` is the condition that makes a row an anchor. Scores are inner
    products of floor(256 * x); higher ones come first, then smaller ids. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Positives with a score below 0 have no negatives.

    Rows without an id or label, and vectors that are null or hold a component
    that is null, not finite or 2**19 or more in size take no part. Shorter
    vectors count as filled up with zeros. Of rows that share an id, the one with
    the smallest label, then vector, takes part. Ids are whole numbers.
    """
    row = F.struct(F.col(label_col).alias("label"), whole(vector_col).alias("x"), anchors.alias("anchor"))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(vector_col))
                   .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row"))
                   .select("id", "row.*"))
    dims = max(1, vectors.agg(F.max(F.size(vector_col))).first()[0] or 1)
    turn = rotation(dims)
    label = rows.schema["label"].dataType.simpleString()
    coded = staged(rows.mapInArrow(_encode(dims, turn), f"id long, label {label}, anchor boolean, {CODED}"), "bit-codes")
    asking = coded.where("anchor").toDF(*coded.columns)  # columns of its own, as both sides meet
    blocks = coded.count() // BLOCK + 1, asking.count() // BLOCK + 1

    near = _pairs_of_blocks(coded, asking, blocks, _search(dims, turn, True, _positives(positives)),
                            "anchor_id long, id long, score long")
    near = _ranked(near, ["anchor_id"], "score", "id", positives).where("score >= 0")
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    far = _pairs_of_blocks(coded, asking.join(lists, "id"), blocks,
                           _search(dims, turn, False, _negatives(negatives, least, most)),
                           "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
