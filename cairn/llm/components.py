"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import staged


def _star(pairs: DataFrame, large: bool) -> DataFrame:
    """Point a node's neighbours at the smallest node next to it.

    The large step moves the neighbours above the node, the small step those
    below it and the node itself.
    """
    if large:
        pairs = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = pairs.join(lowest, "a")
    if large:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b`` in any order, repeats and
    self-links allowed; rows with a null end are left out. Returns ``node`` and
    ``component``, without the components' smallest nodes. Each round writes
    its pairs to the shared folder; rounds grow with the logarithm of the
    longest path. A node with very many neighbours is only ever reduced to its
    minimum, so its pairs never meet in one task.
    """
    pairs = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a > b").distinct())
    state = None
    while True:
        pairs = staged(_star(_star(pairs, large=True), large=False), "components")
        row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(row)
