"""Leaderboards that keep ties.

The maximum comes from a scalar subquery and ranks from counts of distinct
values, both partial aggregates, so no single task holds every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum."""
    best = df.select(F.max(measure)).scalar()
    return df.where(F.col(measure) == best)


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_as: str = "rank",
                    partition_by: Sequence[str] = (), buckets: int = 64) -> DataFrame:
    """Rows ranked within the top ``k`` by descending ``measure``, where rank is
    1 + the number of rows with a strictly greater value, so ties at the k-th
    place all stay. Rows without a value are not ranked.

    Only distinct values and their row counts are ranked, first inside
    ``buckets`` hash buckets of the value: one of the ``k`` highest values is
    also among the ``k`` highest of its bucket. The ranks are then joined back,
    so neither tied rows nor all rows of a partition (a day, say) meet in one
    task.
    """
    counts = (df.where(F.col(measure).isNotNull()).groupBy(*partition_by, measure)
                .agg(F.count(F.lit(1)).alias("_rows")))
    highest = F.col(measure).desc()
    local = Window.partitionBy(*partition_by, F.pmod(F.hash(measure), F.lit(buckets))).orderBy(highest)
    above = Window.partitionBy(*partition_by).orderBy(highest).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
                   .withColumn(rank_as, (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int"))
                   .where(F.col(rank_as) <= k).select(*partition_by, measure, rank_as))
    return df.join(ranks, [*partition_by, measure]).select(*df.columns, rank_as)
