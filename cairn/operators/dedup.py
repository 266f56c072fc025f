"""Deduplication and key checks.

``deduplicate`` without an order keeps an arbitrary whole row per key through
an aggregate, so each task pre-combines its rows before the shuffle; with an
order it keeps the first row by that order, which Spark plans as a
per-partition group limit ahead of the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: Sequence[str],
                order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """One whole input row per distinct ``keys`` (NULLs group together)."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def key_conflicts(df: DataFrame, keys: Sequence[str], rows: str = "rows",
                  versions: str = "versions") -> DataFrame:
    """Keys on more than one row, with the row count and the number of
    distinct rows among them (all columns, NULL equal to NULL).

    Two aggregations: exact copies collapse first (and combine map-side), then
    each key counts its versions and rows.
    """
    columns = df.columns
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.groupBy(*keys)
                  .agg(F.sum("_copies").cast("bigint").alias(rows),
                       F.count(F.lit(1)).cast("bigint").alias(versions))
                  .where(F.col(rows) > 1))


def repeated_keys(df: DataFrame, keys: Sequence[str], rows: str = "rows",
                  carry: Sequence[str] = ()) -> DataFrame:
    """Keys occurring on more than one row, with their count and the first
    value of each ``carry`` column."""
    aggs = [F.count(F.lit(1)).alias(rows)] + [F.first(c).alias(c) for c in carry]
    return df.groupBy(*keys).agg(*aggs).where(F.col(rows) > 1)


def distinct_value_counts(df: DataFrame, keys: Sequence[str], value: str,
                          values_as: str, rows: str = "rows") -> DataFrame:
    """Per key: distinct values of ``value`` (NULL counted as one value) and rows."""
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(values_as),
                                        F.sum("_n").cast("bigint").alias(rows))
