"""Integrity checks: orphaned keys and column cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_count(df: DataFrame, lookup: DataFrame, on: str, name: str,
                 null_counts: bool = False) -> DataFrame:
    """One row ``(check_name, rows)``: rows of ``df`` whose ``on`` is not in
    ``lookup`` (a NULL key is never matched; it counts only with
    ``null_counts``)."""
    keys = lookup.select(on).where(F.col(on).isNotNull()).distinct()
    subject = df if null_counts else df.where(F.col(on).isNotNull())
    orphans = subject.join(keys, on, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
                  .select(F.lit(name).alias("check_name"), "rows")


def column_cardinality(df: DataFrame, columns: Sequence[str], approx: bool = False,
                       lg_config_k: int = 14, out: str = "distinct_values") -> DataFrame:
    """Distinct non-NULL values per column, one row per column.

    The columns are unpivoted into (column_name, value) pairs so one pass and
    one map-side-combined distinct serve them all; ``approx`` swaps the exact
    distinct for mergeable HLL sketches, one per column.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])))
    if approx:
        agg = F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_config_k))
    else:
        agg = F.count_distinct("value")
    return pairs.groupBy("column_name").agg(agg.cast("bigint").alias(out))


def _check(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("check_name"), "rows")


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``(check_name, rows)``: rows whose key occurs more than once (NULL
    keys compare equal, as in a grouping)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("check_name"), "rows")


def null_key_rows(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``(check_name, rows)``: rows with a NULL in any key column."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return _check(df.where(any_null), name)


def out_of_domain_rows(df: DataFrame, column: str, domain: Sequence, name: str) -> DataFrame:
    """``(check_name, rows)``: non-NULL values of ``column`` outside ``domain``."""
    return _check(df.where(F.col(column).isNotNull() & ~F.col(column).isin(*domain)), name)


def overlapping_interval_rows(df: DataFrame, keys: Sequence[str], start: str, end: str,
                              name: str) -> DataFrame:
    """``(check_name, rows)``: intervals starting on or before the end of the
    entity's previous interval (by start), or ending before they start."""
    from pyspark.sql import Window
    prev_end = F.lag(end).over(Window.partitionBy(*keys).orderBy(start))
    marked = df.withColumn("_prev_end", prev_end)
    bad = (F.col("_prev_end").isNotNull() & (F.col(start) <= F.col("_prev_end"))) | (F.col(end) < F.col(start))
    return _check(marked.where(bad), name)


def union_checks(checks: Sequence[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
