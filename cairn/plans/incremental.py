"""Resumable period-by-period loads into a partitioned snapshot store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cairn.sources import finish_rewrite, read_partition, replace_partition, stored_partitions


def run_periods(spark: SparkSession, store: str, column: str, periods: Sequence,
                step: Callable[[DataFrame | None, object], DataFrame]) -> None:
    """Run ``step(previous, period)`` for each period not yet stored, in order.

    Each step reads only the previous period's partition and replaces its own,
    so the lineage never grows and a stopped run resumes at the first period
    missing from the store. A period without rows is stored too. Later periods
    depend on earlier ones, so a gap restarts the run from that gap. A correction
    of the store that was stopped half-way is completed first.
    """
    finish_rewrite(spark, store, column)
    stored = set(stored_partitions(spark, store, column))
    first = next((i for i, p in enumerate(periods) if str(p) not in stored), len(periods))
    for i in range(first, len(periods)):
        previous = read_partition(spark, store, column, periods[i - 1]) if i > 0 else None
        if i > 0 and previous is None:
            raise RuntimeError(f"{store} lacks {column}={periods[i - 1]}, on which {periods[i]} builds")
        replace_partition(step(previous, periods[i]), store, column, periods[i])


def run_period(spark: SparkSession, store: str, column: str, period, previous_period,
               step: Callable[[DataFrame | None, object], DataFrame]) -> None:
    """Run (or re-run) one period, replacing its partition."""
    previous = None
    if previous_period is not None and str(previous_period) in stored_partitions(spark, store, column):
        previous = read_partition(spark, store, column, previous_period)
    replace_partition(step(previous, period), store, column, period)
