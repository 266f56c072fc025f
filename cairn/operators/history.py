"""Type-2 slowly changing dimensions over yearly (or any integer) snapshots.

A history row covers one streak: a maximal run of an entity's consecutive
snapshots with equal tracked values (NULL equal only to NULL), bounded by
inclusive ``start_date`` and ``end_date`` periods and stamped with the as-of
period in ``current_year``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import changed

START, END, AS_OF = "start_date", "end_date", "current_year"


def mark_streaks(snapshots: DataFrame, keys: Sequence[str], period: str,
                 tracked: Sequence[str]) -> DataFrame:
    """Add ``previous_<col>`` for each tracked column, a 0/1
    ``change_indicator`` (0 on an entity's first period, NULL-safe comparison
    otherwise) and ``streak_identifier``, its running sum from 0."""
    ordered = Window.partitionBy(*keys).orderBy(period)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = snapshots
    for col in tracked:
        out = out.withColumn(f"previous_{col}", F.lag(col).over(ordered))
    first = F.lag(period).over(ordered).isNull()
    flag = F.when(first, 0).when(
        changed([F.col(c) for c in tracked], [F.col(f"previous_{c}") for c in tracked]), 1
    ).otherwise(0)
    return (out.withColumn("change_indicator", flag.cast("int"))
               .withColumn("streak_identifier", F.sum("change_indicator").over(running).cast("bigint")))


def scd2_backfill(snapshots: DataFrame, keys: Sequence[str], period: str,
                  tracked: Sequence[str], as_of: int) -> DataFrame:
    """Collapse the snapshots with ``period <= as_of`` into one row per streak.

    The grouping keys contain the window's partition key, so after the one
    shuffle on ``keys`` the aggregation needs no further exchange.
    """
    marked = mark_streaks(snapshots.where(F.col(period) <= as_of), keys, period, tracked)
    return (marked.groupBy(*keys, "streak_identifier", *tracked)
                  .agg(F.min(period).cast("int").alias(START), F.max(period).cast("int").alias(END))
                  .select(*keys, *tracked, START, END, F.lit(as_of).cast("int").alias(AS_OF)))


def _row(values: Sequence, start, end):
    return F.struct(*values, start.alias(START), end.alias(END))


def scd2_increment(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str], as_of: int) -> DataFrame:
    """Advance a history as of ``as_of - 1`` with the snapshot of ``as_of``.

    Closed rows pass through. An open row whose entity is unchanged extends to
    ``as_of``; a changed one stays and is followed by ``[as_of, as_of]``; an
    open row with no snapshot row stays as it is; a new entity opens a row.
    One full outer join on ``keys`` decides all four cases.
    """
    previous = as_of - 1
    closed = history.where(F.col(END) < previous).select(*keys, *tracked, START, END)
    open_rows = history.where(F.col(END) == previous).select(
        *keys, *[F.col(c).alias(f"_h_{c}") for c in tracked], START, END, F.lit(True).alias("_h"))
    current = snapshot.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in tracked],
                              F.lit(True).alias("_s"))
    joined = open_rows.join(current, list(keys), "full")
    old = [F.col(f"_h_{c}").alias(c) for c in tracked]
    new = [F.col(f"_s_{c}").alias(c) for c in tracked]
    here = F.lit(as_of).cast("int")
    differs = changed([F.col(f"_h_{c}") for c in tracked], [F.col(f"_s_{c}") for c in tracked])
    has_h, has_s = F.col("_h").isNotNull(), F.col("_s").isNotNull()
    first = (F.when(has_h & has_s & ~differs, _row(old, F.col(START), here))
              .when(has_h, _row(old, F.col(START), F.col(END))))
    second = F.when(has_s & (~has_h | differs), _row(new, here, here))
    rows = (joined.select(*keys, F.inline(F.filter(F.array(first, second), lambda r: r.isNotNull()))))
    return (rows.unionByName(closed)
                .withColumn(START, F.col(START).cast("int"))
                .withColumn(END, F.col(END).cast("int"))
                .withColumn(AS_OF, here))


def scd2_increment_as_written(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                              tracked: Sequence[str], as_of: int) -> DataFrame:
    """The increment with plain ``=`` / ``<>`` comparisons and inner joins.

    Rows whose tracked values compare as unknown (a NULL on either side, the
    rest equal) vanish, open rows of entities missing from the snapshot vanish,
    new entities get no row and no as-of column is added.
    """
    previous = as_of - 1
    closed = history.where(F.col(END) < previous).select(*keys, *tracked, START, END)
    open_rows = history.where(F.col(END) == previous).select(
        *keys, *[F.col(c).alias(f"_h_{c}") for c in tracked], START, END)
    current = snapshot.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in tracked])
    joined = open_rows.join(current, list(keys), "inner")
    same = F.lit(True)
    diff = F.lit(False)
    for c in tracked:
        same = same & (F.col(f"_h_{c}") == F.col(f"_s_{c}"))
        diff = diff | (F.col(f"_h_{c}") != F.col(f"_s_{c}"))
    old = [F.col(f"_h_{c}").alias(c) for c in tracked]
    new = [F.col(f"_s_{c}").alias(c) for c in tracked]
    here = F.lit(as_of).cast("int")
    # ``same`` and ``diff`` are NULL when a comparison is unknown; coalescing to
    # false drops such rows from both branches.
    first = (F.when(F.coalesce(same, F.lit(False)), _row(old, F.col(START), here))
              .when(F.coalesce(diff, F.lit(False)), _row(old, F.col(START), F.col(END))))
    second = F.when(F.coalesce(diff, F.lit(False)), _row(new, here, here))
    rows = joined.select(*keys, F.inline(F.filter(F.array(first, second), lambda r: r.isNotNull())))
    return (rows.unionByName(closed)
                .withColumn(START, F.col(START).cast("int"))
                .withColumn(END, F.col(END).cast("int")))


def scd2_start(snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               as_of: int) -> DataFrame:
    """The history as of the first period: one ``[as_of, as_of]`` row per
    entity of its snapshot."""
    here = F.lit(as_of).cast("int")
    return snapshot.select(*keys, *tracked, here.alias(START), here.alias(END), here.alias(AS_OF))


def scd2_as_of(history: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               period: int) -> DataFrame:
    """Each entity's tracked values as they stood in ``period``."""
    return (history.where((F.col(START) <= period) & (F.col(END) >= period))
                   .select(*keys, *tracked))


def join_covering(facts: DataFrame, history: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  period: str) -> DataFrame:
    """Add to each fact the tracked values of the history row that covers its
    ``period``, and ``covered``, which is false where there is none (the values
    are NULL then, as they can be in a covering row too)."""
    rows = history.select(*keys, *tracked, START, END, F.lit(True).alias("covered"))
    on = [facts[k] == rows[k] for k in keys] + [rows[START] <= facts[period], rows[END] >= facts[period]]
    return facts.join(rows, on, "left").select(*[facts[c] for c in facts.columns], *tracked,
                                               F.coalesce("covered", F.lit(False)).alias("covered"))


def expand_history(history: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                   period_out: str = "current_year") -> DataFrame:
    """Back from streaks to one row per (entity, period) they cover."""
    return history.select(*keys, *tracked,
                          F.explode(F.sequence(F.col(START), F.col(END))).alias(period_out))
