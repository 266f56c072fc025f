"""Cumulative dimensions: per-period classes, nested records and snapshots.

A cumulative snapshot has one row per (entity, period) from the entity's first
period on: every record so far, the latest non-NULL class and whether the
entity had rows in that period. Entities never leave.

``cumulate_dimension`` advances a stored snapshot by one period (a full join of
the previous snapshot with the period's rows). ``backfill_dimension`` builds
every snapshot in one job: one shuffle on the entity key, then running window
aggregates over the entity's periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import QUALITY_BANDS, empty_array, quality_class


def _records(fields: Sequence[str]):
    # Sorting the structs fixes the element order (by their first field, then
    # the rest), so equal inputs always give equal arrays.
    return F.sort_array(F.collect_list(F.struct(*fields)))


def classify_by_average(df: DataFrame, keys: Sequence[str], value: str,
                        bands=QUALITY_BANDS, out: str = "quality_class") -> DataFrame:
    """Label every row by the mean of ``value`` over its ``keys`` group."""
    mean = F.avg(F.col(value).cast("double")).over(Window.partitionBy(*keys))
    return df.withColumn(out, quality_class(mean, bands))


def period_quality(df: DataFrame, keys: Sequence[str], period: str, value: str,
                   bands=QUALITY_BANDS, mean_as: str = "avg_rating",
                   count_as: str = "films") -> DataFrame:
    """One row per (keys, period): mean of ``value`` in double precision
    (NULLs ignored, repeats counted), its class and the number of rows."""
    return (df.groupBy(*keys, period)
              .agg(F.avg(F.col(value).cast("double")).alias(mean_as),
                   F.count(F.lit(1)).alias(count_as))
              .withColumn("quality_class", quality_class(mean_as, bands)))


def collect_records(df: DataFrame, keys: Sequence[str], period: str, value: str,
                    fields: Sequence[str], bands=QUALITY_BANDS,
                    out: str = "films") -> DataFrame:
    """One row per (keys, period) with its class and every row of the group
    nested as a struct of ``fields``."""
    return (df.groupBy(*keys, period)
              .agg(F.avg(F.col(value).cast("double")).alias("_mean"),
                   _records(fields).alias(out))
              .select(*keys, period, quality_class("_mean", bands).alias("quality_class"), out))


def cumulate_dimension(previous: DataFrame | None, rows: DataFrame, keys: Sequence[str],
                       period: str, value: str, fields: Sequence[str], current: int,
                       bands=QUALITY_BANDS, records: str = "films",
                       period_out: str = "current_year") -> DataFrame:
    """Snapshot of period ``current`` from the snapshot of ``current - 1``.

    ``rows`` are the raw rows (only those of ``current`` are used). New records
    are appended after the carried ones; the class is this period's when it is
    non-NULL, else the carried one; ``is_active`` marks entities with rows now.
    ``previous`` may be ``None`` on the first run.
    """
    today = (rows.where(F.col(period) == current)
                 .groupBy(*keys)
                 .agg(F.avg(F.col(value).cast("double")).alias("_mean"),
                      _records(fields).alias("_new")))
    today = today.select(*keys, quality_class("_mean", bands).alias("_class"), "_new",
                         F.lit(True).alias("_seen"))
    record_type = today.schema["_new"].dataType.elementType
    if previous is None:
        joined = today.withColumn(records, F.lit(None).cast(f"array<{record_type.simpleString()}>")) \
                      .withColumn("quality_class", F.lit(None).cast("string"))
    else:
        joined = previous.select(*keys, "quality_class", records).join(today, list(keys), "full")
    return joined.select(
        *keys,
        F.coalesce("_class", "quality_class").alias("quality_class"),
        F.concat(F.coalesce(records, empty_array(record_type)),
                 F.coalesce("_new", empty_array(record_type))).alias(records),
        F.col("_seen").isNotNull().alias("is_active"),
        F.lit(current).cast("int").alias(period_out),
    )


def backfill_dimension(df: DataFrame, keys: Sequence[str], period: str, value: str,
                       fields: Sequence[str], through: int, bands=QUALITY_BANDS,
                       records: str | None = "films",
                       period_out: str = "current_year") -> DataFrame:
    """Every snapshot from each entity's first period through ``through``.

    Equal to running :func:`cumulate_dimension` once per period, in one job:
    rows are shuffled once on ``keys``; the per-period groups, the spine of
    idle periods (``sequence`` up to the next active period) and the running
    records and carried class are all computed inside those partitions (each
    snapshot row holds all of its entity's records, so they meet anyway).

    With ``records=None`` only the class and activity columns are built: the
    per-period means then combine map-side before the shuffle, and only one
    row per (entity, period) moves to the entity's partition, so even an
    entity with a third of all rows costs one task a few dozen rows.
    """
    aggs = [F.avg(F.col(value).cast("double")).alias("_mean")]
    if records:
        aggs.append(_records(fields).alias("_new"))
    rows = df.where(F.col(period) <= through)
    if records:
        rows = rows.repartition(*keys)
    per_period = rows.groupBy(*keys, period).agg(*aggs)
    by_period = Window.partitionBy(*keys).orderBy(period)
    spine = (per_period
             .withColumn("_next", F.lead(period).over(by_period))
             .withColumn(period_out, F.explode(F.sequence(
                 F.col(period), F.coalesce(F.col("_next") - 1, F.lit(through))))))
    active = F.col(period_out) == F.col(period)
    running = (Window.partitionBy(*keys).orderBy(period_out)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    columns = [
        *keys,
        F.last(F.when(active, quality_class("_mean", bands)), ignorenulls=True)
         .over(running).alias("quality_class"),
    ]
    if records:
        columns.append(F.flatten(F.collect_list(F.when(active, F.col("_new"))).over(running))
                        .alias(records))
    columns += [active.alias("is_active"), F.col(period_out).cast("int").alias(period_out)]
    return spine.select(*columns)
