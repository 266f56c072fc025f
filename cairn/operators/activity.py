"""Activity date lists and the views built on them.

A date-list snapshot holds, per entity, its distinct active dates newest
first, as of ``current_date_``. ``cumulate_datelist`` advances a stored
snapshot by one day; ``backfill_datelist`` builds the snapshot of any day in
one job by collecting each entity's distinct dates, which combine map-side, so
a hot entity costs one short set per task, not its raw events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import bits_string, datelist_mask, datelist_weight_sum, empty_array, low_bits


def _day(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def on_day(ts: str, day) -> Column:
    """Rows whose timestamp falls on ``day``; reaches Parquet as a range filter."""
    return F.to_date(F.col(ts)) == _day(day)


def between_days(ts: str, start, through) -> Column:
    d = F.to_date(F.col(ts))
    return (d >= _day(start)) & (d <= _day(through))


def daily_activity(events: DataFrame, keys: Sequence[str], ts: str,
                   date_as: str = "activity_date") -> DataFrame:
    """Distinct (keys, calendar date of ``ts``), rows with a NULL key dropped."""
    for k in keys:
        events = events.where(F.col(k).isNotNull())
    return events.select(*keys, F.to_date(ts).alias(date_as)).distinct()


def backfill_datelist(events: DataFrame, keys: Sequence[str], ts: str, start, through,
                      list_as: str, date_as: str = "current_date_") -> DataFrame:
    """Snapshot as of ``through`` of the distinct active dates in
    ``[start, through]`` per entity, newest first."""
    active = events.where(between_days(ts, start, through))
    for k in keys:
        active = active.where(F.col(k).isNotNull())
    return (active.groupBy(*keys)
                  .agg(F.sort_array(F.collect_set(F.to_date(ts)), asc=False).alias(list_as))
                  .withColumn(date_as, _day(through)))


def cumulate_datelist(previous: DataFrame | None, events: DataFrame, keys: Sequence[str],
                      ts: str, day, list_as: str, date_as: str = "current_date_") -> DataFrame:
    """Snapshot of ``day`` from the snapshot of the day before: entities
    active on ``day`` get it prepended, others keep their list, new ones start
    with ``[day]``. ``previous`` may be ``None`` on the first run."""
    today = events.where(on_day(ts, day))
    for k in keys:
        today = today.where(F.col(k).isNotNull())
    today = today.select(*keys).distinct().withColumn("_active", F.lit(True))
    if previous is None:
        joined = today.withColumn(list_as, F.lit(None).cast("array<date>"))
    else:
        joined = previous.select(*keys, list_as).join(today, list(keys), "full")
    carried = F.coalesce(F.col(list_as), empty_array("date"))
    return joined.select(
        *keys,
        F.when(F.col("_active").isNotNull(), F.array_prepend(carried, _day(day)))
         .otherwise(carried).alias(list_as),
        _day(day).alias(date_as))


def activity_calendar(snapshot: DataFrame, keys: Sequence[str], list_as: str, start,
                      through, series_as: str = "series_date") -> DataFrame:
    """One row per entity and calendar day in ``[start, through]``: whether the
    day is in the list and its age in days before ``through``."""
    days = F.sequence(_day(start), _day(through), F.expr("INTERVAL 1 DAY"))
    return (snapshot.select(*keys, list_as, F.explode(days).alias(series_as))
                    .select(*keys, series_as,
                            F.array_contains(list_as, F.col(series_as)).alias("is_active"),
                            F.datediff(_day(through), F.col(series_as)).alias("days_ago")))


def datelist_to_bitmask(snapshot: DataFrame, keys: Sequence[str], list_as: str, as_of,
                        days: int = 31, top_bit: int = 31) -> DataFrame:
    """Per row, the date list as a 32-bit mask (bit ``top_bit - age`` per
    active day of the last ``days``), its bit string, set-bit count and the
    monthly-active flag. A fold over the array: no join, no shuffle."""
    mask = datelist_mask(F.col(list_as), _day(as_of), days, top_bit)
    return (snapshot.select(*keys, mask.alias("datelist_int"))
                    .withColumn("datelist_bits", bits_string(F.col("datelist_int")))
                    .withColumn("active_days", F.bit_count("datelist_int").cast("int"))
                    .withColumn("is_monthly_active", F.col("active_days") > 0))


def datelist_to_bitmask_as_written(snapshot: DataFrame, keys: Sequence[str], list_as: str,
                                   start, as_of, top_bit: int = 32) -> DataFrame:
    """The weighted-sum encoding: ``2^(top_bit - age)`` summed over every row
    of an entity (repeated rows add again) and every listed date in
    ``[start, as_of]``, then wrapped to the low 32 bits."""
    weights = datelist_weight_sum(F.col(list_as), _day(as_of), _day(start), top_bit)
    return (snapshot.select(*keys, weights.alias("_w"))
                    .groupBy(*keys).agg(low_bits(F.sum("_w")).alias("datelist_int"))
                    .withColumn("datelist_bits", bits_string(F.col("datelist_int")))
                    .withColumn("is_monthly_active", F.col("datelist_int") > 0))


def activity_flag(df: DataFrame, mask: str) -> DataFrame:
    """Set-bit count of ``mask`` and whether any bit is set."""
    return (df.withColumn("active_days", F.bit_count(mask).cast("int"))
              .withColumn("is_monthly_active", F.col("active_days") > 0))


def recent_activity_counts(snapshot: DataFrame, keys: Sequence[str], list_as: str,
                           as_of, windows: Sequence[tuple[str, int]]) -> DataFrame:
    """Whether the entity is active on ``as_of`` and, per ``(name, days)``,
    how many listed dates fall in the ``days`` ending on ``as_of``."""
    day = _day(as_of)
    cols = [F.array_contains(list_as, day).alias("active_l1")]
    for name, length in windows:
        lo = F.date_sub(day, length - 1)
        cols.append(F.size(F.filter(list_as, lambda d: (d >= lo) & (d <= day))).cast("int").alias(name))
    return snapshot.select(*keys, *cols)
