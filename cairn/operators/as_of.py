"""The nearest known value before and after each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_values(events: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Add ``before``, the last non-NULL ``value`` up to and including each event,
    and ``after``, the first one from it on. (``keys``, ``ts``) is unique.

    Events are put in order by day, so a key with very many events is shared
    out; what other days hold comes from one row for each day of the key.
    """
    day, rows = "_day", Window.partitionBy(*keys, "_day").orderBy(ts)
    dated = events.withColumn(day, F.to_date(ts))
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(ts), F.col(value)))
    of_days = Window.partitionBy(*keys).orderBy(day)
    days = dated.groupBy(*keys, day).agg(F.max(known)[value].alias("_last"), F.min(known)[value].alias("_first")).select(
        *keys, day,
        F.last("_last", True).over(of_days.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("_first", True).over(of_days.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    within = dated.withColumns({
        "before": F.last(value, True).over(rows.rowsBetween(Window.unboundedPreceding, 0)),
        "after": F.first(value, True).over(rows.rowsBetween(0, Window.unboundedFollowing))})
    return within.join(days, [*keys, day]).select(
        *events.columns, F.coalesce("before", "_earlier").alias("before"), F.coalesce("after", "_later").alias("after"))
