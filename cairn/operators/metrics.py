"""Daily metrics and reduced facts: one array slot per day of the month.

Events are first reduced to hits (one per user, device and instant), then to
(entity, day) values, so the arrays cost days, not events, however hot an
entity is. ``cumulate_metric_arrays`` appends one day to a stored month of
arrays; ``backfill_metric_arrays`` builds the arrays of any day in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.activity import _day, on_day


def distinct_hits(events: DataFrame, keys: Sequence[str] = ("user_id", "device_id"),
                  ts: str = "event_time", host: str = "host") -> DataFrame:
    """One hit per distinct (``keys``, ``ts``), NULLs grouping together; the hit
    takes the smallest non-NULL ``host`` of its rows (binary order)."""
    return events.groupBy(*keys, ts).agg(F.min(host).alias(host))


def daily_metrics(events: DataFrame, entity: str = "host", user: str = "user_id",
                  device: str = "device_id", ts: str = "event_time",
                  date_as: str = "activity_date", day=None) -> DataFrame:
    """Per (entity, day): ``month_date``, ``hits`` and ``unique_visitors``.

    Hits with a NULL user or entity are dropped after deduplication (a NULL
    device is kept); a NULL user drops its whole hit group, so that filter
    runs first. Three aggregations, each combining map-side before its
    exchange: hits on (user, device, instant), which spreads even a hot user;
    hits per (entity, day, user); then hits and visitors per (entity, day),
    where a hot entity arrives as one partial row per task. With ``day`` the
    events are one day's and the result is grouped by entity alone,
    partitioned ready for a join on it.
    """
    hits = (distinct_hits(events.where(F.col(user).isNotNull()), (user, device), ts, entity)
            .where(F.col(entity).isNotNull()))
    date = F.to_date(ts) if day is None else _day(day)
    per_user = hits.groupBy(entity, date.alias(date_as), user).agg(F.count(F.lit(1)).alias("_hits"))
    keys = [entity, date_as] if day is None else [entity]
    out = per_user.groupBy(*keys).agg(F.sum("_hits").cast("bigint").alias("hits"),
                                      F.count(F.lit(1)).cast("bigint").alias("unique_visitors"))
    if day is not None:
        out = out.withColumn(date_as, _day(day))
    return out.select(entity, date_as, F.trunc(date_as, "month").alias("month_date"),
                      "hits", "unique_visitors")


def _slot(metric: str):
    def value(d: Column) -> Column:
        return F.coalesce(F.try_element_at(F.col("_m"), d)[metric], F.lit(0).cast("bigint"))
    return value


def _slots(per_day: Sequence[str], arrays: Sequence[str], first, through) -> list:
    days = F.sequence(first, through, F.expr("INTERVAL 1 DAY"))
    return [F.transform(days, _slot(m)).alias(a) for m, a in zip(per_day, arrays)]


def backfill_metric_arrays(daily: DataFrame, entity: str, through,
                           metrics: Sequence[str] = ("hits", "unique_visitors"),
                           arrays: Sequence[str] = ("hit_array", "unique_visitors_array"),
                           date_col: str = "activity_date", align: bool = True,
                           start=None) -> DataFrame:
    """Arrays as of ``through`` for the month of ``through``.

    ``align=True``: one slot per day from the first of the month, 0 on idle
    days, so a late entity gets leading zeros. ``align=False`` starts each
    entity's arrays on its first active day in ``[start, through]`` (default
    start: the first of the month).
    """
    end = _day(through)
    month = F.trunc(end, "month")
    first_day = month if start is None else _day(start)
    rows = daily.where((F.col(date_col) >= first_day) & (F.col(date_col) <= end))
    per = (rows.groupBy(entity)
               .agg(F.map_from_entries(F.collect_list(F.struct(
                        F.col(date_col), F.struct(*[F.col(m).cast("bigint").alias(m) for m in metrics])))).alias("_m"),
                    F.min(date_col).alias("_first")))
    begin = month if align else F.col("_first")
    return per.select(end.alias("current_date_"), (month if align else F.trunc(first_day, "month")).alias("month_date"),
                      entity, *_slots(metrics, arrays, begin, end))


def cumulate_metric_arrays(previous: DataFrame | None, events: DataFrame, entity: str, day,
                           metrics: Sequence[str] = ("hits", "unique_visitors"),
                           arrays: Sequence[str] = ("hit_array", "unique_visitors_array"),
                           align: bool = True, ts: str = "event_time") -> DataFrame:
    """Arrays of ``day`` from those of the day before.

    Entities with hits append the day's values, known ones without append 0.
    With ``align`` an entity first seen on day k of the month starts with k-1
    zeros, and on the first of a month the arrays restart from that day's
    entities only.
    """
    d = _day(day)
    today = (daily_metrics(events.where(on_day(ts, day)), entity, ts=ts, day=day)
             .select(entity, *[F.col(m).cast("bigint").alias(f"_t_{m}") for m in metrics]))
    month = F.trunc(d, "month")
    restart = align and _is_first_of_month(day)
    if previous is None or restart:
        joined = today
        for a in arrays:
            joined = joined.withColumn(a, F.lit(None).cast("array<bigint>"))
        joined = joined.withColumn("month_date", F.lit(None).cast("date"))
    else:
        joined = previous.select(entity, "month_date", *arrays).join(today, entity, "full")
    lead = F.array_repeat(F.lit(0).cast("bigint"), F.datediff(d, month)) if align else F.array().cast("array<bigint>")
    cols = []
    for m, a in zip(metrics, arrays):
        t = F.col(f"_t_{m}")
        cols.append(F.when(F.col(a).isNull(), F.concat(lead, F.array(t)))
                     .when(t.isNull(), F.array_append(a, F.lit(0).cast("bigint")))
                     .otherwise(F.array_append(a, t)).alias(a))
    month_out = month if align else F.coalesce(F.col("month_date"), month)
    return joined.select(d.alias("current_date_"), month_out.alias("month_date"), entity, *cols)


def _is_first_of_month(day) -> bool:
    import datetime as dt
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.day == 1
