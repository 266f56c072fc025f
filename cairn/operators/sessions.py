"""Sessions (event sequences cut at gaps) and ordered steps through events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, keys: Sequence[str], ts: str, gap_minutes: int, value: str,
             count_as: str = "hits", values_as: str = "hosts") -> DataFrame:
    """Sessions of each entity: an event ``gap_minutes`` or more after the one
    before it starts a new one.

    Events that share a stretch of the day shorter than the gap always belong
    together, so they are first counted per stretch, before any shuffle. Only
    stretches are put in order, and a day has few of them, however many events
    an entity has. Returns the keys, ``session_start``, ``session_end``, the
    number of events and of distinct non-NULL ``value``s.
    """
    minute = F.hour(ts) * 60 + F.minute(ts)
    stretches = events.groupBy(*keys, F.to_date(ts).alias("_day"), F.floor(minute / gap_minutes).alias("_part")).agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_rows"),
        F.collect_set(value).alias("_values"))
    ordered = Window.partitionBy(*keys).orderBy("_start")
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    opens = F.coalesce(F.col("_start") - F.lag("_end").over(ordered) >= gap, F.lit(True))
    numbered = (stretches.withColumn("_opens", opens.cast("int"))
                .withColumn("_session", F.sum("_opens").over(ordered)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_rows").alias(count_as),
        F.size(F.array_distinct(F.flatten(F.collect_list("_values")))).cast("bigint").alias(values_as)).drop("_session")


def ordered_steps(events: DataFrame, keys: Sequence[str], ts: str, steps: dict[str, Column]) -> DataFrame:
    """Per entity that took the first step, when it took each of ``steps``.

    A step counts from the moment of the one before it: its time is that of the
    first matching event then or later, NULL when there is none. Each step is an
    aggregate that combines before the shuffle, so no sequence is gathered.
    """
    reached = None
    for name, matches in steps.items():
        rows = events.where(matches).select(*keys, F.col(ts).alias("_at"))
        if reached is None:
            reached, before = rows.groupBy(*keys).agg(F.min("_at").alias(name)), name
            continue
        # Events of a step are few beside page views; a busy entity is split on the join.
        later = (rows.distinct().join(reached.select(*keys, before), list(keys)).where(F.col("_at") >= F.col(before))
                     .groupBy(*keys).agg(F.min("_at").alias(name)))
        reached, before = reached.join(later, list(keys), "left"), name
    return reached
