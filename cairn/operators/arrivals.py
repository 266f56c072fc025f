"""Merge one day of arrivals into what earlier days left.

Only keys that gain something come out, each with its new value in full and
``is_new``, which tells keys seen for the first time from changed ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import empty_array
from cairn.operators.activity import daily_activity


def extend_datelists(versions: DataFrame, events: DataFrame, keys: Sequence[str], ts: str,
                     list_as: str, version: str) -> DataFrame:
    """Activity lists, newest date first, of the keys for which ``events`` hold new dates.

    ``versions`` may hold several lists of a key; the one with the largest
    ``version`` counts. It is joined to the keys of ``events`` before the latest
    is chosen, so a small day never regroups all that is stored.
    """
    new = daily_activity(events, keys, ts, "_date").groupBy(*keys).agg(F.collect_set("_date").alias("_new"))
    known = (new.join(versions.select(*keys, list_as, version), list(keys), "left")
                .groupBy(*keys).agg(F.any_value("_new").alias("_new"), F.max_by(list_as, version).alias("_old")))
    merged = F.array_union(F.coalesce("_old", empty_array("date")), "_new")
    return (known.select(*keys, F.sort_array(merged, asc=False).alias(list_as), F.col("_old").isNull().alias("is_new"),
                         F.coalesce(F.size("_old"), F.lit(0)).alias("_before"))
                 .where(F.col("is_new") | (F.size(list_as) > F.col("_before"))).drop("_before"))


def unseen_rows(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct ``rows`` that ``seen`` does not hold, NULL equal to NULL."""
    rows = rows.distinct()
    same = [rows[c].eqNullSafe(seen[c]) for c in rows.columns]
    return rows.join(seen, same, "left_anti")


def changed_day_counts(hits: DataFrame, entity: str, date: str, user: str, is_new: str) -> DataFrame:
    """Hits and distinct users of each (entity, date) that has a hit marked ``is_new``.

    ``hits`` are distinct. They are summed per user first, so the days of a
    crowded entity are spread over its users.
    """
    per_user = hits.groupBy(entity, date, user).agg(
        F.count(F.lit(1)).alias("_hits"), F.count_if(is_new).alias("_new"))
    return (per_user.groupBy(entity, date)
                    .agg(F.sum("_hits").alias("hits"), F.count(F.lit(1)).alias("unique_visitors"), F.sum("_new").alias("_new"))
                    .where("_new > 0")
                    .select(entity, date, "hits", "unique_visitors", (F.col("_new") == F.col("hits")).alias("is_new")))
