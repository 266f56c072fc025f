"""User engagement: active-user windows, lifecycle states and retention.

All start from distinct (user, day) activity, which combines map-side, and
then work per user inside one shuffle on the user key. Only per-day totals,
bounded by the length of the calendar, meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.activity import _day


def user_days(events: DataFrame, user: str, ts: str, start, end,
              date_as: str = "activity_date", distinct: bool = True) -> DataFrame:
    """Distinct (user, calendar day) in ``[start, end]``, anonymous rows dropped.

    With ``distinct=False`` repeats stay, which saves a shuffle where they do
    not matter."""
    d = F.to_date(ts)
    days = (events.where(F.col(user).isNotNull() & (d >= _day(start)) & (d <= _day(end)))
                  .select(user, d.alias(date_as)))
    return days.distinct() if distinct else days


def _calendar(spark: SparkSession, start, end, date_as: str) -> DataFrame:
    import datetime as dt
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return spark.range(0, (e - s).days + 1).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(date_as))


def active_user_windows(activity: DataFrame, user: str, start, end,
                        windows: Sequence[tuple[str, int]] = (("dau", 1), ("wau", 7), ("mau", 28)),
                        date_as: str = "activity_date") -> DataFrame:
    """Exact distinct users active in the ``days`` ending on each calendar day.

    A user active on day d counts for the windows ending on d .. d + days - 1.
    Per user, consecutive active days give overlapping spans; each day adds
    only the part not already covered by the previous active day, so every
    user-day emits at most one +1 and one -1 per window. Summing those changes
    per day and running the total over the calendar gives the counts, with no
    per-window copy of the activity.
    """
    by_user = Window.partitionBy(user).orderBy(date_as)
    activity = activity.withColumn("_prev", F.lag(date_as).over(by_user))
    prev = F.col("_prev")
    edges = []
    for i, (_, length) in enumerate(windows):
        begin = F.when(prev.isNull(), F.col(date_as)).otherwise(
            F.greatest(F.col(date_as), F.date_add(prev, length)))
        finish = F.date_add(F.col(date_as), length)
        for day, delta in ((begin, 1), (finish, -1)):
            edges.append(F.struct(day.alias("day"),
                                  *[F.lit(delta if j == i else 0).alias(f"d{j}") for j in range(len(windows))]))
    changes = activity.select(F.inline(F.array(*edges)))
    spark = activity.sparkSession
    zero = _calendar(spark, start, end, "day").select(
        "day", *[F.lit(0).alias(f"d{j}") for j in range(len(windows))])
    per_day = changes.unionByName(zero).groupBy("day").agg(
        *[F.sum(f"d{j}").alias(f"d{j}") for j in range(len(windows))])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select("day", *[F.sum(f"d{j}").over(running).cast("bigint").alias(name)
                                     for j, (name, _) in enumerate(windows)])
    return (totals.where((F.col("day") >= _day(start)) & (F.col("day") <= _day(end)))
                  .withColumnRenamed("day", date_as))


def approx_active_user_windows(activity: DataFrame, user: str, start, end,
                               windows: Sequence[tuple[str, int]] = (("approx_dau", 1), ("approx_wau", 7), ("approx_mau", 28)),
                               date_as: str = "activity_date", lg_config_k: int = 14) -> DataFrame:
    """Distinct users per trailing window from mergeable HLL sketches.

    One sketch per day is built with partial aggregation; a window's estimate
    is the union of its days' sketches. ``activity`` may repeat its rows.
    """
    daily = activity.groupBy(date_as).agg(F.hll_sketch_agg(user, lg_config_k).alias("_sketch"))
    spark = activity.sparkSession
    calendar = _calendar(spark, start, end, date_as)
    # Windows ending on a day without activity still need their estimate:
    # every calendar day gets an (empty) row before the window runs.
    filled = calendar.join(daily.select(date_as, "_sketch"), date_as, "left") \
                     .withColumn("_n", F.datediff(F.col(date_as), F.lit(_day(start))))
    cols = []
    for name, length in windows:
        frame = Window.orderBy("_n").rangeBetween(-(length - 1), 0)
        cols.append(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sketch", True).over(frame)),
                               F.lit(0)).cast("bigint").alias(name))
    return filled.select(date_as, *cols)


def growth_accounting(activity: DataFrame, user: str, end,
                      date_as: str = "activity_date") -> DataFrame:
    """One row per user and day from its first active day to ``end`` with its
    lifecycle state: new, retained, resurrected, churned or stale.

    Each active day expands to itself and the idle days up to the next active
    day, so no join against a calendar is needed.
    """
    by_user = Window.partitionBy(user).orderBy(date_as)
    so_far = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = activity.select(
        user, F.col(date_as).alias("_active"),
        F.first(date_as).over(so_far).alias("first_active_date"),
        F.lag(date_as).over(by_user).alias("_prev"),
        F.lead(date_as).over(by_user).alias("_next"))
    days = F.sequence(F.col("_active"), F.coalesce(F.date_sub("_next", 1), _day(end)))
    rows = marked.select("*", F.explode(days).alias(date_as))
    state = (F.when(F.col(date_as) == F.col("_active"),
                    F.when(F.col("_active") == F.col("first_active_date"), "new")
                     .when(F.col("_prev") == F.date_sub("_active", 1), "retained")
                     .otherwise("resurrected"))
              .when(F.col(date_as) == F.date_add("_active", 1), "churned")
              .otherwise("stale"))
    return rows.select(user, date_as, state.alias("state"), "first_active_date",
                       F.col("_active").alias("last_active_date"),
                       F.datediff(date_as, "first_active_date").alias("days_since_first"))


def retention_cohorts(activity: DataFrame, user: str, start, end, block_days: int = 7,
                      date_as: str = "activity_date") -> DataFrame:
    """Of the users first seen in each block of ``block_days`` from ``start``,
    how many are active in each later block (zero rows included)."""
    origin = _day(start)
    block = F.floor(F.datediff(date_as, origin) / block_days).cast("int")
    import datetime as dt
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    last_block = (e - s).days // block_days
    per_user = activity.groupBy(user).agg(F.collect_set(block).alias("_blocks"))
    per_user = per_user.select(F.array_min("_blocks").alias("_cohort"), "_blocks")
    active = (per_user.select("_cohort", F.explode("_blocks").alias("_block"))
                      .groupBy("_cohort", F.col("_block") - F.col("_cohort"))
                      .agg(F.count(F.lit(1)).alias("active_users"))
                      .toDF("_cohort", "week_offset", "active_users"))
    sizes = per_user.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.select("_cohort", "cohort_users",
                        F.explode(F.sequence(F.lit(0), F.lit(last_block) - F.col("_cohort"))).alias("week_offset"))
    out = grid.join(active, ["_cohort", "week_offset"], "left")
    return out.select(F.date_add(origin, F.col("_cohort") * block_days).alias("cohort_start"),
                      F.col("week_offset").cast("int").alias("week_offset"),
                      F.col("cohort_users").cast("bigint").alias("cohort_users"),
                      F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
                      (F.coalesce("active_users", F.lit(0)) / F.col("cohort_users")).alias("retention"))
