"""Web traffic jobs: activity date lists per host and per user-device pair,
their bitmask encodings, per-host daily metric arrays and user engagement.

Hosts are the exact ``host`` string (case and blanks matter). A hit is one
distinct (user_id, device_id, event_time), NULLs grouping together; it belongs
to the smallest non-NULL host of its rows. Days are calendar dates of the
stored ``event_time`` (no time-zone shift).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.activity import (
    activity_calendar,
    backfill_datelist,
    cumulate_datelist,
    daily_activity,
    datelist_to_bitmask,
    datelist_to_bitmask_as_written,
    recent_activity_counts,
)
from cairn.operators.dedup import deduplicate, distinct_value_counts, repeated_keys
from cairn.operators.engagement import (
    active_user_windows,
    approx_active_user_windows,
    growth_accounting,
    retention_cohorts,
    user_days,
)
from cairn.operators.joins import enrich_distinct
from cairn.operators.metrics import (
    backfill_metric_arrays,
    cumulate_metric_arrays,
    daily_metrics,
    distinct_hits,
)
from cairn.operators.ranking import top_k_with_ties
from cairn.plans.incremental import run_periods
from cairn.session import fresh_dir
from cairn.sources import read_partition, read_table

START = dt.date(2023, 1, 1)
JANUARY_END = dt.date(2023, 1, 31)
SPAN_END = dt.date(2023, 2, 28)
PAIR = ("user_id", "device_id")
HIT_KEY = ("user_id", "device_id", "event_time")
HOST_LIST, PAIR_LIST = "host_activity_datelist", "device_activity_datelist"
PAIR_SNAPSHOT_COLUMNS = ("user_id", "device_id", "browser_type", PAIR_LIST, "current_date_")
REDUCED_COLUMNS = ("current_date_", "month_date", "host", "hit_array", "unique_visitors_array")


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_events")


def _devices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "devices")


# -- deduplication and daily activity ---------------------------------------

def web_events_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One whole event per (user, device, event time); the survivor is arbitrary."""
    return deduplicate(_events(spark, root), HIT_KEY)


def user_device_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Days on which each (user, device) pair was active."""
    return daily_activity(_events(spark, root), PAIR, "event_time")


# -- host date lists ---------------------------------------------------------

def hosts_cumulated_backfill(spark: SparkSession, root: str, through: dt.date = JANUARY_END,
                             first: dt.date = START) -> DataFrame:
    """Host activity date lists from ``first`` as of ``through``, in one job."""
    return backfill_datelist(_events(spark, root), ["host"], "event_time", first, through, HOST_LIST)


def load_host_days(spark: SparkSession, root: str, store: str,
                   first: dt.date = START, through: dt.date = JANUARY_END) -> None:
    """Advance the stored host snapshot one day at a time (resumable)."""
    events = _events(spark, root)

    def step(previous, day):
        return cumulate_datelist(previous, events, ["host"], "event_time", day, HOST_LIST)

    run_periods(spark, store, "current_date_", _days(first, through), step)


def hosts_cumulated_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored host snapshot of 31 January after loading every day in turn."""
    store = store or fresh_dir(spark, "hosts-cumulated")
    load_host_days(spark, root, store)
    return read_partition(spark, store, "current_date_", JANUARY_END).select(
        "host", HOST_LIST, "current_date_")


def host_datelist_int(spark: SparkSession, root: str, first: dt.date = START,
                      through: dt.date = JANUARY_END) -> DataFrame:
    """Each host's activity from ``first`` as a 32-bit mask, ``through`` on top."""
    snapshot = hosts_cumulated_backfill(spark, root, through, first)
    return datelist_to_bitmask(snapshot, ["host"], HOST_LIST, through)


def host_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last active day, active days and raw rows per host."""
    events = _events(spark, root).where(F.col("host").isNotNull())
    day = F.to_date("event_time")
    return events.groupBy("host").agg(
        F.min(day).alias("first_seen"), F.max(day).alias("last_seen"),
        F.count_distinct(day).cast("int").alias("active_days"),
        F.count(F.lit(1)).alias("rows"))


# -- host metrics and reduced arrays ----------------------------------------

def host_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily hits and distinct visitors per host after hit deduplication."""
    return daily_metrics(_events(spark, root))


def host_activity_reduced_backfill(spark: SparkSession, root: str,
                                   through: dt.date = SPAN_END) -> DataFrame:
    """Per-host arrays of daily hits and visitors for the month of ``through``."""
    return backfill_metric_arrays(host_daily_metrics(spark, root), "host", through) \
        .select(*REDUCED_COLUMNS)


def load_host_metric_days(spark: SparkSession, root: str, store: str,
                          first: dt.date = START, through: dt.date = SPAN_END) -> None:
    """Append one day at a time to the stored monthly arrays (resumable)."""
    events = _events(spark, root)

    def step(previous, day):
        return cumulate_metric_arrays(previous, events, "host", day)

    run_periods(spark, store, "current_date_", _days(first, through), step)


def host_activity_reduced_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored arrays of 28 February after loading every day from 1 January."""
    store = store or fresh_dir(spark, "host-activity-reduced")
    load_host_metric_days(spark, root, store)
    return read_partition(spark, store, "current_date_", SPAN_END).select(*REDUCED_COLUMNS)


def host_activity_reduced_as_written(spark: SparkSession, root: str) -> DataFrame:
    """January arrays that start on each host's first active day (no leading
    zeros for late hosts)."""
    return backfill_metric_arrays(host_daily_metrics(spark, root), "host", JANUARY_END,
                                  align=False, start=START).select(*REDUCED_COLUMNS)


def host_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hits, visitor-days and active days per host."""
    daily = host_daily_metrics(spark, root)
    return daily.groupBy("host", "month_date").agg(
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("unique_visitors").cast("bigint").alias("visitor_days"),
        F.count(F.lit(1)).cast("int").alias("active_days"))


def approx_host_daily_visitors(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Exact daily hits with HLL-estimated distinct visitors per host.

    The sketches combine map-side, so the hot host's day costs one small
    sketch per task instead of a shuffle of its distinct users.
    """
    hits = (distinct_hits(_events(spark, root))
            .where(F.col("user_id").isNotNull() & F.col("host").isNotNull()))
    return hits.groupBy("host", F.to_date("event_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("bigint")
         .alias("approx_unique_visitors"))


def top_hosts_by_day(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest hosts of each day by hits, ties kept."""
    daily = host_daily_metrics(spark, root).select("activity_date", "host", "hits")
    return top_k_with_ties(daily, "hits", k, partition_by=["activity_date"])


# -- user-device date lists --------------------------------------------------

def _pair_snapshot(events: DataFrame, devices: DataFrame, first: dt.date, through: dt.date) -> DataFrame:
    lists = backfill_datelist(events, PAIR, "event_time", first, through, PAIR_LIST)
    return enrich_distinct(lists, devices, "device_id", ["browser_type"]).select(*PAIR_SNAPSHOT_COLUMNS)


def user_devices_cumulated_backfill(spark: SparkSession, root: str,
                                    through: dt.date = JANUARY_END, first: dt.date = START) -> DataFrame:
    """(user, device) date lists from ``first`` as of ``through`` with browser types, one
    row per distinct browser type of the device."""
    return _pair_snapshot(_events(spark, root), _devices(spark, root), first, through)


def load_user_device_days(spark: SparkSession, root: str, store: str,
                          first: dt.date = START, through: dt.date = JANUARY_END) -> None:
    """Advance the stored user-device snapshot one day at a time (resumable);
    browser types are looked up afresh each day."""
    # Broadcast, all devices would pass through the driver once a day.
    events, devices = _events(spark, root), _devices(spark, root).hint("merge")

    def step(previous, day):
        pairs = None if previous is None else previous.dropDuplicates(list(PAIR))
        lists = cumulate_datelist(pairs, events, PAIR, "event_time", day, PAIR_LIST)
        return enrich_distinct(lists, devices, "device_id", ["browser_type"]).select(*PAIR_SNAPSHOT_COLUMNS)

    run_periods(spark, store, "current_date_", _days(first, through), step)


def user_devices_cumulated_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored user-device snapshot of 31 January after loading every day."""
    store = store or fresh_dir(spark, "user-devices-cumulated")
    load_user_device_days(spark, root, store)
    return read_partition(spark, store, "current_date_", JANUARY_END).select(*PAIR_SNAPSHOT_COLUMNS)


def user_devices_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot keys repeated because a device has several browser types."""
    snapshot = user_devices_cumulated_backfill(spark, root)
    return repeated_keys(snapshot, ["user_id", "device_id", "current_date_"])


def devices_conflicting_browsers(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose rows disagree on browser type (NULL is a value)."""
    counts = distinct_value_counts(_devices(spark, root), ["device_id"], "browser_type", "browser_types")
    return counts.where(F.col("browser_types") > 1)


def _pairs(spark: SparkSession, root: str, first: dt.date, through: dt.date) -> DataFrame:
    # Every browser row of a pair carries the same date list.
    return user_devices_cumulated_backfill(spark, root, through, first).dropDuplicates(list(PAIR))


def user_device_activity_calendar(spark: SparkSession, root: str, first: dt.date = START,
                                  through: dt.date = JANUARY_END) -> DataFrame:
    """One row per pair and day with an active flag and its age."""
    return activity_calendar(_pairs(spark, root, first, through), PAIR, PAIR_LIST, first, through)


def user_devices_datelist_int(spark: SparkSession, root: str, first: dt.date = START,
                              through: dt.date = JANUARY_END) -> DataFrame:
    """Each pair's activity from ``first`` as a 32-bit mask, ``through`` on top."""
    return datelist_to_bitmask(_pairs(spark, root, first, through), PAIR, PAIR_LIST, through)


def user_devices_datelist_int_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The weighted-sum mask: off-by-one weights, browser rows summed, low 32
    bits kept."""
    snapshot = user_devices_cumulated_backfill(spark, root)
    return datelist_to_bitmask_as_written(snapshot, PAIR, PAIR_LIST, START, JANUARY_END)


def user_device_active_counts(spark: SparkSession, root: str, first: dt.date = START,
                              through: dt.date = JANUARY_END) -> DataFrame:
    """Active on the snapshot day, and active days in the last 7 and 28."""
    return recent_activity_counts(_pairs(spark, root, first, through), PAIR, PAIR_LIST, through,
                                  [("days_active_l7", 7), ("days_active_l28", 28)])


# -- engagement --------------------------------------------------------------

def _user_days(spark: SparkSession, root: str, first: dt.date, through: dt.date,
               distinct: bool = True) -> DataFrame:
    return user_days(_events(spark, root), "user_id", "event_time", first, through, distinct=distinct)


def daily_active_users(spark: SparkSession, root: str, first: dt.date = START,
                       through: dt.date = SPAN_END) -> DataFrame:
    """Exact daily, 7-day and 28-day active users for every day of the span."""
    return active_user_windows(_user_days(spark, root, first, through), "user_id", first, through)


def approx_daily_active_users(spark: SparkSession, root: str, first: dt.date = START,
                              through: dt.date = SPAN_END) -> DataFrame:
    """Daily, 7-day and 28-day active users from unioned daily HLL sketches."""
    return approx_active_user_windows(_user_days(spark, root, first, through, distinct=False), "user_id",
                                      first, through)


def user_growth_accounting(spark: SparkSession, root: str, first: dt.date = START,
                           through: dt.date = SPAN_END) -> DataFrame:
    """Every user's lifecycle state on each day from its first to the span end."""
    return growth_accounting(_user_days(spark, root, first, through), "user_id", through)


def user_retention_cohorts(spark: SparkSession, root: str, first: dt.date = START,
                           through: dt.date = SPAN_END) -> DataFrame:
    """Weekly cohorts by first active week and their later weekly activity."""
    return retention_cohorts(_user_days(spark, root, first, through), "user_id", first, through)


# DuckDB SQL stating what each job above returns, over views named like the tables.

_HITS = """hits AS (
  SELECT user_id, device_id, event_time, min(host) AS host
  FROM web_events GROUP BY user_id, device_id, event_time)"""

HOST_DAILY_METRICS_SQL = "WITH " + _HITS + """
SELECT host, CAST(event_time AS DATE) AS activity_date,
       CAST(date_trunc('month', CAST(event_time AS DATE)) AS DATE) AS month_date,
       count(*) AS hits, count(DISTINCT user_id) AS unique_visitors
FROM hits WHERE user_id IS NOT NULL AND host IS NOT NULL
GROUP BY host, activity_date, month_date
"""

USER_DEVICE_DAILY_ACTIVITY_SQL = """
SELECT DISTINCT user_id, device_id, CAST(event_time AS DATE) AS activity_date
FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL
"""

_JANUARY = "CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'"

HOSTS_CUMULATED_SQL = f"""
SELECT host, list_sort(list_distinct(list(CAST(event_time AS DATE))), 'DESC') AS host_activity_datelist,
       DATE '2023-01-31' AS current_date_
FROM web_events WHERE host IS NOT NULL AND {_JANUARY} GROUP BY host
"""

HOST_DATELIST_INT_SQL = f"""
WITH d AS (SELECT DISTINCT host, CAST(event_time AS DATE) AS d FROM web_events
           WHERE host IS NOT NULL AND {_JANUARY}),
m AS (SELECT host, CAST(sum(CAST(1 AS BIGINT) << (31 - (DATE '2023-01-31' - d))) AS BIGINT) AS datelist_int
      FROM d GROUP BY host)
SELECT host, datelist_int, lpad(bin(datelist_int), 32, '0') AS datelist_bits,
       CAST(bit_count(datelist_int) AS INTEGER) AS active_days, bit_count(datelist_int) > 0 AS is_monthly_active
FROM m
"""

HOST_FIRST_LAST_SEEN_SQL = """
SELECT host, min(CAST(event_time AS DATE)) AS first_seen, max(CAST(event_time AS DATE)) AS last_seen,
       CAST(count(DISTINCT CAST(event_time AS DATE)) AS INTEGER) AS active_days, count(*) AS rows
FROM web_events WHERE host IS NOT NULL GROUP BY host
"""


def _reduced_sql(first: str, through: str, late_start: bool) -> str:
    start = "f0.first_day" if late_start else f"DATE '{first}'"
    return "WITH " + _HITS + f""",
daily AS (SELECT host, CAST(event_time AS DATE) AS d, count(*) AS hits, count(DISTINCT user_id) AS uv
          FROM hits WHERE user_id IS NOT NULL AND host IS NOT NULL
            AND CAST(event_time AS DATE) BETWEEN DATE '{first}' AND DATE '{through}'
          GROUP BY host, d),
f0 AS (SELECT host, min(d) AS first_day FROM daily GROUP BY host),
grid AS (SELECT f0.host, CAST(g.x AS DATE) AS d
         FROM f0, LATERAL (SELECT unnest(generate_series({start}, DATE '{through}', INTERVAL 1 DAY)) AS x) g)
SELECT DATE '{through}' AS current_date_, DATE '{first}' AS month_date, grid.host,
       list(CAST(coalesce(daily.hits, 0) AS BIGINT) ORDER BY grid.d) AS hit_array,
       list(CAST(coalesce(daily.uv, 0) AS BIGINT) ORDER BY grid.d) AS unique_visitors_array
FROM grid LEFT JOIN daily ON daily.host = grid.host AND daily.d = grid.d
GROUP BY grid.host
"""


HOST_ACTIVITY_REDUCED_FEBRUARY_SQL = _reduced_sql("2023-02-01", "2023-02-28", False)
HOST_ACTIVITY_REDUCED_AS_WRITTEN_SQL = _reduced_sql("2023-01-01", "2023-01-31", True)

HOST_MONTHLY_TOTALS_SQL = "WITH m AS (" + HOST_DAILY_METRICS_SQL + """)
SELECT host, month_date, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(unique_visitors) AS BIGINT) AS visitor_days,
       CAST(count(*) AS INTEGER) AS active_days
FROM m GROUP BY host, month_date
"""

TOP_HOSTS_BY_DAY_SQL = "WITH m AS (" + HOST_DAILY_METRICS_SQL + """),
r AS (SELECT activity_date, host, hits,
             CAST(rank() OVER (PARTITION BY activity_date ORDER BY hits DESC) AS INTEGER) AS rank FROM m)
SELECT * FROM r WHERE rank <= 3
"""

_PAIR_LISTS = f"""pairs AS (
  SELECT user_id, device_id,
         list_sort(list_distinct(list(CAST(event_time AS DATE))), 'DESC') AS device_activity_datelist
  FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND {_JANUARY}
  GROUP BY user_id, device_id),
browsers AS (SELECT DISTINCT device_id, browser_type FROM devices),
snap AS (
  SELECT p.user_id, p.device_id, b.browser_type, p.device_activity_datelist,
         DATE '2023-01-31' AS current_date_
  FROM pairs p LEFT JOIN browsers b ON b.device_id = p.device_id)"""

USER_DEVICES_CUMULATED_SQL = "WITH " + _PAIR_LISTS + "\nSELECT * FROM snap\n"

USER_DEVICES_KEY_VIOLATIONS_SQL = "WITH " + _PAIR_LISTS + """
SELECT user_id, device_id, current_date_, count(*) AS rows FROM snap
GROUP BY user_id, device_id, current_date_ HAVING count(*) > 1
"""

DEVICES_CONFLICTING_BROWSERS_SQL = """
WITH v AS (SELECT device_id, browser_type, count(*) AS n FROM devices GROUP BY device_id, browser_type)
SELECT device_id, count(*) AS browser_types, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY device_id HAVING count(*) > 1
"""

USER_DEVICE_ACTIVITY_CALENDAR_SQL = "WITH " + _PAIR_LISTS + """,
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS series_date)
SELECT p.user_id, p.device_id, days.series_date,
       list_contains(p.device_activity_datelist, days.series_date) AS is_active,
       CAST(DATE '2023-01-31' - days.series_date AS INTEGER) AS days_ago
FROM pairs p CROSS JOIN days
"""

USER_DEVICES_DATELIST_INT_SQL = "WITH " + _PAIR_LISTS + """,
m AS (SELECT user_id, device_id,
             CAST(sum(CAST(1 AS BIGINT) << (31 - (DATE '2023-01-31' - x))) AS BIGINT) AS datelist_int
      FROM pairs, unnest(pairs.device_activity_datelist) AS t(x) GROUP BY user_id, device_id)
SELECT user_id, device_id, datelist_int, lpad(bin(datelist_int), 32, '0') AS datelist_bits,
       CAST(bit_count(datelist_int) AS INTEGER) AS active_days, bit_count(datelist_int) > 0 AS is_monthly_active
FROM m
"""

USER_DEVICES_DATELIST_INT_AS_WRITTEN_SQL = "WITH " + _PAIR_LISTS + """,
m AS (SELECT user_id, device_id,
             CAST(sum(CAST(1 AS BIGINT) << (32 - (DATE '2023-01-31' - x))) % 4294967296 AS BIGINT) AS datelist_int
      FROM snap, unnest(snap.device_activity_datelist) AS t(x) GROUP BY user_id, device_id)
SELECT user_id, device_id, datelist_int, lpad(bin(datelist_int), 32, '0') AS datelist_bits,
       datelist_int > 0 AS is_monthly_active
FROM m
"""

USER_DEVICE_ACTIVE_COUNTS_SQL = "WITH " + _PAIR_LISTS + """
SELECT user_id, device_id, list_contains(device_activity_datelist, DATE '2023-01-31') AS active_l1,
       CAST(len(list_filter(device_activity_datelist, lambda x: x BETWEEN DATE '2023-01-25' AND DATE '2023-01-31')) AS INTEGER)
         AS days_active_l7,
       CAST(len(list_filter(device_activity_datelist, lambda x: x BETWEEN DATE '2023-01-04' AND DATE '2023-01-31')) AS INTEGER)
         AS days_active_l28
FROM pairs
"""

_USER_DAYS = """ud AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events
  WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-02-28', INTERVAL 1 DAY)) AS DATE) AS activity_date)"""

DAILY_ACTIVE_USERS_SQL = "WITH " + _USER_DAYS + """
SELECT days.activity_date,
       count(DISTINCT CASE WHEN ud.d = days.activity_date THEN ud.user_id END) AS dau,
       count(DISTINCT CASE WHEN ud.d >= days.activity_date - 6 THEN ud.user_id END) AS wau,
       count(DISTINCT ud.user_id) AS mau
FROM days LEFT JOIN ud ON ud.d BETWEEN days.activity_date - 27 AND days.activity_date
GROUP BY days.activity_date
"""

USER_GROWTH_ACCOUNTING_SQL = "WITH " + _USER_DAYS + """,
f AS (SELECT user_id, min(d) AS first_d FROM ud GROUP BY user_id),
grid AS (SELECT f.user_id, f.first_d, CAST(g.x AS DATE) AS activity_date
         FROM f, LATERAL (SELECT unnest(generate_series(f.first_d, DATE '2023-02-28', INTERVAL 1 DAY)) AS x) g),
s AS (SELECT grid.*, a.d IS NOT NULL AS on_day, p.d IS NOT NULL AS on_prev FROM grid
      LEFT JOIN ud a ON a.user_id = grid.user_id AND a.d = grid.activity_date
      LEFT JOIN ud p ON p.user_id = grid.user_id AND p.d = grid.activity_date - 1)
SELECT user_id, activity_date,
       CASE WHEN on_day AND activity_date = first_d THEN 'new' WHEN on_day AND on_prev THEN 'retained'
            WHEN on_day THEN 'resurrected' WHEN on_prev THEN 'churned' ELSE 'stale' END AS state,
       first_d AS first_active_date,
       max(CASE WHEN on_day THEN activity_date END) OVER (
         PARTITION BY user_id ORDER BY activity_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS last_active_date,
       CAST(activity_date - first_d AS INTEGER) AS days_since_first
FROM s
"""

USER_RETENTION_COHORTS_SQL = "WITH " + _USER_DAYS + """,
b AS (SELECT DISTINCT user_id, CAST(floor((d - DATE '2023-01-01') / 7) AS INTEGER) AS blk FROM ud),
c AS (SELECT user_id, min(blk) AS cohort FROM b GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY cohort),
grid AS (SELECT cohort, cohort_users, CAST(unnest(generate_series(0, 8 - cohort)) AS INTEGER) AS week_offset
         FROM sizes),
act AS (SELECT c.cohort, b.blk - c.cohort AS week_offset, count(*) AS active_users
        FROM b JOIN c USING (user_id) GROUP BY c.cohort, b.blk - c.cohort)
SELECT CAST(DATE '2023-01-01' + 7 * g.cohort AS DATE) AS cohort_start, g.week_offset, g.cohort_users,
       coalesce(a.active_users, 0) AS active_users,
       coalesce(a.active_users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN act a ON a.cohort = g.cohort AND a.week_offset = g.week_offset
"""


def host_visitor_retention(spark: SparkSession, root: str, first_month: dt.date = START,
                           second_month: dt.date = dt.date(2023, 2, 1)) -> DataFrame:
    """Per host: distinct January visitors, how many of them visit again in
    February, and that share. Visitors are the users of deduplicated hits, as
    in the daily metrics; distinct (host, month, user) combine map-side, so the
    hot host costs partial rows, not its events."""
    events = _events(spark, root)
    hits = distinct_hits(events.where(F.col("user_id").isNotNull())).where(F.col("host").isNotNull())
    month = F.trunc(F.to_date("event_time"), "month")
    visits = hits.select("host", "user_id", month.alias("_month")).distinct()
    first, second = F.lit(first_month), F.lit(second_month)
    per_user = (visits.where(F.col("_month").isin(first, second))
                      .groupBy("host", "user_id")
                      .agg(F.max(F.col("_month") == first).alias("_first"),
                           F.max(F.col("_month") == second).alias("_second"))
                      .where("_first"))
    return (per_user.groupBy("host")
                    .agg(F.count(F.lit(1)).alias("first_month_visitors"),
                         F.sum(F.col("_second").cast("int")).cast("bigint").alias("returning_visitors"))
                    .withColumn("retention", F.col("returning_visitors") / F.col("first_month_visitors")))


HOST_VISITOR_RETENTION_SQL = "WITH " + _HITS + """,
v AS (SELECT DISTINCT host, user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM hits
      WHERE user_id IS NOT NULL AND host IS NOT NULL),
jan AS (SELECT host, user_id FROM v WHERE m = DATE '2023-01-01'),
feb AS (SELECT host, user_id FROM v WHERE m = DATE '2023-02-01')
SELECT jan.host, count(*) AS first_month_visitors,
       CAST(count(feb.user_id) AS BIGINT) AS returning_visitors,
       count(feb.user_id) / count(*) AS retention
FROM jan LEFT JOIN feb ON feb.host = jan.host AND feb.user_id = jan.user_id
GROUP BY jan.host
"""
