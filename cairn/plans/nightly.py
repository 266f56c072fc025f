"""The nightly load: activity lists and daily host counts, brought up to date
from the hits received on one day, however late these are.

Each load adds the rows that changed under its own ``load_date``, and the newest
row of a key is its present value. So a load writes as much as changed, running
it again only replaces its own rows, and every earlier state can still be read.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.activity import on_day
from cairn.operators.arrivals import changed_day_counts, extend_datelists, unseen_rows
from cairn.session import fresh_dir
from cairn.sources import (read_bucketed_partitions, read_table, replace_bucketed_partition, replace_partition,
                           stored_partitions)

LISTS = {"user_devices": ("user_id", "device_id"), "hosts": ("host",)}
KEYS = LISTS | {"host_days": ("host", "activity_date")}
STORED = {
    "user_devices": "user_id bigint, device_id bigint, activity_datelist array<date>, is_new boolean, load_date date",
    "hosts": "host string, activity_datelist array<date>, is_new boolean, load_date date",
    "host_days": "host string, activity_date date, hits bigint, unique_visitors bigint, is_new boolean, load_date date",
}
# Every load looks up the day's pairs among all stored lists, which are therefore kept
# in buckets and never shuffled. A store keeps the number it was begun with.
BUCKETS = {"user_devices": 16}
HITS = "host string, user_id bigint, device_id bigint, event_time timestamp_ntz, activity_date date, load_date date"


def _changes(spark: SparkSession, store: str, table: str) -> DataFrame:
    try:
        return spark.read.schema(STORED[table]).parquet(f"{store}/{table}")
    except AnalysisException:
        return spark.createDataFrame([], STORED[table])


def stored_lists(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Every version of the activity lists in ``table``, for joins on its keys."""
    if table not in BUCKETS:
        return _changes(spark, store, table)
    return read_bucketed_partitions(spark, f"{store}/{table}", "load_date", STORED[table], LISTS[table], BUCKETS[table])


def _hits(spark: SparkSession, store: str, dates: list[str]) -> DataFrame:
    """The distinct hits stored for calendar ``dates``."""
    try:
        return (spark.read.schema(HITS).option("basePath", f"{store}/hits")
                     .parquet(f"{store}/hits/activity_date={{{','.join(dates)}}}"))
    except AnalysisException:
        return spark.createDataFrame([], HITS)


def read_loaded(spark: SparkSession, store: str, table: str, as_of: dt.date | None = None) -> DataFrame:
    """``user_devices``, ``hosts`` or ``host_days`` as they stand now, or stood
    after the load of ``as_of``."""
    rows = _changes(spark, store, table)
    if as_of is not None:
        rows = rows.where(F.col("load_date") <= F.lit(as_of))
    values = [c for c in rows.columns if c not in (*KEYS[table], "is_new", "load_date")]
    return (rows.groupBy(*KEYS[table]).agg(F.max_by(F.struct(*values), "load_date").alias("_last"))
                .select(*KEYS[table], "_last.*"))


def load_arrival_day(spark: SparkSession, arrivals: DataFrame, store: str, day: dt.date) -> None:
    """Load, or load again, the hits received on ``day``.

    Reads that day's arrivals, the lists stored before, and the stored hits of
    the calendar dates that the arrivals belong to. ``host_days`` is written
    last and shows that the day is done.
    """
    today, earlier = arrivals.where(on_day("received_at", day)), F.col("load_date") < F.lit(day)

    def add_dates(table: str) -> None:
        lists = extend_datelists(stored_lists(spark, store, table).where(earlier), today, LISTS[table],
                                 "event_time", "activity_datelist", "load_date")
        if table in BUCKETS:
            replace_bucketed_partition(lists, f"{store}/{table}", "load_date", day, LISTS[table], BUCKETS[table])
        else:
            replace_partition(lists, f"{store}/{table}", "load_date", day)

    with ThreadPoolExecutor(len(LISTS)) as jobs:
        lists = jobs.map(add_dates, LISTS)
        hits = (today.where("host IS NOT NULL AND user_id IS NOT NULL")
                     .select("host", "user_id", "device_id", "event_time", F.to_date("event_time").alias("activity_date")))
        # At most one value per calendar date; the folders of other dates are not even listed.
        dates = [str(r[0]) for r in hits.select("activity_date").distinct().collect()]
        unseen = unseen_rows(hits, _hits(spark, store, dates).where(earlier).drop("load_date"))
        (unseen.withColumn("load_date", F.lit(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("activity_date", "load_date").parquet(f"{store}/hits"))
        list(lists)
    known = (_hits(spark, store, dates).where(F.col("load_date") <= F.lit(day))
             .withColumn("_new", F.col("load_date") == F.lit(day)))
    replace_partition(changed_day_counts(known, "host", "activity_date", "user_id", "_new"),
                      f"{store}/host_days", "load_date", day)


def load_arrivals(spark: SparkSession, root: str, store: str, through: dt.date | None = None) -> None:
    """Load each day with arrivals that is not loaded yet, in order, up to ``through``."""
    arrivals = read_table(spark, root, "web_arrivals")
    days = sorted(r[0] for r in arrivals.select(F.to_date("received_at")).distinct().collect())
    done = max(stored_partitions(spark, f"{store}/host_days", "load_date"), default="")
    for day in days:
        if str(day) > done and (through is None or day <= through):
            load_arrival_day(spark, arrivals, store, day)


def load_report(spark: SparkSession, store: str) -> DataFrame:
    """Per load and table: keys added, keys changed and keys held afterwards."""
    runs = spark.createDataFrame([(dt.date.fromisoformat(d), t) for t in KEYS
                                  for d in stored_partitions(spark, f"{store}/host_days", "load_date")],
                                 "load_date date, table_name string")
    counts = None
    for table in KEYS:
        own = (_changes(spark, store, table).groupBy("load_date")
               .agg(F.count_if("is_new").alias("rows_added"), F.count_if(~F.col("is_new")).alias("rows_changed"))
               .withColumn("table_name", F.lit(table)))
        counts = own if counts is None else counts.unionByName(own)
    so_far = Window.partitionBy("table_name").orderBy("load_date")
    return (runs.join(counts, ["load_date", "table_name"], "left").fillna(0, ["rows_added", "rows_changed"])
                .withColumn("rows_total", F.sum("rows_added").over(so_far)))


def web_nightly_load(spark: SparkSession, root: str, store: str | None = None,
                     through: dt.date | None = None) -> DataFrame:
    """What each nightly load of the collector's log added and changed."""
    store = store or fresh_dir(spark, "nightly")
    load_arrivals(spark, root, store, through)
    return load_report(spark, store)


WEB_NIGHTLY_LOAD_SQL = """
WITH arrivals AS (
  SELECT *, CAST(event_time AS DATE) AS day, CAST(received_at AS DATE) AS load_date FROM web_arrivals),
-- The load in which each part of a key's value first came in.
parts AS (
  SELECT 'user_devices' AS table_name, {'u': user_id, 'd': device_id, 'h': NULL, 't': NULL} AS key, min(load_date) AS load_date
  FROM arrivals WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY user_id, device_id, day
  UNION ALL
  SELECT 'hosts', {'u': NULL, 'd': NULL, 'h': host, 't': NULL}, min(load_date)
  FROM arrivals WHERE host IS NOT NULL GROUP BY host, day
  UNION ALL
  SELECT 'host_days', {'u': NULL, 'd': NULL, 'h': host, 't': day}, min(load_date)
  FROM arrivals WHERE host IS NOT NULL AND user_id IS NOT NULL GROUP BY host, day, user_id, device_id, event_time),
changes AS (
  SELECT *, load_date = min(load_date) OVER (PARTITION BY table_name, key) AS is_new
  FROM (SELECT DISTINCT * FROM parts)),
runs AS (
  SELECT * FROM (SELECT DISTINCT load_date FROM arrivals), (SELECT unnest(['user_devices', 'hosts', 'host_days']) AS table_name))
SELECT load_date, table_name, count(*) FILTER (is_new) AS rows_added, count(*) FILTER (NOT is_new) AS rows_changed,
       CAST(sum(count(*) FILTER (is_new)) OVER (PARTITION BY table_name ORDER BY load_date) AS BIGINT) AS rows_total
FROM runs LEFT JOIN changes USING (load_date, table_name)
GROUP BY load_date, table_name
"""
