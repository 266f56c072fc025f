"""Streaming web-event jobs run to completion over the current table.

Each job reads ``web_events`` as a file stream, processes everything that is
there (``availableNow``), and returns the batch view of its sink. New files
added beside the table arrive as new micro-batches on the next run, which
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.session import fresh_dir
from cairn.sources import stream_table
from cairn.streaming.arrivals import first_arrivals_stream, read_hits_by_arrival
from cairn.streaming.web import (
    WEB_COLUMNS,
    host_daily_hits_stream,
    host_hourly_stream,
    ingest_web_events,
    read_host_daily_hits,
    read_host_hourly,
    read_user_device_activity,
    start_keyed_counts,
    start_late_events_report,
    user_device_days_stream,
)


def _events(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, root, "web_events", max_files)


def stream_web_events_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct web events ingested by a restartable stream into a table
    partitioned by event date."""
    store = store or fresh_dir(spark, "web-events-ingest")
    ingest_web_events(_events(spark, root), f"{store}/table", f"{store}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{store}/table").select(*WEB_COLUMNS, "event_date")


def stream_host_daily_hits(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-host daily hits and distinct visitors maintained by a stream."""
    store = store or fresh_dir(spark, "host-daily-hits")
    start_keyed_counts(host_daily_hits_stream(_events(spark, root)), f"{store}/counts",
                       f"{store}/checkpoint").awaitTermination()
    return read_host_daily_hits(spark, f"{store}/counts")


def stream_host_daily_hits_by_arrival(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-host daily hits and visitors after each day of arrivals, late hits included."""
    store = store or fresh_dir(spark, "hits-by-arrival")
    start_keyed_counts(first_arrivals_stream(stream_table(spark, root, "web_arrivals")), f"{store}/hits",
                       f"{store}/checkpoint").awaitTermination()
    return read_hits_by_arrival(spark, f"{store}/hits")


def stream_host_hourly_traffic(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Requests and distinct users per host and event-time hour."""
    store = store or fresh_dir(spark, "host-hourly")
    start_keyed_counts(host_hourly_stream(_events(spark, root)), f"{store}/counts",
                       f"{store}/checkpoint").awaitTermination()
    return read_host_hourly(spark, f"{store}/counts")


def stream_user_device_activity(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """First and last active day and active days per (user, device)."""
    store = store or fresh_dir(spark, "user-device-activity")
    start_keyed_counts(user_device_days_stream(_events(spark, root)), f"{store}/counts",
                       f"{store}/checkpoint").awaitTermination()
    return read_user_device_activity(spark, f"{store}/counts")


LATE_REPORT_SCHEMA = ("url string, referrer string, user_id bigint, device_id bigint, host string, "
                      "event_time timestamp_ntz, event_date date, watermark timestamp_ntz, batch_id int")


def stream_late_events_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Events that arrived after the stream's watermark had passed their whole
    day, with the watermark they met and the micro-batch they came in."""
    store = store or fresh_dir(spark, "late-events")
    start_late_events_report(_events(spark, root), f"{store}/report", f"{store}/progress",
                             f"{store}/checkpoint").awaitTermination()
    return spark.read.schema(LATE_REPORT_SCHEMA).parquet(f"{store}/report")


# DuckDB SQL stating what each stream's result equals once the whole
# table has arrived, over views named like the tables.

WEB_EVENTS_INGEST_SQL = """
SELECT DISTINCT url, referrer, user_id, device_id, host, event_time, CAST(event_time AS DATE) AS event_date
FROM web_events
"""

HOST_DAILY_HITS_SQL = """
SELECT host, CAST(event_time AS DATE) AS activity_date, count(*) AS hits,
       count(DISTINCT user_id) AS unique_visitors
FROM (SELECT DISTINCT host, user_id, device_id, event_time FROM web_events
      WHERE host IS NOT NULL AND user_id IS NOT NULL)
GROUP BY host, activity_date
"""

HOST_HOURLY_TRAFFIC_SQL = """
SELECT host, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests, count(DISTINCT user_id) AS users
FROM web_events WHERE host IS NOT NULL GROUP BY host, window_start
"""

USER_DEVICE_ACTIVITY_SQL = """
SELECT user_id, device_id, min(CAST(event_time AS DATE)) AS first_active_date,
       max(CAST(event_time AS DATE)) AS last_active_date,
       CAST(count(DISTINCT CAST(event_time AS DATE)) AS INTEGER) AS active_days
FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY user_id, device_id
"""

HOST_DAILY_HITS_BY_ARRIVAL_SQL = """
WITH hits AS (SELECT host, user_id, CAST(event_time AS DATE) AS activity_date, CAST(min(received_at) AS DATE) AS arrival_date
              FROM web_arrivals WHERE host IS NOT NULL AND user_id IS NOT NULL
              GROUP BY host, user_id, device_id, event_time),
versions AS (SELECT DISTINCT arrival_date, host, activity_date FROM hits)
SELECT v.arrival_date, v.host, v.activity_date, count(*) AS hits, count(DISTINCT h.user_id) AS unique_visitors
FROM versions v JOIN hits h ON h.host = v.host AND h.activity_date = v.activity_date AND h.arrival_date <= v.arrival_date
GROUP BY v.arrival_date, v.host, v.activity_date
"""
