"""Streams replayed as arrival files, stopped part way and resumed from their
checkpoints, must end with the same rows as the batch answer."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cairn.plans import streams
from cairn.sources import SCHEMAS, stream_table
from cairn.streaming.arrivals import first_arrivals_stream, read_hits_by_arrival
from cairn.streaming.web import (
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
from tests.oracle import assert_same, duck

PARTS = 12


def _arrivals(data_dir, folder, first, last):
    """Copy rows of the regular table, in table (arrival) order, into arrival
    files ``first``..``last - 1`` of ``PARTS``."""
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "web_events.parquet"))
    size = -(-table.num_rows // PARTS)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"web_events-{i:05d}.parquet"))


@pytest.fixture(scope="module")
def oracle(data_dir):
    return duck(os.path.join(data_dir, "sf0.01"))


def _run_twice(spark, data_dir, scratch, build, start, read):
    work = scratch("stream")
    source = f"{work}/source"
    _arrivals(data_dir, source, 0, PARTS // 2)
    for _ in range(2):
        start(build(stream_table(spark, source, "web_events", max_files_per_trigger=2)),
              f"{work}/sink", f"{work}/checkpoint").awaitTermination()
        _arrivals(data_dir, source, PARTS // 2, PARTS)
    return read(spark, f"{work}/sink")


def test_ingest_survives_restart(spark, data_dir, scratch, oracle):
    out = _run_twice(spark, data_dir, scratch, lambda s: s,
                     lambda s, sink, ck: ingest_web_events(s, sink, ck),
                     lambda spark, sink: spark.read.parquet(sink).select(
                         "url", "referrer", "user_id", "device_id", "host", "event_time", "event_date"))
    assert_same(out, oracle, streams.WEB_EVENTS_INGEST_SQL)


def test_daily_hits_survive_restart(spark, data_dir, scratch, oracle):
    out = _run_twice(spark, data_dir, scratch, host_daily_hits_stream, start_keyed_counts,
                     read_host_daily_hits)
    assert_same(out, oracle, streams.HOST_DAILY_HITS_SQL)


def test_hourly_traffic_survives_restart(spark, data_dir, scratch, oracle):
    out = _run_twice(spark, data_dir, scratch, host_hourly_stream, start_keyed_counts, read_host_hourly)
    assert_same(out, oracle, streams.HOST_HOURLY_TRAFFIC_SQL)


def test_user_device_activity_survives_restart(spark, data_dir, scratch, oracle):
    out = _run_twice(spark, data_dir, scratch, user_device_days_stream, start_keyed_counts,
                     read_user_device_activity)
    assert_same(out, oracle, streams.USER_DEVICE_ACTIVITY_SQL)


def test_late_events_report(spark, data_dir, scratch):
    work = scratch("late")
    source = f"{work}/source"
    _arrivals(data_dir, source, 0, PARTS)
    start_late_events_report(stream_table(spark, source, "web_events", max_files_per_trigger=1),
                             f"{work}/report", f"{work}/progress", f"{work}/checkpoint",
                             lateness_days=0).awaitTermination()
    report = spark.read.parquet(f"{work}/report")
    progress = spark.read.parquet(f"{work}/progress")
    assert progress.count() == PARTS
    # With no allowed lateness, every reported row's day ended before the
    # newest event of an earlier batch.
    bad = report.where("cast(date_add(event_date, 1) as timestamp_ntz) > watermark").count()
    assert report.count() > 0 and bad == 0


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles"])
def test_counts_do_not_depend_on_the_session_time_zone(spark, data_dir, scratch, oracle, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        root = os.path.join(data_dir, "sf0.01")
        assert_same(streams.stream_host_daily_hits(spark, root, scratch("tz")), oracle,
                    streams.HOST_DAILY_HITS_SQL)
        assert_same(streams.stream_host_hourly_traffic(spark, root, scratch("tz")), oracle,
                    streams.HOST_HOURLY_TRAFFIC_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("files, stops", [(1, [2, 5, 6]), (4, [6])])
def test_hits_by_arrival_do_not_depend_on_batches(spark, data_dir, scratch, oracle, files, stops):
    """Six deliveries, with the stream stopped and resumed after each of ``stops``."""
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "web_arrivals.parquet"))
    work, size, done = scratch("arrivals"), -(-table.num_rows // 6), 0
    os.makedirs(f"{work}/source")
    for stop in stops:
        for i in range(done, stop):
            pq.write_table(table.slice(i * size, size), f"{work}/source/web_arrivals-{i}.parquet")
        stream = stream_table(spark, f"{work}/source", "web_arrivals", max_files_per_trigger=files)
        start_keyed_counts(first_arrivals_stream(stream), f"{work}/sink", f"{work}/checkpoint").awaitTermination()
        done = stop
    assert_same(read_hits_by_arrival(spark, f"{work}/sink"), oracle, streams.HOST_DAILY_HITS_BY_ARRIVAL_SQL)


# Hits invented for the test; the second file repeats a hit and goes back a day.
HITS = [("/a", None, 1, 10, "one.example", "2023-01-02 10:00:00"), ("/b", "/a", 2, None, "one.example", "2023-01-02 11:30:00"),
        ("/a", None, 1, 10, "one.example", "2023-01-02 10:00:00"), ("/c", None, 3, 30, "two.example", "2023-01-01 23:59:59")]


@pytest.mark.parametrize("job, sql", [
    (streams.stream_host_daily_hits, streams.HOST_DAILY_HITS_SQL),
    (streams.stream_host_daily_hits_by_arrival, streams.HOST_DAILY_HITS_BY_ARRIVAL_SQL),
    (streams.stream_host_hourly_traffic, streams.HOST_HOURLY_TRAFFIC_SQL),
    (streams.stream_user_device_activity, streams.USER_DEVICE_ACTIVITY_SQL),
    (streams.stream_web_events_ingest, streams.WEB_EVENTS_INGEST_SQL),
])
def test_a_table_may_be_a_folder_of_part_files(spark, scratch, job, sql):
    root = scratch("parts")
    columns = SCHEMAS["web_events"].replace("timestamp_ntz", "string")
    for rows in (HITS[:2], HITS[2:]):
        hits = spark.createDataFrame(rows, columns).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
        hits.coalesce(1).write.mode("append").parquet(f"{root}/web_events.parquet")
        (hits.select(F.expr("event_time + INTERVAL 1 DAY").alias("received_at"), "user_id", "device_id", "host", "event_time")
             .coalesce(1).write.mode("append").parquet(f"{root}/web_arrivals.parquet"))
    con = duckdb.connect()
    for table in ("web_events", "web_arrivals"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet/*.parquet')")
    assert_same(job(spark, root), con, sql)
