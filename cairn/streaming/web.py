"""Streaming jobs over web events.

Every job reads the events as a file stream, bounds its state with an
event-time watermark (rows up to ``lateness`` behind the newest event still
count) and records progress in a checkpoint folder, so a restarted query
resumes where it stopped without losing or repeating rows.

Counting jobs keep exact per-key counts in the state store and emit, in
update mode, every key whose count changed in a micro-batch. The sink writes
those rows under the batch id (replacing that batch's folder, so a replayed
batch writes the same thing again); the current value of a key is the one from
its latest batch. Readers fold the keys into the reported grain, which also
gives exact distinct counts, something a streaming aggregate cannot keep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LATENESS = "4 days"
WEB_COLUMNS = ("url", "referrer", "user_id", "device_id", "host", "event_time")
EVENT_TS = "_event_ts"


def with_event_clock(stream: DataFrame, lateness: str = LATENESS, ts: str = "event_time") -> DataFrame:
    """Watermark the stream on ``ts``.

    Watermarks need a zoned timestamp, so a zoned copy of the wall-clock
    ``ts`` carries the watermark while days and hours are still taken from
    ``ts`` itself.
    """
    return stream.withColumn(EVENT_TS, F.col(ts).cast("timestamp")).withWatermark(EVENT_TS, lateness)


def _start(frame: DataFrame, checkpoint: str, sink_writer, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.option("checkpointLocation", checkpoint)
    writer = sink_writer(writer)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_web_events(stream: DataFrame, sink: str, checkpoint: str, lateness: str = LATENESS,
                      available_now: bool = True) -> StreamingQuery:
    """Append distinct events (all six columns equal, NULL equal to NULL) to a
    Parquet table partitioned by ``event_date``.

    The event time is part of the deduplication key, so each key's state is
    dropped once the watermark passes it; a repeat arriving later than that
    is older than the watermark and is discarded as late, never written twice.
    The file sink commits each batch in its own log: readers see only whole
    batches and a replayed batch is not appended again.
    """
    # State keys hold a digest of the texts, which may be long; null fields are
    # left out of the JSON, so they differ from every value.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[c for c in WEB_COLUMNS if c != "event_time"])), 256))
    clocked = with_event_clock(stream, lateness).withColumn("_digest", digest)
    distinct = (clocked.dropDuplicates(["_digest", "event_time", EVENT_TS])
                       .select(*WEB_COLUMNS, F.to_date("event_time").alias("event_date")))
    return _start(distinct, checkpoint,
                  lambda w: w.format("parquet").option("path", sink).partitionBy("event_date")
                             .outputMode("append"),
                  available_now)


def _batch_sink(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id")
              .parquet(sink))
    return write


def keyed_counts(frame: DataFrame, keys: Sequence[Column | str], window: str,
                 count_as: str) -> DataFrame:
    """Streaming row counts per ``keys`` and event-time ``window``; the window
    lets the state of a key go once the watermark passes its end."""
    return frame.groupBy(*keys, F.window(EVENT_TS, window).alias("_window")).agg(
        F.count(F.lit(1)).alias(count_as))


def start_keyed_counts(counts: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Run a :func:`keyed_counts` stream in update mode into a batch-keyed sink."""
    return _start(counts, checkpoint,
                  lambda w: w.outputMode("update").foreachBatch(_batch_sink(sink)),
                  available_now)


def latest_counts(spark: SparkSession, sink: str, keys: Sequence[str], value: str) -> DataFrame:
    """Each key's count from the latest batch that emitted it."""
    rows = spark.read.parquet(sink)
    return rows.groupBy(*keys, "_window").agg(F.max_by(value, "batch_id").alias(value))


def host_daily_hits_stream(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Hits per (host, day, user): rows with a NULL host or user are ignored
    and rows sharing (host, user, device, event time) are one hit."""
    clocked = with_event_clock(stream, lateness).where(
        F.col("host").isNotNull() & F.col("user_id").isNotNull())
    hits = clocked.dropDuplicates(["host", "user_id", "device_id", "event_time", EVENT_TS])
    return keyed_counts(hits, ["host", F.to_date("event_time").alias("activity_date"), "user_id"],
                        "1 day", "hits")


def read_host_daily_hits(spark: SparkSession, sink: str) -> DataFrame:
    """Current hits and distinct visitors per (host, day) from the sink."""
    latest = latest_counts(spark, sink, ["host", "activity_date", "user_id"], "hits")
    return latest.groupBy("host", "activity_date").agg(
        F.sum("hits").cast("bigint").alias("hits"),
        F.count_distinct("user_id").alias("unique_visitors"))


def host_hourly_stream(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Raw requests per (host, hour, user), repeats included."""
    clocked = with_event_clock(stream, lateness).where(F.col("host").isNotNull())
    hour = F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz").alias("window_start")
    return keyed_counts(clocked, ["host", hour, "user_id"], "1 hour", "requests")


def read_host_hourly(spark: SparkSession, sink: str) -> DataFrame:
    """Current requests and distinct users per (host, hour) from the sink."""
    latest = latest_counts(spark, sink, ["host", "window_start", "user_id"], "requests")
    return (latest.groupBy("host", "window_start")
                  .agg(F.sum("requests").cast("bigint").alias("requests"),
                       F.count_distinct("user_id").alias("users"))
                  .select("host", "window_start",
                          (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                          "requests", "users"))


def user_device_days_stream(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Rows per (user, device, day); rows with a NULL user or device are ignored."""
    clocked = with_event_clock(stream, lateness).where(
        F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    return keyed_counts(clocked, ["user_id", "device_id", F.to_date("event_time").alias("activity_date")],
                        "1 day", "rows")


def read_user_device_activity(spark: SparkSession, sink: str) -> DataFrame:
    """First and last active day and active days per (user, device)."""
    latest = latest_counts(spark, sink, ["user_id", "device_id", "activity_date"], "rows")
    return latest.groupBy("user_id", "device_id").agg(
        F.min("activity_date").alias("first_active_date"),
        F.max("activity_date").alias("last_active_date"),
        F.count_distinct("activity_date").cast("int").alias("active_days"))


def _late_rows_sink(report: str, progress: str, lateness_days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        import datetime as dt
        spark = batch.sparkSession
        # The watermark this batch met: newest event time of all earlier
        # batches (one progress row per batch) minus the allowed lateness.
        newest = None
        if batch_id > 0:
            earlier = spark.read.parquet(progress).where(F.col("batch_id") < batch_id)
            newest = earlier.agg(F.max("max_event_time")).first()[0]
        # Built from text so the wall-clock value does not shift with the
        # session or process time zone. Without a watermark nothing is late,
        # which still creates the report.
        reached = None if newest is None else (newest - dt.timedelta(days=lateness_days)).isoformat(sep=" ")
        watermark = F.lit(reached).cast("timestamp_ntz")
        late = (batch.withColumn("event_date", F.to_date("event_time"))
                     .where(F.date_add("event_date", 1).cast("timestamp_ntz") <= watermark)
                     .withColumn("watermark", watermark))
        (late.withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(report))
        (batch.agg(F.max("event_time").alias("max_event_time"))
              .withColumn("batch_id", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(progress))
    return write


def start_late_events_report(stream: DataFrame, report: str, progress: str, checkpoint: str,
                             lateness_days: int = 4, available_now: bool = True) -> StreamingQuery:
    """Record, per micro-batch, the events whose whole day was already older
    than the watermark when they arrived (max event time of all earlier
    batches minus ``lateness_days``): the rows a watermarked daily count has
    closed its books on."""
    return _start(stream, checkpoint, lambda w: w.foreachBatch(_late_rows_sink(report, progress, lateness_days)),
                  available_now)
