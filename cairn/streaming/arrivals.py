"""Daily hits as they stood after each day of arrivals.

A late hit changes the counts of its day but not what was known before it came.
The stream keeps, for every hit, when it first came in. There is no limit on
lateness, so no watermark and no end to the state: it has one small entry for each
hit ever received, which belongs on disk (the session's default state store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HIT = ("host", "user_id", "device_id", "event_time")


def first_arrivals_stream(stream: DataFrame) -> DataFrame:
    """When each hit first came in; repeats are one hit, rows without host or user none."""
    return (stream.where(F.col("host").isNotNull() & F.col("user_id").isNotNull())
                  .groupBy(*HIT).agg(F.min("received_at").alias("received_at")))


def read_hits_by_arrival(spark: SparkSession, sink: str) -> DataFrame:
    """Per arrival day, host and activity day with new hits: all hits and distinct
    users of that activity day received by the end of the arrival day.

    A repeat makes the stream emit its hit again, so the earliest time counts,
    however the rows were cut into batches. Hits are then summed per user and day
    before the running totals, which see one row per pair of days.
    """
    hits = spark.read.parquet(sink).groupBy(*HIT).agg(F.min("received_at").alias("received_at"))
    days = hits.groupBy("host", F.to_date("event_time").alias("activity_date"), "user_id",
                        F.to_date("received_at").alias("arrival_date")).agg(F.count(F.lit(1)).alias("_hits"))
    of_user = Window.partitionBy("host", "activity_date", "user_id").orderBy("arrival_date")
    new = days.withColumn("_new", (F.row_number().over(of_user) == 1).cast("int"))
    so_far = Window.partitionBy("host", "activity_date").orderBy("arrival_date")
    return (new.groupBy("host", "activity_date", "arrival_date").agg(F.sum("_hits").alias("_hits"), F.sum("_new").alias("_new"))
               .select("arrival_date", "host", "activity_date", F.sum("_hits").over(so_far).alias("hits"),
                       F.sum("_new").over(so_far).alias("unique_visitors")))
