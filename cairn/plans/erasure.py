"""Removing people from stored snapshots, each of which repeats their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources import finish_rewrite, rewrite_partitions, staged, stored_partitions


def erase_users(spark: SparkSession, store: str, users: DataFrame, column: str = "current_date_",
                user: str = "user_id") -> DataFrame:
    """Remove all rows of ``users`` from every partition of the store.

    Partitions without such rows are not written again. Returns ``rows_removed``
    and ``rows_kept`` for each partition. A run that was stopped is completed
    first, so after any run that ends no file of the store holds an erased user,
    and another run with the same users removes nothing.
    """
    finish_rewrite(spark, store, column)
    partitions = spark.createDataFrame([(v,) for v in stored_partitions(spark, store, column)], "value string")
    stored = spark.read.parquet(store)
    asked = users.select(user).where(F.col(user).isNotNull()).distinct()
    flagged = stored.join(asked.withColumn("_asked", F.lit(True)), user, "left")
    counts = staged(flagged.groupBy(column).agg(
        F.count("_asked").alias("rows_removed"), (F.count(F.lit(1)) - F.count("_asked")).alias("rows_kept")), "erasure")
    # One value for each partition concerned.
    concerned = [r[0] for r in counts.where("rows_removed > 0").select(column).collect()]
    if concerned:
        rest = stored.where(F.col(column).isin(concerned)).join(asked, user, "left_anti")
        rewrite_partitions(rest, store, column, concerned)
    kind = stored.schema[column].dataType
    return (partitions.select(F.col("value").cast(kind).alias(column)).join(counts, column, "left")
            .fillna(0, ["rows_removed", "rows_kept"]))
