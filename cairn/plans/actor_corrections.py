"""Credits of earlier years that arrive after snapshots and history were stored.

Only the actors with new credits are rebuilt, from the credits their last stored
snapshot holds and the late ones. Snapshots before the first late year stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.corrections import changed_rows, merge_records
from cairn.operators.dimensions import backfill_dimension
from cairn.operators.history import scd2_backfill
from cairn.plans.actors import FIELDS, KEYS, SNAPSHOT_COLUMNS, THROUGH, TRACKED
from cairn.sources import (
    finish_rewrite,
    read_partition,
    replace_partition,
    rewrite_partitions,
    staged,
    stored_partitions,
    write_partition,
)

YEAR = "current_year"
CHANGE_COLUMNS = ("actor", "quality_class", "is_active", "start_date", "end_date")


def _snapshots(films: DataFrame, through: int) -> DataFrame:
    return backfill_dimension(films, KEYS, "year", "rating", FIELDS, through).select(*SNAPSHOT_COLUMNS)


def store_actors(films: DataFrame, snapshots: str, history: str, through: int = THROUGH) -> None:
    """Store all yearly snapshots through ``through`` and the history as of then."""
    write_partition(_snapshots(films, through), snapshots, YEAR)
    classes = films.sparkSession.read.parquet(snapshots) if stored_partitions(films.sparkSession, snapshots, YEAR) \
        else _snapshots(films, through)
    replace_partition(scd2_backfill(classes, KEYS, YEAR, TRACKED, through), history, YEAR, through)


def add_late_credits(spark: SparkSession, late: DataFrame, snapshots: str, history: str,
                     through: int = THROUGH) -> DataFrame:
    """Correct the stored snapshots and history with ``late`` credits.

    Returns the history rows this removed and added, by ``change``. Credits the
    store already holds change nothing, so a delivery can be applied again, also
    after a run that stopped half-way.
    """
    for store in (snapshots, history):
        finish_rewrite(spark, store, YEAR)
    arrived = late.where(F.col("year") <= through).select(*KEYS, *FIELDS)
    last = read_partition(spark, snapshots, YEAR, through)
    held = (arrived.limit(0) if last is None else
            last.join(arrived.select(*KEYS).distinct(), list(KEYS), "left_semi").select(*KEYS, F.inline("films")))
    credits = staged(merge_records(held, arrived), "late-credits")
    concerned = credits.where("new_copies > 0").select(*KEYS).distinct()
    films = (credits.join(concerned, list(KEYS), "left_semi")
                    .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    rebuilt = staged(_snapshots(films, through), "late-snapshots")

    before = read_partition(spark, history, YEAR, through)
    after = scd2_backfill(rebuilt, KEYS, YEAR, TRACKED, through)
    changes = staged(changed_rows(before.join(concerned, list(KEYS), "left_semi"), after, CHANGE_COLUMNS),
                     "history-changes")
    first = credits.where("new_copies > 0").agg(F.min("year")).first()[0]
    if first is not None:
        # The history goes first: credits missing from the snapshots make a stopped run start over.
        others = before.join(concerned, list(KEYS), "left_anti")
        rewrite_partitions(others.unionByName(after), history, YEAR, [through])
        years = range(first, through + 1)
        if last is None:
            write_partition(rebuilt, snapshots, YEAR)
        else:
            others = (spark.read.schema(rebuilt.schema).parquet(snapshots).where(F.col(YEAR) >= first)
                      .join(concerned, list(KEYS), "left_anti"))
            rewrite_partitions(others.unionByName(rebuilt.where(F.col(YEAR) >= first)), snapshots, YEAR, years)
    return changes.select("actor", "change", *CHANGE_COLUMNS[1:])
