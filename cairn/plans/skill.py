"""Weekly skill ratings of players from the results of their team matches.

Results are stored by week, and so are the ratings after each week. Rating a new
week reads the ratings of the week before and that week's results, nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.ratings import rate_period
from cairn.plans.incremental import run_periods
from cairn.session import fresh_dir
from cairn.sources import read_partition, read_table, write_partition

RESULTS = "match_id string, player_gamertag string, team_id bigint, score int, week date"
RATINGS = "player_gamertag string, rating double, results bigint, last_week date"


def team_results(spark: SparkSession, root: str) -> DataFrame:
    """One result per player, match and team, with the Monday of its week."""
    ended = read_table(spark, root, "matches").where("completion_date IS NOT NULL")
    week = F.to_date(F.date_trunc("week", F.to_date("completion_date")))
    return (read_table(spark, root, "match_details").where("team_id IS NOT NULL AND did_win IS NOT NULL")
            .groupBy("match_id", "player_gamertag", "team_id").agg(F.max(F.col("did_win").cast("int")).alias("score"))
            .join(ended.select("match_id", week.alias("week")), "match_id"))


def load_ratings(spark: SparkSession, results: str, store: str, first: dt.date, last: dt.date) -> None:
    """Rate every week from ``first`` to ``last`` (Mondays) that is not stored yet."""
    weeks = [first + dt.timedelta(weeks=i) for i in range((last - first).days // 7 + 1)]

    def step(previous, week):
        played = read_partition(spark, results, "week", week, RESULTS)
        if played is None:
            played = spark.createDataFrame([], RESULTS)
        before = None if previous is None else previous.withColumnRenamed("last_week", "last_period")
        return rate_period(before, played, "player_gamertag", "match_id", "team_id", week) \
            .withColumnRenamed("last_period", "last_week")

    run_periods(spark, store, "week", weeks, step)


def player_skill_ratings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each player's rating after the last week, number of results and last week played."""
    results, store = fresh_dir(spark, "team-results"), store or fresh_dir(spark, "player-ratings")
    write_partition(team_results(spark, root), results, "week")
    stored = spark.read.schema(RESULTS).parquet(results)
    first, last = stored.agg(F.min("week"), F.max("week")).first()
    if first is None:
        return spark.createDataFrame([], RATINGS)
    load_ratings(spark, results, store, first, last)
    return read_partition(spark, store, "week", last).select("player_gamertag", "rating", "results", "last_week")
