"""Skill ratings carried forward from period to period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rate_period(previous: DataFrame | None, results: DataFrame, player: str, match: str, team: str,
                period, start: float = 1500.0, most_a_result: int = 20, most_a_period: int = 700) -> DataFrame:
    """Ratings after ``period`` from those before it and the period's ``results``.

    A result is one (player, match, team) with a ``score`` of 1 for a win, else 0.
    Its expectation follows from the player's rating and the mean rating of the
    other teams' results, 400 points standing for odds of ten to one. A player
    gains up to ``most_a_result`` points for each unexpected result, scaled down
    where that could exceed ``most_a_period``. Everyone is rated from where they
    stood before the period. Returns ``player``, ``rating``, ``results`` (how
    many so far) and ``last_period``.
    """
    if previous is None:
        previous = results.select(player, F.lit(start).alias("rating"), F.lit(0).cast("bigint").alias("results"),
                                  F.lit(None).cast("date").alias("last_period")).limit(0)
    before = previous.select(player, "rating", "results", "last_period")
    # Merge joins: broadcast, all players would pass through the driver in every period.
    played = (results.select(player, match, team, "score")
                     .join(before.select(player, "rating").hint("merge"), player, "left")
                     .fillna(start, ["rating"]))
    # Teams are summed first, so a match has one row for each of them here.
    of_match = Window.partitionBy(match)
    sides = (played.groupBy(match, team).agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
             .select(match, team, ((F.sum("_sum").over(of_match) - F.col("_sum"))
                                   / F.nullif(F.sum("_n").over(of_match) - F.col("_n"), F.lit(0))).alias("_others"))
             .where(F.col("_others").isNotNull()))
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("_others") - F.col("rating")) / 400))
    gains = played.join(sides.hint("merge"), [match, team]).groupBy(player).agg(
        F.count(F.lit(1)).alias("_new"), F.sum(F.col("score") - expected).alias("_beyond"))
    factor = F.least(F.lit(float(most_a_result)), most_a_period / F.col("_new"))
    return before.join(gains, player, "full").select(
        player,
        (F.coalesce("rating", F.lit(start)) + F.coalesce(factor * F.col("_beyond"), F.lit(0.0))).alias("rating"),
        (F.coalesce("results", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("results"),
        F.when(F.col("_new").isNotNull(), F.lit(period)).otherwise(F.col("last_period")).alias("last_period"))
