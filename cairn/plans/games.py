"""Box-score jobs: one row per (game, team, player) key, key conflicts, and
points and scores that count each key once.

A key is (game_id, team_id, player_id) with a NULL player_id being a value of
its own. Re-sent rows may repeat a key with different points; the largest
non-NULL points of a key stand for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.dedup import deduplicate, key_conflicts
from cairn.sources import read_table

KEY = ("game_id", "team_id", "player_id")


def _games(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_details")


def game_details_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One whole box-score row per key; which duplicate survives is not fixed."""
    return deduplicate(_games(spark, root), KEY)


def game_details_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys on several rows, with how many distinct versions they carry."""
    return key_conflicts(_games(spark, root), KEY)


def _key_points(games: DataFrame) -> DataFrame:
    return games.groupBy(*KEY).agg(F.max("pts").alias("pts"))


def game_player_points(spark: SparkSession, root: str) -> DataFrame:
    """Games played and points per player, each key counted once."""
    keyed = _key_points(_games(spark, root).where(F.col("player_id").isNotNull()))
    played = keyed.where(F.col("pts").isNotNull())
    return (played.groupBy("player_id")
                  .agg(F.count_distinct("game_id").alias("games_played"),
                       F.sum("pts").cast("bigint").alias("points"))
                  .withColumn("avg_points", F.col("points") / F.col("games_played")))


def game_team_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each team's score per game and whether it beat the only other team.

    Keys and teams are partial aggregations; only one row per team reaches
    the game-wide window.
    """
    teams = (_key_points(_games(spark, root))
             .groupBy("game_id", "team_id")
             .agg(F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("score")))
    per_game = Window.partitionBy("game_id")
    n_teams = F.count(F.lit(1)).over(per_game)
    other = F.sum("score").over(per_game) - F.col("score")
    won = F.when(n_teams == 2, F.when(F.col("score") > other, True).when(F.col("score") < other, False))
    return teams.select("game_id", "team_id", "score", won.alias("won"))


def game_player_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often two players met in games, as teammates or opponents, and the
    points of each in those games.

    Repeated rows are merged before players are paired, and pairs are summed in
    each task before the shuffle. A game fields a few dozen players, so the pairs
    are a fixed multiple of the appearances.
    """
    played = _key_points(_games(spark, root).where(F.col("player_id").isNotNull())).where(F.col("pts").isNotNull())
    a, b = (played.select("game_id", F.col("team_id").alias(f"team_{side}"), F.col("player_id").alias(f"player_{side}"),
                          F.col("pts").alias(f"pts_{side}")) for side in "ab")
    relation = F.when(F.col("team_a") == F.col("team_b"), "teammates").otherwise("opponents")
    return (a.join(b, "game_id").where(F.col("player_a") < F.col("player_b"))
             .groupBy("player_a", "player_b", relation.alias("relation"))
             .agg(F.count(F.lit(1)).alias("meetings"), F.sum("pts_a").alias("points_a"),
                  F.sum("pts_b").alias("points_b")))


GAME_PLAYER_PAIRS_SQL = """
WITH k AS (SELECT game_id, team_id, player_id, max(pts) AS pts FROM game_details
           WHERE player_id IS NOT NULL AND pts IS NOT NULL GROUP BY game_id, team_id, player_id)
SELECT a.player_id AS player_a, b.player_id AS player_b,
       CASE WHEN a.team_id = b.team_id THEN 'teammates' ELSE 'opponents' END AS relation,
       count(*) AS meetings, CAST(sum(a.pts) AS BIGINT) AS points_a, CAST(sum(b.pts) AS BIGINT) AS points_b
FROM k a JOIN k b ON a.game_id = b.game_id AND a.player_id < b.player_id
GROUP BY player_a, player_b, relation
"""

GAME_DETAILS_KEY_CONFLICTS_SQL = """
WITH copies AS (SELECT game_details.*, count(*) AS n FROM game_details GROUP BY ALL)
SELECT game_id, team_id, player_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM copies GROUP BY game_id, team_id, player_id HAVING sum(n) > 1
"""

GAME_PLAYER_POINTS_SQL = """
WITH k AS (SELECT game_id, team_id, player_id, max(pts) AS pts FROM game_details
           WHERE player_id IS NOT NULL GROUP BY game_id, team_id, player_id)
SELECT player_id, count(DISTINCT game_id) AS games_played, CAST(sum(pts) AS BIGINT) AS points,
       CAST(sum(pts) AS DOUBLE) / count(DISTINCT game_id) AS avg_points
FROM k WHERE pts IS NOT NULL GROUP BY player_id
"""

GAME_TEAM_SCORES_SQL = """
WITH k AS (SELECT game_id, team_id, player_id, max(pts) AS pts FROM game_details
           GROUP BY game_id, team_id, player_id),
t AS (SELECT game_id, team_id, CAST(coalesce(sum(pts), 0) AS BIGINT) AS score FROM k
      GROUP BY game_id, team_id),
g AS (SELECT *, count(*) OVER (PARTITION BY game_id) AS n,
             sum(score) OVER (PARTITION BY game_id) - score AS other FROM t)
SELECT game_id, team_id, score,
       CASE WHEN n = 2 AND score > other THEN true WHEN n = 2 AND score < other THEN false END AS won
FROM g
"""
