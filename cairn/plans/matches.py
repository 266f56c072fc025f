"""Match telemetry jobs: bucketed ingest, the star join, leaderboards that
keep ties, cardinality and layout reports, integrity checks, per-player match
statistics and a win model.

The default leaderboards read each table at its own grain (one match, one
player row, one medal row). The ``*_as_written`` ones answer over the star
join, where every player row of a match pairs with every medal row of it, so
counts and means are weighted by medal rows; they keep that naive join's
answers available for comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.checks import orphan_count
from cairn.operators.joins import folded_star_join, star_join, unfold_star
from cairn.operators.ranking import top_k_with_ties, top_with_ties
from cairn.session import fresh_dir
from cairn.operators.layout import compare_layouts, layout_files, store_layouts
from cairn.sources import SCHEMAS, read_csv, read_table, write_bucketed

BUCKETS = 16
BUCKETED = {
    "matches": "bucketed_matches",
    "match_details": "bucketed_match_details",
    "medals_matches_players": "bucketed_medals_matches_players",
}
CARDINALITY_COLUMNS = ("playlist_id", "mapid", "player_gamertag", "match_id")
# Sort orders compared by the layout report: few distinct values first, or
# the near-unique gamertag.
LAYOUTS = {
    "low_cardinality_sort": ("mapid", "playlist_id"),
    "high_cardinality_sort": ("player_gamertag",),
}
MEDAL = "Killing Spree"
MODEL_CUTOFF = dt.datetime(2016, 5, 1)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


MATCH_INPUTS = ("matches", "match_details", "medals_matches_players", "medals", "maps")


def read_match_inputs(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five match inputs with their declared schemas, from
    ``<root>/<name>.parquet`` or, with ``fmt="csv"``, from headered
    ``<root>/<name>.csv`` files or folders (typed, never inferred)."""
    if fmt == "csv":
        return {n: read_csv(spark, f"{root.rstrip('/')}/{n}.csv", schema=SCHEMAS[n]) for n in MATCH_INPUTS}
    return {n: _t(spark, root, n) for n in MATCH_INPUTS}


def match_lookups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Medals and maps with ``name`` renamed to ``medal_name`` / ``map_name``."""
    medals = _t(spark, root, "medals").withColumnRenamed("name", "medal_name")
    maps = _t(spark, root, "maps").withColumnRenamed("name", "map_name")
    return medals, maps


# -- ingest and the star join -------------------------------------------------

def ingest_match_files(spark: SparkSession, root: str, store: str,
                       buckets: int = BUCKETS, fmt: str = "parquet") -> None:
    """Store the three match-keyed inputs as catalog tables bucketed and
    sorted on ``match_id``, replacing earlier tables of the same names, and
    expose the two lookups as views ``medals`` and ``maps`` with ``name``
    renamed to ``medal_name`` / ``map_name``."""
    inputs = read_match_inputs(spark, root, fmt)
    for name, table in BUCKETED.items():
        write_bucketed(inputs[name], table, ["match_id"], buckets, f"{store}/{table}")
    inputs["medals"].withColumnRenamed("name", "medal_name").createOrReplaceTempView("medals")
    inputs["maps"].withColumnRenamed("name", "map_name").createOrReplaceTempView("maps")


def match_files_ingest(spark: SparkSession, root: str, store: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Bucket the match inputs (Parquet, or CSV with ``fmt="csv"``) and report
    each stored table's row count."""
    store = store or fresh_dir(spark, "match-tables")
    ingest_match_files(spark, root, store, fmt=fmt)
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(t).alias("table_name"), "rows", F.lit(BUCKETS).alias("buckets"))
             for t in BUCKETED.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucketed_star_join(spark: SparkSession, root: str) -> DataFrame:
    """The star join over the tables that :func:`ingest_match_files` stored,
    without a shuffle. It runs one task per bucket, so it suits repeated joins
    of tables sized to their buckets."""
    medals, maps = _t(spark, root, "medals"), _t(spark, root, "maps")
    return star_join(*(spark.table(table) for table in BUCKETED.values()), medals, maps)


def match_star_join_bucketed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The star join after storing the match inputs in buckets; the three large
    tables then meet without a shuffle."""
    ingest_match_files(spark, root, store or fresh_dir(spark, "match-tables"))
    return bucketed_star_join(spark, root)


def match_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Matches x player rows x medal rows on match id with medal and map names.

    Read straight from the inputs, so the number of tasks follows their size
    and adaptive execution can split a crowded match."""
    return star_join(_t(spark, root, "matches"), _t(spark, root, "match_details"),
                     _t(spark, root, "medals_matches_players"), _t(spark, root, "medals"),
                     _t(spark, root, "maps"))


# -- leaderboards --------------------------------------------------------------

def top_player_avg_kills(spark: SparkSession, root: str) -> DataFrame:
    """Players with the highest mean kills over their distinct rows."""
    details = _t(spark, root, "match_details").dropDuplicates()
    per_player = (details.groupBy("player_gamertag")
                         .agg(F.avg("player_total_kills").alias("avg_kills"))
                         .where(F.col("avg_kills").isNotNull()))
    return top_with_ties(per_player, "avg_kills")


def _star_matches(spark: SparkSession, root: str, medal: str | None = None) -> DataFrame:
    """Matches that yield star-join rows, with ``players`` (player rows) and
    ``medal_rows`` (medal rows with a known medal, or only those named
    ``medal``). Each player row of such a match appears ``medal_rows`` times
    in the star join, and the match contributes ``players * medal_rows`` rows,
    so the leaderboards over the star join can be computed from these counts
    without ever forming the pairs."""
    medals, maps = match_lookups(spark, root)
    known = medals.select("medal_id", "medal_name")
    if medal is not None:
        known = known.where(F.col("medal_name") == medal)
    medal_rows = (_t(spark, root, "medals_matches_players").select("match_id", "medal_id")
                  .join(known.select("medal_id"), "medal_id")
                  .groupBy("match_id").agg(F.count(F.lit(1)).alias("medal_rows")))
    players = (_t(spark, root, "match_details").groupBy("match_id")
               .agg(F.count(F.lit(1)).alias("players")))
    matches = (_t(spark, root, "matches").select("match_id", "mapid", "playlist_id")
               .join(maps.select("mapid", "map_name"), "mapid"))
    return matches.join(medal_rows, "match_id").join(players, "match_id")


def top_player_avg_kills_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Highest mean kills over the medal-multiplied star-join rows: each player
    row weighs as many times as its match has medal rows."""
    weights = _star_matches(spark, root).select("match_id", "medal_rows")
    rows = _t(spark, root, "match_details").select("match_id", "player_gamertag", "player_total_kills") \
        .join(weights, "match_id")
    counted = F.when(F.col("player_total_kills").isNotNull(), F.col("medal_rows"))
    per_player = (rows.groupBy("player_gamertag")
                      .agg((F.sum(F.col("player_total_kills") * F.col("medal_rows")).cast("double")
                            / F.sum(counted)).alias("avg_kills"))
                      .where(F.col("avg_kills").isNotNull()))
    return top_with_ties(per_player, "avg_kills")


def top_playlist(spark: SparkSession, root: str) -> DataFrame:
    """The playlist with the most matches."""
    matches = _t(spark, root, "matches").where(F.col("playlist_id").isNotNull())
    counts = matches.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("count_playlist_id"))
    return top_with_ties(counts, "count_playlist_id")


def _joined_rows() -> Column:
    return F.col("players") * F.col("medal_rows")


def top_playlist_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The playlist with the most star-join rows (NULL playlists count 0)."""
    counts = _star_matches(spark, root).groupBy("playlist_id").agg(
        F.coalesce(F.sum(F.when(F.col("playlist_id").isNotNull(), _joined_rows())), F.lit(0))
         .cast("bigint").alias("count_playlist_id"))
    return top_with_ties(counts, "count_playlist_id")


def top_map(spark: SparkSession, root: str) -> DataFrame:
    """The known map with the most matches."""
    _, maps = match_lookups(spark, root)
    matches = _t(spark, root, "matches").select("match_id", "mapid")
    counts = (matches.join(maps.select("mapid", "map_name"), "mapid")
                     .groupBy("mapid", "map_name").agg(F.count(F.lit(1)).alias("count_mapid")))
    return top_with_ties(counts, "count_mapid")


def top_map_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The map with the most star-join rows."""
    counts = _star_matches(spark, root).groupBy("mapid", "map_name").agg(
        F.sum(_joined_rows()).cast("bigint").alias("count_mapid"))
    return top_with_ties(counts, "count_mapid")


def _distinct_medal_rows(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "medals_matches_players").dropDuplicates()


def top_map_for_medal(spark: SparkSession, root: str, medal: str = MEDAL) -> DataFrame:
    """The map where the most ``medal`` medals are earned (medal counts summed)."""
    medals, maps = match_lookups(spark, root)
    wanted = medals.where(F.col("medal_name") == medal).select("medal_id")
    rows = _distinct_medal_rows(spark, root).join(wanted, "medal_id")
    matches = _t(spark, root, "matches").select("match_id", "mapid")
    counts = (rows.join(matches, "match_id")
                  .join(maps.select("mapid", "map_name"), "mapid")
                  .groupBy("mapid", "map_name").agg(F.sum("count").alias("count_mapid")))
    return top_with_ties(counts, "count_mapid")


def top_map_for_medal_as_written(spark: SparkSession, root: str, medal: str = MEDAL) -> DataFrame:
    """The map with the most star-join rows of ``medal`` (counts ignored):
    each such medal row repeats once per player row of its match."""
    counts = (_star_matches(spark, root, medal)
              .groupBy("mapid", "map_name").agg(F.sum(_joined_rows()).cast("bigint").alias("count_mapid")))
    return top_with_ties(counts, "count_mapid")


# -- cardinality and layouts -----------------------------------------------------

def _star_values(spark: SparkSession, root: str) -> DataFrame:
    """The star join's (column_name, value) pairs for the four cardinality
    columns, from the matches that yield rows and their player rows, without
    forming the player x medal pairs."""
    star = _star_matches(spark, root)
    per_match = star.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in ("playlist_id", "mapid", "match_id")])))
    players = (_t(spark, root, "match_details").select("match_id", "player_gamertag")
               .join(star.select("match_id"), "match_id")
               .select(F.lit("player_gamertag").alias("column_name"),
                       F.col("player_gamertag").alias("value")))
    return per_match.unionByName(players)


def _for_each_column(spark: SparkSession, counts: DataFrame, count: str) -> DataFrame:
    """One row per cardinality column, 0 where the star join has no value of it."""
    names = spark.createDataFrame([(c,) for c in CARDINALITY_COLUMNS], "column_name string")
    return names.join(counts, "column_name", "left").fillna(0, [count])


def match_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct playlists, maps, players and matches in the star join."""
    counts = (_star_values(spark, root).groupBy("column_name")
              .agg(F.count_distinct("value").cast("bigint").alias("distinct_values")))
    return _for_each_column(spark, counts, "distinct_values")


def approx_match_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """The same four counts from HLL sketches, which combine map-side."""
    counts = (_star_values(spark, root).groupBy("column_name")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("value", 14)).cast("bigint")
                   .alias("approx_distinct_values")))
    return _for_each_column(spark, counts, "approx_distinct_values")


def _folded_star(spark: SparkSession, root: str) -> DataFrame:
    # Both sort orders are those of player rows, of which there are far fewer than pairs.
    return folded_star_join(*(_t(spark, root, name) for name in MATCH_INPUTS))


def match_layout_sizes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Data files, rows and bytes of the star join stored under each sort order."""
    store = store or fresh_dir(spark, "match-layouts")
    return compare_layouts(_folded_star(spark, root), LAYOUTS, store, unfold_star)


def match_table_file_sizes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every data file of the two stored layouts with its size."""
    rows, store = _folded_star(spark, root), store or fresh_dir(spark, "match-layouts")
    return layout_files(rows, store_layouts(rows, LAYOUTS, store, unfold_star))


# -- integrity ----------------------------------------------------------------

def match_referential_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose keys point nowhere, per check (zero rows still reported)."""
    matches = _t(spark, root, "matches")
    details = _t(spark, root, "match_details")
    medal_rows = _t(spark, root, "medals_matches_players")
    medals, maps = _t(spark, root, "medals"), _t(spark, root, "maps")
    checks = [
        orphan_count(details, matches, "match_id", "details_unknown_match"),
        orphan_count(medal_rows, matches, "match_id", "medal_rows_unknown_match"),
        orphan_count(medal_rows, medals, "medal_id", "medal_rows_unknown_medal"),
        orphan_count(matches, maps, "mapid", "matches_unknown_map", null_counts=True),
        orphan_count(matches, medal_rows, "match_id", "matches_without_medals"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# -- per-player match statistics --------------------------------------------------

def _player_rows(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "match_details").dropDuplicates()


def player_match_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per (match, player): kills, deaths, assists, win flag, medals
    earned and the match's map.

    Both per-player groups combine map-side and come out partitioned on
    (match, player), so they join without another exchange; a crowded match
    is split by adaptive execution when it meets the match table.
    """
    stats = _player_rows(spark, root).groupBy("match_id", "player_gamertag").agg(
        F.sum("player_total_kills").alias("kills"),
        F.sum("player_total_deaths").alias("deaths"),
        F.sum("player_total_assists").alias("assists"),
        F.max("did_win").alias("did_win"))
    medals = (_t(spark, root, "medals_matches_players").dropDuplicates()
              .groupBy("match_id", "player_gamertag").agg(F.sum("count").alias("medals")))
    maps = _t(spark, root, "matches").select("match_id", "mapid")
    return (stats.join(medals, ["match_id", "player_gamertag"], "left")
                 .join(maps, "match_id", "left")
                 .select("match_id", "player_gamertag", "mapid", "kills", "deaths", "assists",
                         "did_win", F.coalesce("medals", F.lit(0)).cast("bigint").alias("medals")))


def player_kd_leaderboard(spark: SparkSession, root: str, k: int = 10,
                          min_matches: int = 10) -> DataFrame:
    """Top ``k`` kill-to-death ratios among players with at least
    ``min_matches`` matches and some deaths, ties at the edge kept."""
    per_player = player_match_stats(spark, root).groupBy("player_gamertag").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("bigint").alias("kills"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"))
    eligible = per_player.where((F.col("matches") >= min_matches) & (F.col("deaths") > 0)) \
                         .withColumn("kd_ratio", F.col("kills") / F.col("deaths"))
    return top_k_with_ties(eligible, "kd_ratio", k)


def player_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches, wins and win rate per player."""
    finished = player_match_stats(spark, root).where(F.col("did_win").isNotNull())
    return (finished.groupBy("player_gamertag")
                    .agg(F.count(F.lit(1)).alias("matches"),
                         F.sum(F.col("did_win").cast("int")).cast("bigint").alias("wins"))
                    .withColumn("win_rate", F.col("wins") / F.col("matches")))


def map_playlist_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matches per (map, playlist), NULLs and unknown maps included."""
    _, maps = match_lookups(spark, root)
    counts = _t(spark, root, "matches").groupBy("mapid", "playlist_id").agg(
        F.count(F.lit(1)).alias("matches"))
    return (counts.join(maps.select("mapid", "map_name"), "mapid", "left")
                  .select("mapid", "playlist_id", "map_name", "matches"))


def medal_counts_by_map(spark: SparkSession, root: str) -> DataFrame:
    """Medals of each kind earned on each map (repeated rows once)."""
    medals, _ = match_lookups(spark, root)
    rows = _distinct_medal_rows(spark, root)
    matches = _t(spark, root, "matches").select("match_id", "mapid")
    per = (rows.join(matches, "match_id")
               .groupBy("mapid", "medal_id").agg(F.sum("count").cast("bigint").alias("medals")))
    return (per.join(medals.select("medal_id", "medal_name"), "medal_id", "left")
               .select("mapid", "medal_id", "medal_name", "medals"))


def approx_kills_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of player kills per map; the
    quantile sketches combine map-side, so a busy map is never gathered."""
    details = (_t(spark, root, "match_details").dropDuplicates()
               .where(F.col("player_total_kills").isNotNull())
               .select("match_id", "player_total_kills"))
    matches = _t(spark, root, "matches").where(F.col("mapid").isNotNull()).select("match_id", "mapid")
    q = F.percentile_approx("player_total_kills", [0.5, 0.9], accuracy)
    return (details.join(matches, "match_id").groupBy("mapid")
                   .agg(F.count(F.lit(1)).alias("players"), q.alias("_q"))
                   .select("mapid", "players", F.col("_q")[0].cast("bigint").alias("p50_kills"),
                           F.col("_q")[1].cast("bigint").alias("p90_kills")))


# -- win model ------------------------------------------------------------------

def match_win_features(spark: SparkSession, root: str) -> DataFrame:
    """Per (match, player) with a known outcome: own statistics and how the
    player's team compares with the rest of the match. Outcomes of other rows
    are never used."""
    stats = player_match_stats(spark, root)
    teams = _player_rows(spark, root).groupBy("match_id", "player_gamertag").agg(
        F.max("team_id").alias("team_id"), F.avg("spartan_rank").alias("rank"))
    matches = _t(spark, root, "matches").select("match_id", "completion_date", "is_team_game")
    rows = (stats.join(teams, ["match_id", "player_gamertag"])
                 .join(matches, "match_id")
                 .fillna(0, ["kills", "deaths", "assists"]))
    # Free-for-all players (no team) form a team of one.
    side = F.coalesce(F.col("team_id").cast("string"), F.concat(F.lit("solo:"), F.col("player_gamertag")))
    rows = rows.withColumn("_side", side)
    measures = ("kills", "deaths", "assists", "medals")
    # Team and match totals are aggregates joined back, not windows, so a
    # crowded match is pre-combined and, on the join, split across tasks.
    sides = rows.groupBy("match_id", "_side").agg(
        F.count(F.lit(1)).alias("_side_n"), *[F.sum(c).alias(f"_side_{c}") for c in measures])
    totals = rows.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("_all_n"), *[F.sum(c).alias(f"_all_{c}") for c in measures])
    joined = rows.join(sides, ["match_id", "_side"]).join(totals, "match_id")
    rest_n = F.col("_all_n") - F.col("_side_n")
    known = joined.where(F.col("did_win").isNotNull())
    out = known.select("match_id", "player_gamertag", "did_win", "completion_date",
                        "kills", "deaths", "assists", "medals",
                        F.coalesce("rank", F.lit(0.0)).alias("rank"),
                        F.col("is_team_game").cast("double").alias("team_game"),
                        *[(F.col(f"_side_{c}") / F.col("_side_n")
                           - F.when(rest_n > 0, (F.col(f"_all_{c}") - F.col(f"_side_{c}")) / rest_n)
                              .otherwise(0.0)).alias(f"edge_{c}") for c in measures])
    return out


MODEL_FEATURES = ("kills", "deaths", "assists", "medals", "rank", "team_game",
                  "edge_kills", "edge_deaths", "edge_assists", "edge_medals")


def match_win_model(spark: SparkSession, root: str, cutoff: dt.datetime = MODEL_CUTOFF,
                    store: str | None = None) -> DataFrame:
    """Logistic regression on matches completed before ``cutoff``; scores the
    players of matches completed on or after it.

    The features are written once to the shared folder and read back, so
    training (several passes) and scoring do not each re-run the joins that
    build them. Without earlier matches to learn from, every player is as likely
    to win as not.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = match_win_features(spark, root).withColumn("label", F.col("did_win").cast("double"))
    for c in MODEL_FEATURES:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    path = store or fresh_dir(spark, "win-features")
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    edge = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    train = rows.where(F.col("completion_date") < edge)
    score = rows.where(F.col("completion_date") >= edge)
    if train.isEmpty():
        return score.select("match_id", "player_gamertag", F.lit(0.5).alias("win_probability"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    return model.transform(score).select(
        "match_id", "player_gamertag",
        vector_to_array("probability")[1].alias("win_probability"))


# DuckDB SQL stating what each job above returns, over views named like the tables.

_STAR = """star AS (
  SELECT m.match_id, m.mapid, m.playlist_id, m.game_variant_id, m.map_variant_id,
         md.player_gamertag, md.player_total_kills, md.player_total_deaths, md.did_win, md.team_id,
         mmp.medal_id, mmp.count AS count_medals, me.name AS medal_name, mp.name AS map_name
  FROM matches m
  JOIN match_details md ON md.match_id = m.match_id
  JOIN medals_matches_players mmp ON mmp.match_id = md.match_id
  JOIN medals me ON me.medal_id = mmp.medal_id
  JOIN maps mp ON mp.mapid = m.mapid)"""

MATCH_STAR_JOIN_SQL = "WITH " + _STAR + "\nSELECT * FROM star\n"

MATCH_FILES_INGEST_SQL = """
SELECT 'bucketed_matches' AS table_name, count(*) AS rows, 16 AS buckets FROM matches
UNION ALL SELECT 'bucketed_match_details', count(*), 16 FROM match_details
UNION ALL SELECT 'bucketed_medals_matches_players', count(*), 16 FROM medals_matches_players
"""

TOP_PLAYER_AVG_KILLS_SQL = """
WITH p AS (SELECT player_gamertag, avg(player_total_kills) AS avg_kills
           FROM (SELECT DISTINCT * FROM match_details) GROUP BY player_gamertag
           HAVING avg(player_total_kills) IS NOT NULL)
SELECT * FROM p WHERE avg_kills = (SELECT max(avg_kills) FROM p)
"""

TOP_PLAYER_AVG_KILLS_AS_WRITTEN_SQL = "WITH " + _STAR + """,
p AS (SELECT player_gamertag, avg(player_total_kills) AS avg_kills FROM star GROUP BY player_gamertag
      HAVING avg(player_total_kills) IS NOT NULL)
SELECT * FROM p WHERE avg_kills = (SELECT max(avg_kills) FROM p)
"""

TOP_PLAYLIST_SQL = """
WITH p AS (SELECT playlist_id, count(*) AS count_playlist_id FROM matches
           WHERE playlist_id IS NOT NULL GROUP BY playlist_id)
SELECT * FROM p WHERE count_playlist_id = (SELECT max(count_playlist_id) FROM p)
"""

TOP_PLAYLIST_AS_WRITTEN_SQL = "WITH " + _STAR + """,
p AS (SELECT playlist_id, count(playlist_id) AS count_playlist_id FROM star GROUP BY playlist_id)
SELECT * FROM p WHERE count_playlist_id = (SELECT max(count_playlist_id) FROM p)
"""

TOP_MAP_SQL = """
WITH p AS (SELECT m.mapid, mp.name AS map_name, count(*) AS count_mapid
           FROM matches m JOIN maps mp ON mp.mapid = m.mapid GROUP BY m.mapid, mp.name)
SELECT * FROM p WHERE count_mapid = (SELECT max(count_mapid) FROM p)
"""

TOP_MAP_AS_WRITTEN_SQL = "WITH " + _STAR + """,
p AS (SELECT mapid, map_name, count(mapid) AS count_mapid FROM star GROUP BY mapid, map_name)
SELECT * FROM p WHERE count_mapid = (SELECT max(count_mapid) FROM p)
"""

TOP_MAP_FOR_MEDAL_SQL = """
WITH r AS (SELECT DISTINCT * FROM medals_matches_players),
p AS (SELECT m.mapid, mp.name AS map_name, CAST(sum(r.count) AS BIGINT) AS count_mapid
      FROM r JOIN medals me ON me.medal_id = r.medal_id AND me.name = 'Killing Spree'
      JOIN matches m ON m.match_id = r.match_id JOIN maps mp ON mp.mapid = m.mapid
      GROUP BY m.mapid, mp.name)
SELECT * FROM p WHERE count_mapid = (SELECT max(count_mapid) FROM p)
"""

TOP_MAP_FOR_MEDAL_AS_WRITTEN_SQL = "WITH " + _STAR + """,
p AS (SELECT mapid, map_name, count(mapid) AS count_mapid FROM star
      WHERE medal_name = 'Killing Spree' GROUP BY mapid, map_name)
SELECT * FROM p WHERE count_mapid = (SELECT max(count_mapid) FROM p)
"""

MATCH_COLUMN_CARDINALITY_SQL = "WITH " + _STAR + """
SELECT 'playlist_id' AS column_name, count(DISTINCT playlist_id) AS distinct_values FROM star
UNION ALL SELECT 'mapid', count(DISTINCT mapid) FROM star
UNION ALL SELECT 'player_gamertag', count(DISTINCT player_gamertag) FROM star
UNION ALL SELECT 'match_id', count(DISTINCT match_id) FROM star
"""

MATCH_REFERENTIAL_CHECK_SQL = """
SELECT 'details_unknown_match' AS check_name, count(*) AS rows FROM match_details d
  WHERE d.match_id NOT IN (SELECT match_id FROM matches)
UNION ALL SELECT 'medal_rows_unknown_match', count(*) FROM medals_matches_players r
  WHERE r.match_id NOT IN (SELECT match_id FROM matches)
UNION ALL SELECT 'medal_rows_unknown_medal', count(*) FROM medals_matches_players r
  WHERE r.medal_id NOT IN (SELECT medal_id FROM medals)
UNION ALL SELECT 'matches_unknown_map', count(*) FROM matches m
  WHERE m.mapid IS NULL OR m.mapid NOT IN (SELECT mapid FROM maps)
UNION ALL SELECT 'matches_without_medals', count(*) FROM matches m
  WHERE m.match_id NOT IN (SELECT match_id FROM medals_matches_players)
"""

_STATS = """stats AS (
  SELECT s.match_id, s.player_gamertag, m.mapid, s.kills, s.deaths, s.assists, s.did_win,
         CAST(coalesce(x.medals, 0) AS BIGINT) AS medals
  FROM (SELECT match_id, player_gamertag, CAST(sum(player_total_kills) AS BIGINT) AS kills,
               CAST(sum(player_total_deaths) AS BIGINT) AS deaths,
               CAST(sum(player_total_assists) AS BIGINT) AS assists, bool_or(did_win) AS did_win
        FROM (SELECT DISTINCT * FROM match_details) GROUP BY match_id, player_gamertag) s
  LEFT JOIN (SELECT match_id, player_gamertag, sum(count) AS medals
             FROM (SELECT DISTINCT * FROM medals_matches_players) GROUP BY match_id, player_gamertag) x
    ON x.match_id = s.match_id AND x.player_gamertag = s.player_gamertag
  LEFT JOIN matches m ON m.match_id = s.match_id)"""

PLAYER_MATCH_STATS_SQL = "WITH " + _STATS + "\nSELECT * FROM stats\n"

PLAYER_KD_LEADERBOARD_SQL = "WITH " + _STATS + """,
p AS (SELECT player_gamertag, count(*) AS matches, CAST(coalesce(sum(kills), 0) AS BIGINT) AS kills,
             CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths FROM stats GROUP BY player_gamertag),
e AS (SELECT *, kills / deaths AS kd_ratio FROM p WHERE matches >= 10 AND deaths > 0),
r AS (SELECT *, CAST(rank() OVER (ORDER BY kd_ratio DESC) AS INTEGER) AS rank FROM e)
SELECT * FROM r WHERE rank <= 10
"""

PLAYER_WIN_RATE_SQL = "WITH " + _STATS + """
SELECT player_gamertag, count(*) AS matches, CAST(sum(CAST(did_win AS INTEGER)) AS BIGINT) AS wins,
       sum(CAST(did_win AS INTEGER)) / count(*) AS win_rate
FROM stats WHERE did_win IS NOT NULL GROUP BY player_gamertag
"""

MAP_PLAYLIST_MATCH_COUNTS_SQL = """
SELECT m.mapid, m.playlist_id, mp.name AS map_name, count(*) AS matches
FROM matches m LEFT JOIN maps mp ON mp.mapid = m.mapid GROUP BY m.mapid, m.playlist_id, mp.name
"""

MEDAL_COUNTS_BY_MAP_SQL = """
SELECT m.mapid, r.medal_id, me.name AS medal_name, CAST(sum(r.count) AS BIGINT) AS medals
FROM (SELECT DISTINCT * FROM medals_matches_players) r
JOIN matches m ON m.match_id = r.match_id
LEFT JOIN medals me ON me.medal_id = r.medal_id
GROUP BY m.mapid, r.medal_id, me.name
"""
