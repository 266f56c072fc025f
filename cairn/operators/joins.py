"""Lookups and star joins.

The planner picks each join's strategy from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_distinct(df: DataFrame, lookup: DataFrame, on: Sequence[str] | str,
                    columns: Sequence[str]) -> DataFrame:
    """Left-join the distinct (``on``, ``columns``) rows of ``lookup``: no match
    gives NULLs, several distinct matches give several rows."""
    on = [on] if isinstance(on, str) else list(on)
    return df.join(lookup.select(*on, *columns).distinct(), on, "left")


STAR_COLUMNS = ("match_id", "mapid", "playlist_id", "game_variant_id", "map_variant_id", "player_gamertag",
                "player_total_kills", "player_total_deaths", "did_win", "team_id", "medal_id", "count_medals",
                "medal_name", "map_name")


def _star_tables(matches: DataFrame, details: DataFrame, medal_rows: DataFrame,
                 medals: DataFrame, maps: DataFrame) -> tuple[DataFrame, ...]:
    return (matches.select("match_id", "mapid", "playlist_id", "game_variant_id", "map_variant_id"),
            details.select("match_id", "player_gamertag", "player_total_kills",
                           "player_total_deaths", "did_win", "team_id"),
            medal_rows.select("match_id", "medal_id", F.col("count").alias("count_medals")),
            medals.select("medal_id", F.col("name").alias("medal_name")),
            maps.select("mapid", F.col("name").alias("map_name")))


def star_join(matches: DataFrame, details: DataFrame, medal_rows: DataFrame,
              medals: DataFrame, maps: DataFrame) -> DataFrame:
    """Matches x player rows x medal rows on ``match_id`` alone, then medal and
    map names. Inner joins throughout: NULL or unknown keys drop the row and
    repeated rows multiply.

    Read from tables bucketed on ``match_id`` the three-way join needs no
    exchange.
    """
    m, md, mmp, names, places = _star_tables(matches, details, medal_rows, medals, maps)
    joined = m.join(md, "match_id").join(mmp, "match_id")
    return joined.join(names, "medal_id").join(places, "mapid").select(*STAR_COLUMNS)


def folded_star_join(matches: DataFrame, details: DataFrame, medal_rows: DataFrame,
                     medals: DataFrame, maps: DataFrame) -> DataFrame:
    """The rows of :func:`star_join` with one row per player row, the medal rows
    of its match in an array. Equal medal rows of a match share one element, so
    the array stays short also in a crowded match. :func:`unfold_star` gives the pairs."""
    m, md, mmp, names, places = _star_tables(matches, details, medal_rows, medals, maps)
    kinds = mmp.groupBy("match_id", "medal_id", "count_medals").agg(F.count(F.lit(1)).alias("_copies"))
    of_match = kinds.join(names, "medal_id").groupBy("match_id").agg(
        F.collect_list(F.struct("medal_id", "count_medals", "medal_name", "_copies")).alias("_awards"))
    return m.join(places, "mapid").join(md, "match_id").join(of_match, "match_id")


def unfold_star(folded: DataFrame) -> DataFrame:
    """The star join's rows, in the order of the folded ones."""
    kinds = folded.select("*", F.inline("_awards"))
    return kinds.select(*STAR_COLUMNS, F.explode(F.sequence(F.lit(1), "_copies"))).select(*STAR_COLUMNS)
