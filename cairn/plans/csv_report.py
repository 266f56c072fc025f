"""The match leaderboards from CSV exports alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans import matches
from cairn.session import fresh_dir
from cairn.sources import SCHEMAS, read_table
from cairn.sources.csv import load_csv


def load_match_exports(spark: SparkSession, exports: str, store: str) -> None:
    """Store ``<exports>/<table>.csv`` of the five match inputs as typed Parquet
    tables in ``store``, and lines that do not fit below ``<store>/rejected``."""
    for name in matches.MATCH_INPUTS:
        rows, rejected = load_csv(spark, f"{exports}/{name}.csv", SCHEMAS[name])
        rows.write.parquet(f"{store}/{name}.parquet")
        rejected.write.parquet(f"{store}/rejected/{name}.parquet")


def match_csv_report(spark: SparkSession, exports: str, store: str | None = None) -> DataFrame:
    """Rows loaded per table, distinct values of four columns and the leaders by
    kills, playlist, map and medals, read from CSV exports.

    One row per ``section`` and ``id`` with its ``value``; ``name`` is that of a map.
    """
    store = store or fresh_dir(spark, "match-exports")
    load_match_exports(spark, exports, store)

    def part(section: str, df: DataFrame, id_: str | Column, value: str, name: Column | None = None) -> DataFrame:
        id_ = F.col(id_) if isinstance(id_, str) else id_
        return df.select(F.lit(section).alias("section"), id_.alias("id"),
                         (F.lit(None).cast("string") if name is None else name).alias("name"),
                         F.col(value).cast("double").alias("value"))

    parts = [part("rows_loaded", read_table(spark, store, t).agg(F.count(F.lit(1)).alias("rows")), F.lit(t), "rows")
             for t in matches.MATCH_INPUTS]
    parts += [
        part("distinct_values", matches.match_column_cardinality(spark, store), "column_name", "distinct_values"),
        part("top_player_avg_kills", matches.top_player_avg_kills(spark, store), "player_gamertag", "avg_kills"),
        part("top_playlist", matches.top_playlist(spark, store), "playlist_id", "count_playlist_id"),
        part("top_map", matches.top_map(spark, store), "mapid", "count_mapid", F.col("map_name")),
        part("top_map_for_medal", matches.top_map_for_medal(spark, store), "mapid", "count_mapid", F.col("map_name")),
    ]
    return reduce(DataFrame.unionByName, parts)
