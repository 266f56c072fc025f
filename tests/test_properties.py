"""Jobs whose result SQL cannot state exactly (arbitrary survivors, sketches,
file sizes, a model) checked by the properties they promise."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import games, matches, web
from tests.oracle import duck

FOLDERS = ["sf0.01", "odd"]


def _whole_rows_one_per_key(spark, df, source, keys):
    assert df.columns == source.columns
    assert df.count() == source.select(*keys).distinct().count()
    assert df.groupBy(*keys).count().where("count > 1").count() == 0
    # Every surviving row is an input row, unchanged.
    inputs = {tuple(r) for r in source.collect()}
    assert all(tuple(r) in inputs for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_details_dedup(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    source = spark.read.parquet(f"{root}/game_details.parquet")
    _whole_rows_one_per_key(spark, games.game_details_dedup(spark, root), source,
                            ["game_id", "team_id", "player_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_web_events_dedup(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    source = spark.read.parquet(f"{root}/web_events.parquet")
    _whole_rows_one_per_key(spark, web.web_events_dedup(spark, root), source,
                            ["user_id", "device_id", "event_time"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_active_users_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = web.daily_active_users(spark, root)
    approx = web.approx_daily_active_users(spark, root)
    joined = exact.join(approx, "activity_date")
    assert joined.count() == exact.count() == 59
    for name in ("dau", "wau", "mau"):
        assert joined.where(F.abs(F.col(f"approx_{name}") - F.col(name)) > 0.05 * F.col(name)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_host_daily_visitors(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = web.host_daily_metrics(spark, root)
    approx = web.approx_host_daily_visitors(spark, root).withColumnRenamed("hits", "approx_hits")
    joined = exact.join(approx, ["host", "activity_date"])
    n = exact.count()
    assert joined.count() == n == approx.count()
    assert joined.where("hits <> approx_hits").count() == 0
    err = F.abs(F.col("approx_unique_visitors") - F.col("unique_visitors"))
    assert joined.where(err > 0.15 * F.col("unique_visitors")).count() == 0
    assert joined.where(err > 0.05 * F.col("unique_visitors")).count() <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_match_column_cardinality(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = {r[0]: r[1] for r in matches.match_column_cardinality(spark, root).collect()}
    approx = {r[0]: r[1] for r in matches.approx_match_column_cardinality(spark, root).collect()}
    assert exact.keys() == approx.keys() == {"playlist_id", "mapid", "player_gamertag", "match_id"}
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_kills_percentiles_ranks(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck(root)
    values = con.execute(
        "SELECT m.mapid, d.player_total_kills AS k FROM (SELECT DISTINCT * FROM match_details) d "
        "JOIN matches m ON m.match_id = d.match_id "
        "WHERE m.mapid IS NOT NULL AND d.player_total_kills IS NOT NULL").df()
    per_map = {m: sorted(g.k.tolist()) for m, g in values.groupby("mapid")}
    out = matches.approx_kills_percentiles(spark, root).collect()
    assert {r.mapid for r in out} == set(per_map)
    for r in out:
        v = per_map[r.mapid]
        assert r.players == len(v)
        tol = max(1, 0.01 * len(v))
        for q, got in ((0.5, r.p50_kills), (0.9, r.p90_kills)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_layout_sizes_count_only_data_files(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    store = scratch("layouts")
    sizes = {r.layout: r for r in matches.match_layout_sizes(spark, root, store).collect()}
    assert set(sizes) == {"low_cardinality_sort", "high_cardinality_sort"}
    expected_rows = duck(root).execute(
        "WITH " + matches._STAR + " SELECT count(*) FROM star").fetchone()[0]
    for layout, r in sizes.items():
        folder = os.path.join(store.replace("file:", ""), layout)
        data = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert r.rows == expected_rows
        assert r.files == len(data)
        assert r.total_bytes == sum(os.path.getsize(os.path.join(folder, f)) for f in data)
    files = matches.match_table_file_sizes(spark, root, store)
    per = {r.layout: (r.n, r.b) for r in files.groupBy("layout").agg(
        F.count(F.lit(1)).alias("n"), F.sum("file_size_in_bytes").alias("b")).collect()}
    assert per == {k: (v.files, v.total_bytes) for k, v in sizes.items()}


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    # Mann-Whitney U with average ranks for ties.
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_win_model_beats_chance_on_later_matches(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = matches.match_win_model(spark, root)
    truth = matches.player_match_stats(spark, root).where("did_win IS NOT NULL")
    later = spark.read.parquet(f"{root}/matches.parquet").where(
        "completion_date >= timestamp_ntz'2016-05-01 00:00:00'").select("match_id")
    expected = truth.join(later, "match_id")
    joined = scored.join(expected, ["match_id", "player_gamertag"])
    assert scored.count() == expected.count() == joined.count()
    assert scored.groupBy("match_id", "player_gamertag").count().where("count > 1").count() == 0
    rows = joined.select("win_probability", "did_win").collect()
    assert all(0.0 <= r.win_probability <= 1.0 for r in rows)
    assert _auc([(r.win_probability, r.did_win) for r in rows]) >= 0.58
