"""Hand-made cases for the edges the regular tables do not reach: band edges,
idle years, NULLs inside streaks, new and vanished entities, bit weights,
late hosts, month ends and fan-out through the star join."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cairn.operators.joins import folded_star_join, star_join, unfold_star
from cairn.operators.layout import store_layouts
from cairn.functions import quality_class
from cairn.operators.activity import (
    backfill_datelist,
    cumulate_datelist,
    datelist_to_bitmask,
    datelist_to_bitmask_as_written,
)
from cairn.operators.dedup import deduplicate, repeated_keys
from cairn.operators.dimensions import backfill_dimension, cumulate_dimension
from cairn.operators.history import scd2_backfill, scd2_increment, scd2_increment_as_written
from cairn.operators.joins import enrich_distinct
from cairn.operators.metrics import backfill_metric_arrays, cumulate_metric_arrays, daily_metrics
from cairn.operators.ranking import top_k_with_ties, top_with_ties
from cairn.plans import actors, matches, web
from cairn.sources import SCHEMAS, read_table

D = dt.date
T = dt.datetime
FILM_SCHEMA = "actor string, year int, film string, votes int, rating float, filmid string"
FIELDS = ("year", "film", "votes", "rating", "filmid")
SNAP_SCHEMA = "actor string, quality_class string, is_active boolean, current_year int"
HIST_SCHEMA = ("actor string, quality_class string, is_active boolean, start_date int, "
               "end_date int, current_year int")
EVENT_SCHEMA = SCHEMAS["web_events"]


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]


def test_band_edges(spark):
    df = spark.createDataFrame([(8.1,), (8.0,), (7.0,), (6.9,), (6.0,), (5.9,), (None,)], "m double")
    got = [r[0] for r in df.select(quality_class("m")).collect()]
    assert got == ["star", "good", "good", "average", "average", "bad", None]


def test_idle_year_carries_class_and_films(spark):
    films = spark.createDataFrame([("a", 1970, "x", 1, 9.0, "f1"), ("a", 1972, "y", 1, 5.0, "f2")],
                                  FILM_SCHEMA)
    snaps = backfill_dimension(films, ["actor"], "year", "rating", FIELDS, 1972)
    got = [(r.current_year, r.quality_class, r.is_active, len(r.films))
           for r in snaps.orderBy("current_year").collect()]
    assert got == [(1970, "star", True, 1), (1971, "star", False, 1), (1972, "bad", True, 2)]


def test_stepping_equals_backfill_with_first_run_empty(spark):
    films = spark.createDataFrame(
        [("a", 1970, "x", 1, 9.0, "f1"), ("a", 1972, "y", 1, 5.0, "f2"), ("b", 1971, "z", 2, None, "f3"),
         ("b", 1971, "z", 2, None, "f3"), ("c", 1972, "w", 3, 7.0, "f4")], FILM_SCHEMA)
    first = cumulate_dimension(None, films, ["actor"], "year", "rating", FIELDS, 1970)
    assert [r.actor for r in first.collect()] == ["a"]
    snap = first
    for year in (1971, 1972):
        snap = cumulate_dimension(snap, films, ["actor"], "year", "rating", FIELDS, year)
    back = backfill_dimension(films, ["actor"], "year", "rating", FIELDS, 1972).where("current_year = 1972")
    cols = ["actor", "quality_class", "films", "is_active", "current_year"]
    assert sorted(rows(snap.select(cols))) == sorted(rows(back.select(cols)))
    b = [r for r in snap.collect() if r.actor == "b"][0]
    assert b.quality_class is None and len(b.films) == 2


def _history(spark, classes, years=None):
    years = years or list(range(1, len(classes) + 1))
    snaps = spark.createDataFrame([("a", c, True, y) for c, y in zip(classes, years)], SNAP_SCHEMA)
    return rows(scd2_backfill(snaps, ["actor"], "current_year", ["quality_class", "is_active"], 9)
                .select("quality_class", "start_date", "end_date"), "start_date")


def test_returning_value_opens_new_streak(spark):
    assert _history(spark, ["A", "A", "B", "A"]) == [("A", 1, 2), ("B", 3, 3), ("A", 4, 4)]


def test_null_inside_streak_is_a_change(spark):
    assert _history(spark, ["A", None, "A"]) == [("A", 1, 1), (None, 2, 2), ("A", 3, 3)]


def test_missing_year_stays_in_streak(spark):
    assert _history(spark, ["A", "A"], [1, 3]) == [("A", 1, 3)]


def _increment_inputs(spark):
    history = spark.createDataFrame([("x", "A", True, 1, 2, 2), ("y", "A", True, 2, 2, 2),
                                     ("w", "A", True, 1, 2, 2), ("v", "B", True, 1, 1, 2),
                                     ("u", None, True, 2, 2, 2)], HIST_SCHEMA)
    snapshot = spark.createDataFrame([("x", "A", True, 3), ("y", "B", True, 3), ("z", "A", True, 3),
                                      ("u", None, True, 3)], SNAP_SCHEMA)
    return history, snapshot


def test_increment_extends_changes_and_opens(spark):
    history, snapshot = _increment_inputs(spark)
    out = scd2_increment(history, snapshot, ["actor"], ["quality_class", "is_active"], 3)
    got = rows(out.select("actor", "quality_class", "start_date", "end_date", "current_year"),
               "actor", "start_date")
    assert got == [("u", None, 2, 3, 3), ("v", "B", 1, 1, 3), ("w", "A", 1, 2, 3),
                   ("x", "A", 1, 3, 3), ("y", "A", 2, 2, 3), ("y", "B", 3, 3, 3), ("z", "A", 3, 3, 3)]


def test_increment_as_written_loses_rows(spark):
    history, snapshot = _increment_inputs(spark)
    out = scd2_increment_as_written(history, snapshot, ["actor"], ["quality_class", "is_active"], 3)
    got = rows(out.select("actor", "quality_class", "start_date", "end_date"), "actor", "start_date")
    # No new actor z, no vanished w, and u (NULL class) drops out.
    assert got == [("v", "B", 1, 1), ("x", "A", 1, 3), ("y", "A", 2, 2), ("y", "B", 3, 3)]
    assert "current_year" not in out.columns


def test_deduplicate_keeps_first_by_order_and_groups_nulls(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (None, 9), (None, 2)], "k int, v int")
    got = rows(deduplicate(df, ["k"], order_by=["v"]), "v")
    assert got == [(None, 2), (1, 3)]
    assert deduplicate(df, ["k"]).count() == 2


def _events(spark, data):
    return spark.createDataFrame(
        [("/", None, u, dv, h, ts) for u, dv, h, ts in data], EVENT_SCHEMA)


def test_datelist_steps(spark):
    ev = _events(spark, [(1, 1, "h", T(2023, 1, 1, 9)), (1, 1, "h", T(2023, 1, 1, 10)),
                         (1, 1, "h", T(2023, 1, 3, 8)), (None, 1, "h", T(2023, 1, 1, 9))])
    snap, lists = None, []
    for day in (D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 3)):
        snap = cumulate_datelist(snap, ev, ["user_id", "device_id"], "event_time", day, "dates")
        lists.append([r.dates for r in snap.collect()])
    assert lists == [[[D(2023, 1, 1)]], [[D(2023, 1, 1)]], [[D(2023, 1, 3), D(2023, 1, 1)]]]
    back = backfill_datelist(ev, ["user_id", "device_id"], "event_time", D(2023, 1, 1), D(2023, 1, 3), "dates")
    assert [r.dates for r in back.collect()] == lists[-1][0:1]


def test_two_browsers_fan_out_and_are_reported(spark):
    snap = spark.createDataFrame([(1, 7)], "user_id bigint, device_id bigint")
    devices = spark.createDataFrame([(7, "a"), (7, "b"), (7, "a")], "device_id bigint, browser_type string")
    out = enrich_distinct(snap, devices, "device_id", ["browser_type"])
    assert sorted(r.browser_type for r in out.collect()) == ["a", "b"]
    assert rows(repeated_keys(out, ["user_id", "device_id"])) == [(1, 7, 2)]


def _mask(spark, dates, as_written=False, copies=1):
    snap = spark.createDataFrame([(1, dates)] * copies, "k int, dates array<date>")
    if as_written:
        return datelist_to_bitmask_as_written(snap, ["k"], "dates", D(2023, 1, 1), D(2023, 1, 31)).first()
    return datelist_to_bitmask(snap, ["k"], "dates", D(2023, 1, 31)).first()


def test_mask_weights(spark):
    days = [D(2023, 1, 31), D(2023, 1, 30), D(2023, 1, 1)]
    r = _mask(spark, days)
    assert (r.datelist_int, r.active_days, r.is_monthly_active) == (3221225474, 3, True)
    assert r.datelist_bits == "11000000000000000000000000000010"
    assert _mask(spark, days, as_written=True).datelist_int == 2147483652


def test_mask_snapshot_day_only(spark):
    r = _mask(spark, [D(2023, 1, 31)])
    assert (r.datelist_int, r.is_monthly_active) == (2147483648, True)
    w = _mask(spark, [D(2023, 1, 31)], as_written=True)
    assert (w.datelist_int, w.is_monthly_active) == (0, False)
    assert _mask(spark, [D(2023, 1, 30)], as_written=True, copies=2).datelist_int == 0


def test_daily_metrics_dedup_and_anonymous(spark):
    ev = _events(spark, [(1, 1, "h", T(2023, 1, 5, 9)), (1, 1, "h", T(2023, 1, 5, 9)),
                         (1, 1, "h", T(2023, 1, 5, 11)), (2, 3, "h", T(2023, 1, 5, 12)),
                         (None, 4, "h", T(2023, 1, 5, 13))])
    r = daily_metrics(ev).first()
    assert (r.hits, r.unique_visitors) == (3, 2)


def test_hit_takes_smallest_host(spark):
    ev = _events(spark, [(1, 1, "b", T(2023, 1, 5, 9)), (1, 1, "a", T(2023, 1, 5, 9)),
                         (1, 1, None, T(2023, 1, 5, 9))])
    assert rows(daily_metrics(ev).select("host", "hits")) == [("a", 1)]


def test_late_host_gets_leading_zeros(spark):
    ev = _events(spark, [(1, 1, "h", T(2023, 1, 3, 9)), (2, 1, "h", T(2023, 1, 3, 10)),
                         (1, 1, "h", T(2023, 1, 5, 9))])
    daily = daily_metrics(ev)
    aligned = backfill_metric_arrays(daily, "host", D(2023, 1, 5)).first()
    assert aligned.hit_array == [0, 0, 2, 0, 1] and aligned.unique_visitors_array == [0, 0, 2, 0, 1]
    loose = backfill_metric_arrays(daily, "host", D(2023, 1, 5), align=False, start=D(2023, 1, 1)).first()
    assert loose.hit_array == [2, 0, 1]
    snap = None
    for day in range(1, 6):
        snap = cumulate_metric_arrays(snap, ev, "host", D(2023, 1, day))
    assert snap.first().hit_array == [0, 0, 2, 0, 1]


def test_month_end_restarts_arrays(spark):
    ev = _events(spark, [(1, 1, "h", T(2023, 1, 31, 9))] + [(u, 1, "h", T(2023, 2, 1, 9)) for u in range(4)])
    aligned, loose = None, None
    for day in (D(2023, 1, 31), D(2023, 2, 1)):
        aligned = cumulate_metric_arrays(aligned, ev, "host", day)
        loose = cumulate_metric_arrays(loose, ev, "host", day, align=False)
    assert aligned.first().hit_array == [4] and aligned.first().month_date == D(2023, 2, 1)
    assert loose.first().hit_array == [1, 4]


def test_bucketed_per_group_top_k_is_exact(spark):
    import random
    rng = random.Random(7)
    data = [(d, f"h{i}", rng.choice([1, 2, 3, 5, 5, 8, 8, 8])) for d in range(3) for i in range(200)]
    df = spark.createDataFrame(data, "d int, h string, n int")
    plain = top_k_with_ties(df, "n", 3, partition_by=["d"], buckets=1)
    spread = top_k_with_ties(df, "n", 3, partition_by=["d"], buckets=7)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, spread.collect()))
    # Brute force: rank = 1 + hosts of the day with strictly more.
    expected = sorted((d, h, n, 1 + sum(1 for d2, _, n2 in data if d2 == d and n2 > n))
                      for d, h, n in data)
    assert sorted(map(tuple, spread.collect())) == [e for e in expected if e[3] <= 3]


def test_ties_are_kept(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "k string, n int")
    assert sorted(r.k for r in top_with_ties(df, "n").collect()) == ["a", "b"]
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 1)], "k string, n int")
    got = rows(top_k_with_ties(df, "n", 2).select("k", "rank"), "k")
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def _match_tables(spark, folder, details, medal_rows, match_rows):
    made = {
        "matches": match_rows,
        "match_details": details,
        "medals_matches_players": medal_rows,
        "medals": [(1, "Killing Spree", "c", 1, "d"), (2, "killing spree", "c", 1, "d")],
        "maps": [("P", "Plaza", "d"), ("R", "Ridge", "d")],
    }
    for name, data in made.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _match(mid, mapid):
    return (mid, mapid, True, "pl", "gv", True, T(2016, 3, 1), "PT5M", "Arena", "mv")


def _detail(mid, tag, kills):
    return (mid, tag, 1, kills, 1, 0, True, 0)


def test_medal_fan_out_changes_the_mean(spark, scratch):
    folder = _match_tables(
        spark, scratch("fanout"),
        details=[_detail("m1", "p", 10), _detail("m2", "p", 2)],
        medal_rows=[("m1", "p", 1, 1), ("m1", "p", 2, 1), ("m1", "q", 2, 1), ("m2", "p", 1, 1)],
        match_rows=[_match("m1", "P"), _match("m2", "P")])
    assert rows(matches.top_player_avg_kills(spark, folder)) == [("p", 6.0)]
    assert rows(matches.top_player_avg_kills_as_written(spark, folder)) == [("p", 8.0)]


def test_medal_counts_versus_rows(spark, scratch):
    folder = _match_tables(
        spark, scratch("medals"),
        details=[_detail("m1", "p", 1), _detail("m2", "q", 1)],
        medal_rows=[("m1", "p", 1, 5), ("m2", "q", 1, 1), ("m2", "q", 1, 2)],
        match_rows=[_match("m1", "P"), _match("m2", "R")])
    assert rows(matches.top_map_for_medal(spark, folder)) == [("P", "Plaza", 5)]
    assert rows(matches.top_map_for_medal_as_written(spark, folder)) == [("R", "Ridge", 2)]


def test_bucketed_star_join_needs_no_exchange_on_the_match(spark, data_dir, scratch, no_broadcasts):
    root = f"{data_dir}/sf0.001"
    matches.ingest_match_files(spark, root, scratch("buckets"))
    stored, direct = matches.bucketed_star_join(spark, root), matches.match_star_join(spark, root)
    exchanges = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(match_id")
                 for df in (stored, direct)]
    assert exchanges == [0, 3]
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_match_tables_are_bucketed_and_spread(spark, scratch):
    hot = [_detail("m1", f"p{i}", i) for i in range(100)]
    folder = _match_tables(spark, scratch("hot-match"), details=hot, medal_rows=[("m1", "p1", 1, 1)],
                           match_rows=[_match("m1", "P")])
    matches.ingest_match_files(spark, folder, scratch("buckets"))
    for table in matches.BUCKETED.values():
        said = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
        assert (said["Num Buckets"], said["Bucket Columns"], said["Sort Columns"]) == ("16", "[`match_id`]", "[`match_id`]")
    details = spark.table(matches.BUCKETED["match_details"])
    assert details.count() == 100 and len(details.inputFiles()) > 1


def test_match_files_ingest_reads_csv(spark, data_dir, scratch):
    root, folder = f"{data_dir}/sf0.001", scratch("csv")
    for name in matches.MATCH_INPUTS:
        spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet").write.option("header", "true").csv(f"{folder}/{name}.csv")
    assert rows(matches.match_files_ingest(spark, folder, fmt="csv")) == rows(matches.match_files_ingest(spark, root))


def test_february_mask(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first, last = D(2023, 2, 1), D(2023, 2, 28)
    days = spark.read.parquet(f"{root}/web_events.parquet").where("host is not null") \
        .select("host", F.to_date("event_time").alias("day")).distinct().where(F.col("day").between(first, last)).collect()
    expected = {}
    for host, day in days:
        expected[host] = expected.get(host, 0) | 1 << (31 - (last - day).days)
    assert expected and {r.host: r.datelist_int for r in web.host_datelist_int(spark, root, first, last).collect()} == expected


def test_key_checks(spark):
    from cairn.operators.checks import (
        duplicate_key_rows,
        null_key_rows,
        out_of_domain_rows,
        overlapping_interval_rows,
        union_checks,
    )
    df = spark.createDataFrame([("a", 1, 1, "star"), ("a", 1, 3, "good"), ("a", 3, 4, "meh"),
                                (None, 5, 5, None), ("b", 2, 1, "bad")],
                               "k string, s int, e int, c string")
    out = union_checks([
        duplicate_key_rows(df, ["k", "s"], "dup"),
        null_key_rows(df, ["k"], "nulls"),
        out_of_domain_rows(df, "c", ["star", "good", "average", "bad"], "domain"),
        overlapping_interval_rows(df, ["k"], "s", "e", "overlap"),
    ])
    assert dict(rows(out)) == {"dup": 2, "nulls": 1, "domain": 1, "overlap": 3}


def test_warehouse_key_checks_find_only_the_browser_fan_out(spark, data_dir):
    from cairn.plans.checks import warehouse_key_checks
    got = dict(rows(warehouse_key_checks(spark, f"{data_dir}/sf0.01")))
    assert got.pop("user_devices_duplicate_key") > 0
    assert set(got.values()) == {0}


def test_stored_key_checks_find_planted_rows(spark, data_dir, scratch):
    from cairn.plans.checks import stored_key_checks, warehouse_key_checks
    store = scratch("checked")
    before = dict(rows(warehouse_key_checks(spark, f"{data_dir}/sf0.001", store)))
    one = spark.read.parquet(f"{store}/actors").where("actor is not null").limit(1).persist()
    one.unionByName(one.withColumn("actor", F.lit(None).cast("string"))).write.mode("append").parquet(f"{store}/actors")
    spell = spark.read.parquet(f"{store}/actors_history").orderBy("actor", "start_date").limit(1).persist()
    spell.write.mode("append").parquet(f"{store}/actors_history")
    after = dict(rows(stored_key_checks(spark, store)))
    assert {name: after[name] - before[name] for name in after if after[name] != before[name]} == {
        "actors_duplicate_key": 2, "actors_null_key": 1, "history_duplicate_key": 2, "history_overlapping_rows": 1}


def test_career_counts_later_years(spark, tmp_path):
    credits = [("Ann", "a1", 2020, "x", 1, 8.5, "f1"), ("Ann", "a1", 2022, "y", 1, 2.0, "f2"), ("Bo", "b1", 2023, "z", 1, 5.0, "f3")]
    spark.createDataFrame(credits, "actor string, actorid string, year int, film string, votes int, rating double, filmid string") \
        .selectExpr("actor", "actorid", "year", "film", "votes", "cast(rating as float) rating", "filmid") \
        .write.parquet(f"{tmp_path}/actor_films.parquet")
    got = {r.actor: (r.credits, r.last_year, r.current_class) for r in actors.actor_career_summary(spark, str(tmp_path)).collect()}
    assert got == {"Ann": (2, 2022, "star"), "Bo": (1, 2023, None)}


def test_win_features_ignore_other_outcomes(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("matches", "medals_matches_players"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    hidden = F.when(F.crc32("player_gamertag") % 2 == 0, F.col("did_win"))
    spark.read.parquet(f"{root}/match_details.parquet").withColumn("did_win", hidden) \
        .write.parquet(f"{tmp_path}/match_details.parquet")
    whole, part = (matches.match_win_features(spark, r) for r in (root, str(tmp_path)))
    seen = part.count()
    assert 0 < seen < whole.count() and part.exceptAll(whole).count() == 0


def test_match_reports_without_rows(spark, data_dir, scratch):
    root = scratch("tables")
    for name in matches.MATCH_INPUTS:
        read_table(spark, os.path.join(data_dir, "odd"), name).limit(0).write.parquet(f"{root}/{name}.parquet")
    for report in (matches.match_column_cardinality, matches.approx_match_column_cardinality):
        assert {tuple(r) for r in report(spark, root).collect()} == {(c, 0) for c in matches.CARDINALITY_COLUMNS}
    assert matches.match_win_model(spark, root).count() == 0


def test_layouts_sort_player_rows_and_store_all_pairs(spark, scratch):
    matches_ = spark.createDataFrame([("m1", "b", None, "v", None), ("m2", "a", "p", "v", None)],
                                     "match_id string, mapid string, playlist_id string, game_variant_id string, map_variant_id string")
    details = spark.createDataFrame([(m, p, 1, 2, True, 1) for m in ("m1", "m2") for p in ("y", "x", "x")],
                                    "match_id string, player_gamertag string, player_total_kills int, player_total_deaths int, "
                                    "did_win boolean, team_id int")
    awards = spark.createDataFrame([("m1", 1, 1), ("m1", 1, 1), ("m1", 2, 3), ("m2", 1, 1), ("m2", 9, 1)],
                                   "match_id string, medal_id int, count int")
    medals = spark.createDataFrame([(1, "one"), (2, None)], "medal_id int, name string")
    maps = spark.createDataFrame([("a", "A"), ("b", "B")], "mapid string, name string")
    tables = (matches_, details, awards, medals, maps)
    orders = {"by_map": ["mapid", "playlist_id"], "by_player": ["player_gamertag"]}
    paths = store_layouts(folded_star_join(*tables).coalesce(1), orders, scratch("layouts"), unfold_star)
    pairs = sorted(map(repr, star_join(*tables).collect()))
    assert len(pairs) == 12
    for layout, keys in orders.items():
        stored = spark.read.parquet(paths[layout])
        in_file = [tuple(r[k] or "" for k in keys) for r in stored.collect()]
        assert sorted(map(repr, stored.collect())) == pairs and in_file == sorted(in_file)
