"""Physical-plan shape: built-in expressions only, no shuffle where the data
is already partitioned, pushed-down filters and pruned partitions."""

import os
import datetime as dt

import pytest

from cairn.operators.ratings import rate_period
from cairn.plans import actors, games, matches, web
from cairn.sources import read_partition, write_partition


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    actors.actors_backfill, actors.actor_quality_streaks, games.game_team_scores,
    web.host_daily_metrics, web.user_devices_datelist_int, web.daily_active_users,
    web.user_growth_accounting, matches.player_match_stats, matches.top_player_avg_kills,
])
def test_no_python_evaluation(spark, data_dir, job):
    plan = plan_of(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bitmask_is_a_fold_without_shuffle(spark, data_dir):
    from cairn.operators.activity import datelist_to_bitmask
    snap = spark.createDataFrame([(1, [dt.date(2023, 1, 31)])], "k int, dates array<date>")
    plan = plan_of(datelist_to_bitmask(snap, ["k"], "dates", dt.date(2023, 1, 31)))
    assert "Exchange" not in plan


def test_backfill_shuffles_once_on_the_actor(spark, data_dir):
    plan = plan_of(actors.actors_backfill(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_history_adds_no_shuffle_to_its_snapshots(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    snapshots = plan_of(actors._snapshots(spark, root, 2020)).count("Exchange hashpartitioning")
    history = plan_of(actors._history(spark, root, 2020)).count("Exchange hashpartitioning")
    assert history == snapshots == 2


def test_day_filter_reaches_the_scan(spark, data_dir):
    from cairn.operators.activity import on_day
    from cairn.sources import read_table
    events = read_table(spark, os.path.join(data_dir, "sf0.001"), "web_events")
    plan = plan_of(events.where(on_day("event_time", dt.date(2023, 1, 5))).select("host"))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<host:string,event_time:timestamp_ntz>" in plan


def test_partition_read_lists_one_partition(spark, scratch):
    store = scratch("parts")
    df = spark.createDataFrame([(1, 2020), (2, 2021)], "v int, current_year int")
    write_partition(df, store, "current_year")
    one = read_partition(spark, store, "current_year", 2021)
    assert [tuple(r) for r in one.collect()] == [(2, 2021)]
    assert all("current_year=2021" in f for f in one.inputFiles())


def largest_join(df):
    """The most rows that any join of the query returned."""
    df.collect()
    found, todo = [0], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            todo.append(node.plan())
        if "Join" in node.nodeName():
            found.append(node.metrics().apply("numOutputRows").value())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return max(found)


def test_as_written_leaderboards_form_no_pairs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    star = matches.match_star_join(spark, root)
    pairs = star.count()
    assert largest_join(star.groupBy("mapid").count()) >= pairs
    for job in (matches.top_player_avg_kills_as_written, matches.top_map_as_written,
                matches.top_playlist_as_written, matches.match_column_cardinality):
        assert largest_join(job(spark, root)) < pairs


def test_sketches_shuffle_no_users(spark, data_dir):
    plan = plan_of(web.approx_daily_active_users(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange hashpartitioning(user_id" not in plan and "hll_sketch_agg" in plan


def test_lookups_are_broadcast(spark, data_dir):
    plan = plan_of(matches.match_star_join(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 2


def test_daily_device_lookup_is_not_broadcast(spark, data_dir, monkeypatch):
    steps = []
    monkeypatch.setattr(web, "run_periods", lambda *args: steps.append(args[-1]))
    web.load_user_device_days(spark, os.path.join(data_dir, "sf0.001"), "unused")
    assert "Broadcast" not in plan_of(steps[0](None, web.START))


def test_weekly_ratings_are_not_broadcast(spark):
    before = spark.createDataFrame([("a", 1500.0, 1, None)], "player string, rating double, results bigint, last_period date")
    results = spark.createDataFrame([("a", "m", 1, 1), ("b", "m", 2, 0)], "player string, match string, team int, score int")
    assert "Broadcast" not in plan_of(rate_period(before, results, "player", "match", "team", web.START))
