"""Erased users leave every stored snapshot; ratings follow a plain recurrence."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from cairn.plans import skill, web
from cairn.plans.erasure import erase_users
from cairn.sources import read_table, stored_partitions


def test_erased_users_leave_all_snapshots(spark, data_dir, scratch):
    root, store = os.path.join(data_dir, "sf0.001"), scratch("pairs")
    web.load_user_device_days(spark, root, store, through=dt.date(2023, 1, 6))
    before = spark.read.parquet(store).toPandas()
    users = read_table(spark, root, "web_events").where("user_id % 3 = 0")
    report = {r.current_date_: (r.rows_removed, r.rows_kept) for r in erase_users(spark, store, users).collect()}
    gone = before["user_id"] % 3 == 0
    assert report == {day: (int(gone[of].sum()), int((~gone)[of].sum()))
                      for day in before["current_date_"].unique() for of in [before["current_date_"] == day]}
    after = spark.read.parquet(store)
    assert after.where("user_id % 3 = 0").count() == 0 and after.count() == (~gone).sum()
    files = sorted(after.inputFiles())
    assert erase_users(spark, store, users).where("rows_removed > 0").count() == 0
    assert sorted(spark.read.parquet(store).inputFiles()) == files
    # Snapshots of which nothing is left stay, empty, and the load goes on from there.
    everyone = read_table(spark, root, "web_events")
    erase_users(spark, store, everyone)
    assert spark.read.parquet(store).count() == 0
    assert len(stored_partitions(spark, store, "current_date_")) == 6


def plain_ratings(matches, details):
    week = {m["match_id"]: (m["completion_date"] - dt.timedelta(days=m["completion_date"].weekday())).date()
            for m in matches if m["completion_date"]}
    won = defaultdict(int)
    for d in details:
        if d["team_id"] is not None and d["did_win"] is not None and d["match_id"] in week:
            key = d["match_id"], d["player_gamertag"], d["team_id"]
            won[key] = max(won[key], int(d["did_win"]))
    by_match = defaultdict(list)
    for (match, player, team), score in won.items():
        by_match[match].append((player, team, score))
    rating, results, last = defaultdict(lambda: 1500.0), defaultdict(int), {}
    for monday in sorted(set(week.values())):
        gains = defaultdict(list)
        for match in (m for m in by_match if week[m] == monday):
            for player, team, score in by_match[match]:
                others = [rating[p] for p, t, _ in by_match[match] if t != team]
                if others:
                    gap = sum(others) / len(others) - rating[player]
                    gains[player].append(score - 1 / (1 + 10 ** (gap / 400)))
        for player, beyond in gains.items():
            rating[player] += min(20, 700 / len(beyond)) * sum(beyond)
            results[player] += len(beyond)
            last[player] = monday
    return {p: (pytest.approx(rating[p], abs=1e-6), results[p], last[p]) for p in last}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_match_a_plain_recurrence(spark, data_dir, scratch, folder):
    root, store = os.path.join(data_dir, folder), scratch("ratings")
    got = {r.player_gamertag: (r.rating, r.results, r.last_week) for r in
           skill.player_skill_ratings(spark, root, store).collect()}
    matches, details = (read_table(spark, root, t).toArrow().to_pylist() for t in ("matches", "match_details"))
    assert got == plain_ratings(matches, details) and got


def test_a_new_week_needs_only_the_last_ratings(spark, data_dir, scratch):
    results, store, whole = scratch("results"), scratch("ratings"), scratch("ratings")
    first = dt.date(2016, 1, 4)
    row = lambda match, player, team, score, week: (match, player, team, score, first + dt.timedelta(weeks=week))
    rows = [row("a", "p", 0, 1, 0), row("a", "q", 1, 0, 0), row("b", "p", 0, 0, 2), row("b", "r", 1, 1, 2),
            row("c", "s", 0, 1, 2)]  # s has no opponent; week 1 has no match
    spark.createDataFrame(rows, skill.RESULTS).write.partitionBy("week").parquet(results)
    skill.load_ratings(spark, results, whole, first, first + dt.timedelta(weeks=2))
    skill.load_ratings(spark, results, store, first, first + dt.timedelta(weeks=1))
    assert {r.player_gamertag: r.rating for r in spark.read.parquet(store).where("week = '2016-01-11'").collect()} \
        == {"p": 1510.0, "q": 1490.0}
    skill.load_ratings(spark, results, store, first, first + dt.timedelta(weeks=2))
    assert sorted(map(repr, spark.read.parquet(store).collect())) == sorted(map(repr, spark.read.parquet(whole).collect()))


def test_no_matches_give_no_ratings(spark, data_dir, scratch):
    root = scratch("tables")
    for name in ("matches", "match_details"):
        read_table(spark, os.path.join(data_dir, "odd"), name).limit(0).write.parquet(f"{root}/{name}.parquet")
    assert skill.player_skill_ratings(spark, root).count() == 0
