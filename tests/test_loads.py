"""Stored period-by-period loads: re-running a period replaces it, a stopped
run resumes at the first period not stored, and stepping equals backfilling."""

import datetime as dt
import os

import pytest

from cairn.plans import actors, incremental, web
from cairn.plans.incremental import run_period, run_periods
from cairn.sources import read_partition, stored_partitions


def _snapshot(spark, store, column, value):
    return sorted(tuple(map(repr, r)) for r in read_partition(spark, store, column, value).collect())


def test_host_load_resumes_and_reruns(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    store = scratch("hosts")
    web.load_host_days(spark, root, store, through=dt.date(2023, 1, 10))
    assert len(stored_partitions(spark, store, "current_date_")) == 10
    before = _snapshot(spark, store, "current_date_", dt.date(2023, 1, 10))
    # A stop after day 10: the next run stores only days 11..31.
    web.load_host_days(spark, root, store)
    assert len(stored_partitions(spark, store, "current_date_")) == 31
    assert _snapshot(spark, store, "current_date_", dt.date(2023, 1, 10)) == before
    full = web.hosts_cumulated_backfill(spark, root)
    assert _snapshot(spark, store, "current_date_", dt.date(2023, 1, 31)) == sorted(
        tuple(map(repr, r)) for r in full.collect())
    # Re-running one day replaces its partition with the same rows.
    events = spark.read.parquet(f"{root}/web_events.parquet")
    from cairn.operators.activity import cumulate_datelist
    run_period(spark, store, "current_date_", dt.date(2023, 1, 10), dt.date(2023, 1, 9),
               lambda prev, day: cumulate_datelist(prev, events, ["host"], "event_time", day,
                                                   "host_activity_datelist"))
    assert _snapshot(spark, store, "current_date_", dt.date(2023, 1, 10)) == before


def test_actor_load_resumes(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    store = scratch("actors")
    actors.load_actor_years(spark, root, store, through=1990)
    actors.load_actor_years(spark, root, store)
    stepped = read_partition(spark, store, "current_year", 2021).select(*actors.SNAPSHOT_COLUMNS)
    backfill = actors.actors_backfill(spark, root).where("current_year = 2021")
    assert stepped.exceptAll(backfill).count() == 0 and backfill.exceptAll(stepped).count() == 0


def test_rolling_history_equals_backfill_and_keeps_earlier_years(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    store = scratch("rolling")
    rolled = actors.actors_history_scd_rolling(spark, root, store)
    full = actors._history(spark, root, 2021)
    assert sorted(map(tuple, rolled.collect())) == sorted(map(tuple, full.collect()))
    years = stored_partitions(spark, store, "current_year")
    assert years[-1] == "2021" and "2020" in years
    as_of_2020 = read_partition(spark, store, "current_year", 2020).select(*actors.HISTORY_COLUMNS)
    assert sorted(map(tuple, as_of_2020.collect())) == sorted(map(tuple, actors._history(spark, root, 2020).collect()))


def test_increment_leaves_previous_history(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    store = scratch("increment")
    actors.actors_history_scd_increment(spark, root, store)
    assert stored_partitions(spark, store, "current_year") == ["2020", "2021"]
    kept = read_partition(spark, store, "current_year", 2020).select(*actors.HISTORY_COLUMNS)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, actors._history(spark, root, 2020).collect()))


def test_periods_without_rows_are_stored(spark, scratch):
    store, ran = scratch("periods"), []
    rows = spark.range(3).withColumnRenamed("id", "n")

    def step(previous, period):
        ran.append(period)
        return rows.where(f"n < {period - 1}").selectExpr("n", f"{period} AS period")

    run_periods(spark, store, "period", [1, 2, 3], step)
    run_periods(spark, store, "period", [1, 2, 3, 4], step)
    assert ran == [1, 2, 3, 4]
    assert [len(_snapshot(spark, store, "period", p)) for p in (1, 2, 3, 4)] == [0, 1, 2, 3]
    # Running a period again with no rows clears it.
    run_period(spark, store, "period", 3, 2, lambda previous, period: rows.where("false").selectExpr("n", "3 AS period"))
    assert _snapshot(spark, store, "period", 3) == []


def test_missing_previous_period_fails(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "read_partition", lambda *args: None)
    with pytest.raises(RuntimeError, match="lacks period=1"):
        run_periods(spark, scratch("gap"), "period", [1, 2], lambda previous, period: spark.range(1).selectExpr("id AS n", f"{period} AS period"))
