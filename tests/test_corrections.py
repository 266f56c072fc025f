"""Corrections of stored snapshots: late credits, and rewrites that stop half-way."""

import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import actors
from cairn.plans.actor_corrections import add_late_credits, store_actors
from cairn.sources import finish_rewrite, read_partition, read_table, rewrite_partitions, stored_partitions, tables


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_credits_end_like_credits_on_time(spark, data_dir, scratch, folder):
    films = read_table(spark, os.path.join(data_dir, folder), "actor_films")
    late = F.col("year") % 4 == 1
    snapshots, history = scratch("snapshots"), scratch("history")
    store_actors(films.where(~late), snapshots, history)
    old = read_partition(spark, history, "current_year", 2021).drop("current_year").collect()
    changes = add_late_credits(spark, films.where(late), snapshots, history)
    whole_snapshots, whole_history = scratch("snapshots"), scratch("history")
    store_actors(films, whole_snapshots, whole_history)
    new = read_partition(spark, history, "current_year", 2021)
    assert rows(new) == rows(read_partition(spark, whole_history, "current_year", 2021))
    columns = list(actors.SNAPSHOT_COLUMNS)
    assert rows(spark.read.parquet(snapshots).select(columns)) == rows(spark.read.parquet(whole_snapshots).select(columns))
    # Old rows without the removed ones, plus the added ones, are the new rows.
    key = lambda r: repr([r[c] for c in ("actor", "quality_class", "is_active", "start_date", "end_date")])
    found = changes.collect()
    left = {key(r) for r in old} - {key(r) for r in found if r.change == "removed"}
    assert left | {key(r) for r in found if r.change == "added"} == {key(r) for r in new.collect()}
    assert found
    # The same delivery again changes nothing.
    before = sorted(spark.read.parquet(snapshots).inputFiles())
    assert add_late_credits(spark, films.where(late), snapshots, history).count() == 0
    assert sorted(spark.read.parquet(snapshots).inputFiles()) == before


def test_late_credits_for_an_empty_store(spark, data_dir, scratch):
    films = read_table(spark, os.path.join(data_dir, "sf0.001"), "actor_films")
    snapshots, history = scratch("snapshots"), scratch("history")
    store_actors(films.limit(0), snapshots, history)
    changes = add_late_credits(spark, films, snapshots, history)
    assert changes.where("change = 'removed'").count() == 0
    assert changes.count() == read_partition(spark, history, "current_year", 2021).count() > 0


def test_a_stopped_rewrite_is_completed(spark, scratch, monkeypatch):
    store = scratch("store")
    spark.range(30).select("id", (F.col("id") % 3).alias("part")).write.partitionBy("part").parquet(store)
    kept = spark.read.parquet(store).where("part < 2 and id > 9 and part != 1")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "finish_rewrite", stop)
        with pytest.raises(KeyboardInterrupt):
            rewrite_partitions(kept, store, "part", [0, 1])
    assert spark.read.parquet(store).count() == 30
    for _ in range(2):
        finish_rewrite(spark, store, "part")
        assert sorted(r.id for r in spark.read.parquet(store).collect()) == [2, 5, 8, 11, 12, 14, 15, 17, 18, 20, 21,
                                                                             23, 24, 26, 27, 29]
    assert stored_partitions(spark, store, "part") == ["0", "1", "2"]


def test_histories_of_no_credits_are_empty(spark, data_dir, scratch):
    root, store = scratch("tables"), scratch("history")
    films = read_table(spark, os.path.join(data_dir, "sf0.001"), "actor_films")
    actors.actors_history_scd_increment(spark, os.path.join(data_dir, "sf0.001"), store)
    films.limit(0).write.parquet(f"{root}/actor_films.parquet")
    for job in (actors.actors_history_scd_backfill, actors.actors_history_scd_increment):
        assert job(spark, root).count() == 0
        assert job(spark, root, store).count() == 0  # rows of an earlier run go
