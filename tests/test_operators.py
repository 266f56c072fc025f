"""Operators the jobs do not reach directly: the CSV reader, window-based
classification, the set-bit flag, column cardinality, and expanding a history
back into its snapshots."""

import os

from pyspark.sql import functions as F

from cairn.operators.activity import activity_flag
from cairn.operators.checks import column_cardinality
from cairn.operators.dimensions import classify_by_average
from cairn.operators.history import expand_history
from cairn.plans import actors
from cairn.sources import read_csv


def test_read_csv_with_schema_and_rename(spark, scratch):
    folder = scratch("csv")
    spark.createDataFrame([("m1", "Plaza", "d"), ("m2", None, "e")], "mapid string, name string, description string") \
        .coalesce(1).write.option("header", "true").csv(folder)
    as_text = read_csv(spark, folder)
    assert dict(as_text.dtypes) == {"mapid": "string", "name": "string", "description": "string"}
    typed = read_csv(spark, folder, schema="mapid string, name string, description string",
                     columns=["mapid", "name"], rename={"name": "map_name"})
    assert typed.columns == ["mapid", "map_name"]
    assert sorted(tuple(r) for r in typed.collect()) == [("m1", "Plaza"), ("m2", None)]
    counts = spark.createDataFrame([("a", 3), ("b", 4)], "k string, n bigint")
    counts.coalesce(1).write.option("header", "true").csv(f"{folder}-counts")
    n = read_csv(spark, f"{folder}-counts", schema="k string, n bigint")
    assert dict(n.dtypes)["n"] == "bigint" and sum(r.n for r in n.collect()) == 7


def test_classify_by_average_labels_every_row(spark):
    df = spark.createDataFrame([("a", 1, 9.0), ("a", 1, 7.4), ("b", 1, 5.0), ("c", 1, None)],
                               "actor string, year int, rating float")
    got = sorted(tuple(r) for r in classify_by_average(df, ["actor", "year"], "rating")
                 .select("actor", "quality_class").collect())
    assert got == [("a", "star"), ("a", "star"), ("b", "bad"), ("c", None)]


def test_activity_flag(spark):
    df = spark.createDataFrame([(0,), (5,), (2147483648,)], "m bigint")
    got = [tuple(r) for r in activity_flag(df, "m").select("active_days", "is_monthly_active").collect()]
    assert got == [(0, False), (2, True), (1, True)]


def test_column_cardinality_ignores_nulls(spark):
    df = spark.createDataFrame([("x", 1), ("x", None), (None, 2), ("y", 2)], "a string, b int")
    exact = dict(tuple(r) for r in column_cardinality(df, ["a", "b"]).collect())
    approx = dict(tuple(r) for r in column_cardinality(df, ["a", "b"], approx=True, out="n").collect())
    assert exact == approx == {"a": 2, "b": 2}


def test_expanding_the_history_restores_the_snapshots(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    snapshots = actors._snapshots(spark, root, 2021)
    history = actors._history(spark, root, 2021)
    restored = expand_history(history, ["actor"], ["quality_class", "is_active"])
    cols = ["actor", "quality_class", "is_active", "current_year"]
    assert restored.select(cols).exceptAll(snapshots.select(cols)).count() == 0
    assert snapshots.select(cols).exceptAll(restored.select(cols)).count() == 0
    # Bit counts of the masks equal the active days of the calendar.
    from cairn.plans import web
    masks = web.user_devices_datelist_int(spark, root)
    calendar = web.user_device_activity_calendar(spark, root).where("is_active") \
        .groupBy("user_id", "device_id").agg(F.count(F.lit(1)).cast("int").alias("days"))
    joined = masks.join(calendar, ["user_id", "device_id"])
    assert joined.count() == masks.count()
    assert joined.where("days <> active_days").count() == 0


def test_match_ingest_from_csv_equals_parquet(spark, data_dir, scratch):
    from cairn.plans import matches
    root = os.path.join(data_dir, "sf0.001")
    folder = scratch("csv-inputs")
    for name in matches.MATCH_INPUTS:
        spark.read.parquet(f"{root}/{name}.parquet").write.option("header", "true").csv(f"{folder}/{name}.csv")
    counts = {}
    for fmt, where in (("csv", folder), ("parquet", root)):
        matches.ingest_match_files(spark, where, scratch(f"buckets-{fmt}"), fmt=fmt)
        counts[fmt] = {t: sorted(map(repr, spark.table(t).collect())) for t in matches.BUCKETED.values()}
        assert [c for c in spark.table("medals").columns if "name" in c] == ["medal_name"]
    assert counts["csv"] == counts["parquet"]
