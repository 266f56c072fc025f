"""Integrity report over the modelled tables.

Spark tables carry no primary keys or enumerated types, so the keys and the
class domain the snapshot tables rely on are checked by a job instead: one
row per check with the number of offending rows (0 when clean).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators.checks import (
    duplicate_key_rows,
    null_key_rows,
    out_of_domain_rows,
    overlapping_interval_rows,
    union_checks,
)
from cairn.plans import actors, web
from cairn.session import fresh_dir

QUALITY_CLASSES = ("star", "good", "average", "bad")


CHECKED = ("actors", "actors_history", "user_devices", "hosts", "host_activity_reduced")


def stored_key_checks(spark: SparkSession, store: str) -> DataFrame:
    """Key, NULL-key, domain and interval checks of the tables stored as
    ``<store>/<name>`` for each name in ``CHECKED``."""
    snapshots, history, pairs, hosts, reduced = (spark.read.parquet(f"{store}/{name}") for name in CHECKED)
    return union_checks([
        duplicate_key_rows(snapshots, ["actor", "current_year"], "actors_duplicate_key"),
        null_key_rows(snapshots, ["actor", "current_year"], "actors_null_key"),
        out_of_domain_rows(snapshots, "quality_class", QUALITY_CLASSES, "actors_class_out_of_domain"),
        duplicate_key_rows(history, ["actor", "start_date"], "history_duplicate_key"),
        overlapping_interval_rows(history, ["actor"], "start_date", "end_date", "history_overlapping_rows"),
        out_of_domain_rows(history, "quality_class", QUALITY_CLASSES, "history_class_out_of_domain"),
        duplicate_key_rows(pairs, ["user_id", "device_id", "current_date_"], "user_devices_duplicate_key"),
        duplicate_key_rows(hosts, ["host", "current_date_"], "hosts_duplicate_key"),
        duplicate_key_rows(reduced, ["current_date_", "host"], "host_activity_reduced_duplicate_key"),
    ])


def warehouse_key_checks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the actor snapshots and history, the user-device and host date
    lists and the host arrays, each computed once, and check what was stored."""
    store = store or fresh_dir(spark, "key-checks")
    tables = (actors._snapshots(spark, root, actors.THROUGH), actors._history(spark, root, actors.THROUGH),
              web.user_devices_cumulated_backfill(spark, root), web.hosts_cumulated_backfill(spark, root),
              web.host_activity_reduced_backfill(spark, root))
    for name, table in zip(CHECKED, tables):
        table.write.parquet(f"{store}/{name}")
    return stored_key_checks(spark, store)
