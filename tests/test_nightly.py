"""The nightly load against SQL over all arrivals up to its last day."""

import datetime as dt
import os

import pytest

from cairn.operators.arrivals import extend_datelists
from cairn.plans import nightly
from cairn.sources import read_table
from tests.oracle import assert_same, duck, rows_of, sql_rows

LAST = dt.date(2023, 1, 9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_equal_sql_resume_and_repeat(spark, data_dir, scratch, folder):
    root, store = os.path.join(data_dir, folder), scratch("nightly")
    con = duck(root)
    expected = f"SELECT * FROM ({nightly.WEB_NIGHTLY_LOAD_SQL}) WHERE load_date <= DATE '{LAST}'"
    nightly.load_arrivals(spark, root, store, through=dt.date(2023, 1, 4))
    assert_same(nightly.web_nightly_load(spark, root, store, LAST), con, expected)
    nightly.load_arrival_day(spark, read_table(spark, root, "web_arrivals"), store, LAST)
    assert_same(nightly.load_report(spark, store), con, expected)

    arrived = f"FROM web_arrivals WHERE CAST(received_at AS DATE) <= DATE '{LAST}' AND host IS NOT NULL"
    date = "CAST(event_time AS DATE)"
    assert rows_of(nightly.read_loaded(spark, store, "hosts")) == sql_rows(
        con, f"SELECT host, list(DISTINCT {date} ORDER BY {date} DESC) {arrived} GROUP BY host")[1]
    assert rows_of(nightly.read_loaded(spark, store, "host_days")) == sql_rows(
        con, f"SELECT host, {date} AS day, count(DISTINCT (user_id, device_id, event_time)), count(DISTINCT user_id) "
             f"{arrived} AND user_id IS NOT NULL GROUP BY host, day")[1]


def test_stored_lists_are_looked_up_without_a_shuffle(spark, data_dir, scratch, no_broadcasts):
    root, store = os.path.join(data_dir, "sf0.001"), scratch("nightly")
    nightly.load_arrivals(spark, root, store, through=dt.date(2023, 1, 3))
    lists = nightly.stored_lists(spark, store, "user_devices")
    assert lists.count() > 0
    found = extend_datelists(lists, read_table(spark, root, "web_arrivals"), ("user_id", "device_id"),
                             "event_time", "activity_datelist", "load_date")
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The arrivals' distinct dates, then their pairs; the stored lists have no exchange of their own.
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2
