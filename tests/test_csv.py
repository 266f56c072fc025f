"""CSV round trips of awkward values, and lines that do not fit their types."""

import datetime as dt
import os

import pytest

from cairn.sources import read_table
from cairn.sources.csv import load_csv, write_csv

SCHEMA = "id long, text string, at timestamp_ntz, ok boolean, score double"
TEXTS = ["", " ", " both ends ", "\t", 'a "quoted" word', '"', '""', "a,b", "line\nbreak", "\n", "cr\rlf\r\n", "\r",
         "\\", "\\N", "\\\\N", "N", "null", "NULL", "é 漢字 🙂", "#comment", "'", ",", "x" * 70_000, None]


def test_every_value_survives(spark, scratch):
    rows = [(i, t, dt.datetime(2023, 1, 1, 0, 0, 0, i), i % 2 == 0, i / 3) for i, t in enumerate(TEXTS)]
    rows.append((None, None, None, None, None))
    folder = scratch("csv")
    write_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    got, rejected = load_csv(spark, folder, SCHEMA)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)
    assert got.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    assert rejected.count() == 0


def test_single_text_column(spark, scratch):
    folder = scratch("csv")
    rows = [(t,) for t in TEXTS]
    write_csv(spark.createDataFrame(rows, "text string"), folder)
    assert sorted(map(tuple, load_csv(spark, folder, "text string")[0].collect()), key=repr) == sorted(rows, key=repr)


def test_lines_that_do_not_fit_are_set_aside(spark, scratch):
    folder = scratch("csv")
    os.makedirs(folder)
    # Made-up damage: wrong types, too few and too many values.
    bad = ["x,text,\\N,true,1.5", "2,text,yesterday,true,1.5", "3,text", "4,text,\\N,true,1.5,more", "5,t,\\N,maybe,1"]
    good = ['6,"a ""b""\nc",2023-01-01T00:00:00.000000,false,0.5', "7,\\N,\\N,\\N,\\N"]
    with open(f"{folder}/part.csv", "w") as out:
        out.write("\n".join(["id,text,at,ok,score", bad[0], good[0], *bad[1:], good[1]]) + "\n")
    rows, rejected = load_csv(spark, folder, SCHEMA)
    assert sorted(map(tuple, rows.collect())) == [(6, 'a "b"\nc', dt.datetime(2023, 1, 1), False, 0.5),
                                                  (7, None, None, None, None)]
    assert sorted(r.rejected_line for r in rejected.collect()) == sorted(bad)
    assert all(r.file.endswith("part.csv") for r in rejected.collect())


@pytest.mark.parametrize("name", ["matches", "match_details", "medals", "maps", "web_events"])
def test_tables_survive(spark, data_dir, scratch, name):
    from cairn.sources import SCHEMAS
    table, folder = read_table(spark, os.path.join(data_dir, "odd"), name), scratch("csv")
    write_csv(table, folder)
    rows, rejected = load_csv(spark, folder, SCHEMAS[name])
    assert rejected.count() == 0
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, table.collect()))
