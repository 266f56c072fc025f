"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("actor_films", "game_details", "web_events", "web_arrivals", "devices", "matches", "match_details",
          "medals_matches_players", "medals", "maps")


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return Counter(repr(tuple(_norm(x) for x in r)) for r in df.collect())


def sql_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(repr(tuple(_norm(x) for x in r)) for r in res.fetchall())


def assert_same(df, con, sql):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
