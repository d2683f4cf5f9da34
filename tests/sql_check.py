"""Comparing a query's rows with a SQL statement run by DuckDB over the same stored tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("taxi_zones", "green_trips", "yellow_trips", "green_csv_lines", "file_arrivals", "history_loads", "trip_corrections")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def rows_of(df):
    return sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_key)


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    out = con.execute(sql).fetchall()
    return sorted([tuple(_norm(v) for v in r) for r in out], key=_key)


def assert_same_rows(df, folder: str, sql: str, rel: float = 1e-9):
    got = rows_of(df)
    want = sql_rows(folder, sql)
    assert len(got) == len(want), (len(got), len(want), got[:5], want[:5])
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
