"""Approximate queries checked against exact answers within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tripspark.plans import sketches
from sql_check import assert_same_rows, duck


def exact_trips(folder):
    con = duck(folder)
    return con.execute("""
        SELECT 'green' AS fleet, strftime(lpep_pickup_datetime, '%Y-%m') AS month, PULocationID, DOLocationID, trip_distance
        FROM green_trips
        UNION ALL
        SELECT 'yellow', strftime(tpep_pickup_datetime, '%Y-%m'), PULocationID, DOLocationID, trip_distance FROM yellow_trips
    """).df()


@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_distinct_routes_within_five_percent(spark, request, scale):
    f = request.getfixturevalue(scale)
    t = exact_trips(f)
    exact = t.groupby(["fleet", "month"]).apply(lambda g: (len(g), len(set(zip(g.PULocationID, g.DOLocationID)))))
    got = {(r.fleet, r.month): (r.rows, r.approx_routes) for r in sketches.approx_distinct_routes_query(spark, f).collect()}
    assert set(got) == set(exact.index)
    for k, (rows, distinct) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_distance_quantiles_rank_bound(spark, request, scale):
    f = request.getfixturevalue(scale)
    t = exact_trips(f).dropna(subset=["trip_distance"])
    got = {(r.fleet, r.month): r for r in sketches.approx_distance_quantiles_query(spark, f).collect()}
    groups = dict(tuple(t.groupby(["fleet", "month"])))
    assert set(got) == set(groups)
    for k, g in groups.items():
        values = np.sort(g.trip_distance.to_numpy())
        n = len(values)
        assert got[k].n == n
        for p, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert hi >= lo, "value must occur in the data"
            target = p * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_heavy_zones_match_sql(spark, request, scale):
    f = request.getfixturevalue(scale)
    assert_same_rows(sketches.approx_heavy_pickup_zones_query(spark, f), f, sketches.APPROX_HEAVY_PICKUP_ZONES_SQL)


def test_sample_is_proportional_and_a_subset(spark, folder):
    y = pd.read_parquet(f"{folder}/yellow_trips.parquet")
    sample = sketches.sample_trips_by_month_query(spark, folder).toPandas()
    f = 0.01
    months = y.tpep_pickup_datetime.dt.strftime("%Y-%m").value_counts()
    got = sample.tpep_pickup_datetime.dt.strftime("%Y-%m").value_counts()
    for m, n in months.items():
        k = got.get(m, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    key = list(y.columns)
    merged = sample.astype(str).groupby(key).size().reset_index(name="k").merge(
        y.astype(str).groupby(key).size().reset_index(name="n"), on=key, how="left")
    assert (merged.n >= merged.k).all()
