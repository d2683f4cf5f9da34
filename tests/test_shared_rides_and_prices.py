"""Shared rides and the price list, against their SQL statements and plain versions. All trips are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tripspark.plans import price_list, shared_rides
from sql_check import assert_same_rows

QUERIES = [
    (shared_rides.shared_ride_savings_query, shared_rides.SHARED_RIDE_SAVINGS_SQL),
    (price_list.zone_price_list_query, price_list.ZONE_PRICE_LIST_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("scale", ["small_folder", "folder", "odd_folder"])
def test_query_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def fewest_rides(pickups, window, seats):
    rides, begun, taken = 0, None, seats
    for t in sorted(pickups):
        if taken == seats or t >= begun + window:
            rides, begun, taken = rides + 1, t, 0
        taken += 1
    return rides


@pytest.mark.parametrize("seats", [1, 2, 3, 7])
def test_routes_spread_over_tasks(spark, seats):
    # One route has most trips, so several tasks share it; others have a trip or two.
    draw = random.Random(seats)
    start, window = datetime(2024, 3, 1), timedelta(minutes=5)
    rows = [("green", 1 if i % 9 else i, 2, start + timedelta(seconds=draw.randrange(200_000))) for i in range(3000)]
    trips = spark.createDataFrame(rows, "fleet string, PULocationID long, DOLocationID long, pickup timestamp_ntz")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.PULocationID: (r.trips, r.rides) for r in shared_rides.shared_ride_savings(trips, window, seats).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    times = {}
    for _, place, _, pickup in rows:
        times.setdefault(place, []).append(pickup)
    assert found == {place: (len(t), fewest_rides(t, window, seats)) for place, t in times.items()}
    assert shared_rides.shared_ride_savings(trips.limit(0), window, seats).collect() == []


def test_trips_are_shuffled_once(spark):
    # Two equal rows are one trip; a missing place is a place of its own.
    start = datetime(2024, 3, 1)
    rows = [("green", 1, 2, start), ("green", 1, 2, start), ("green", 1, 2, start + timedelta(minutes=9)), ("green", None, 2, start)]
    trips = spark.createDataFrame(rows, "fleet string, PULocationID long, DOLocationID long, pickup timestamp_ntz").distinct()
    rides = shared_rides.shared_ride_savings(trips)
    # Ranges are found by reading what is dealt, so nothing but a stored table should lie below them.
    below = rides._jdf.queryExecution().executedPlan().toString().split("Exchange rangepartitioning")[1]
    assert "Exchange" not in below and "FileScan parquet" in below
    assert sorted(map(tuple, rides.collect()), key=str) == [("green", 1, 2, 2, 2), ("green", None, 2, 1, 1)]


def test_prices_rest_on_wider_areas(spark):
    places = spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "LocationID long, Borough string")
    start = datetime(2024, 3, 10, 1, 50)
    rows = [(1, 2, 10.0, 20), (1, 2, 13.0, 30), (2, 1, 40.0, 60), (9, 9, 5.0, 1), (1, 1, -4.0, 5), (1, 1, 4.0, 0)]
    rows = [(a, b, fare, start, start + timedelta(minutes=m)) for a, b, fare, m in rows]
    trips = spark.createDataFrame(rows, "PULocationID long, DOLocationID long, fare_amount double, pickup timestamp_ntz, dropoff timestamp_ntz")
    found = {(r.PULocationID, r.DOLocationID): tuple(r)[2:] for r in price_list.zone_price_list(trips, places, 2).collect()}
    borough, every = ("borough", 3, 13.0, 30.0), ("all", 4, 11.5, 25.0)
    assert found == {(1, 2): ("zone", 2, 11.5, 25.0), (1, 1): borough, (2, 1): borough, (2, 2): borough} | {(a, b): every for a in (1, 2, 3) for b in (1, 2, 3) if 3 in (a, b)}
    assert {tuple(r)[2:] for r in price_list.zone_price_list(trips.limit(0), places, 2).collect()} == {("all", 0, None, None)}
