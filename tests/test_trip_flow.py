"""Trips in time, the warehouse table and its reports, against their SQL statements and plain versions."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripspark.functions.trips import seconds_between, wall_micros, wall_time
from tripspark.operators.carry import carry_forward
from tripspark.plans import trip_flow, warehouse
from tripspark.plans.fleet_reports import running_counts
from sql_check import assert_same_rows

QUERIES = [
    (trip_flow.peak_concurrent_trips_query, trip_flow.PEAK_CONCURRENT_TRIPS_SQL),
    (trip_flow.next_fare_chances_query, trip_flow.NEXT_FARE_CHANCES_SQL),
    (warehouse.build_trip_warehouse_query, warehouse.TRIP_WAREHOUSE_SQL),
    (warehouse.revenue_subtotals_query, warehouse.REVENUE_SUBTOTALS_SQL),
    (warehouse.zone_lookup_conflicts_query, warehouse.ZONE_LOOKUP_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("scale", ["small_folder", "odd_folder"])
def test_query_matches_sql(spark, request, scale, query, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(query(spark, folder), folder, sql)


def test_trips_carried_over_several_days(spark):
    # Trips made up for the test: one spans four days, two meet end to end.
    day = lambda d, h=0: datetime(2024, 3, d, h)
    rows = [("green", day(1, 12), day(4, 1)), ("green", day(2, 5), day(2, 6)), ("green", day(2, 6), day(2, 7)), ("green", day(9), day(8)), ("green", day(9), None)]
    trips = spark.createDataFrame(rows, "fleet string, pickup timestamp_ntz, dropoff timestamp_ntz")
    found = {r.trip_date: (r.peak_trips, r.peak_at) for r in trip_flow.peak_concurrent_trips(trips).collect()}
    assert found == {date(2024, 3, 1): (1, day(1, 12)), date(2024, 3, 2): (2, day(2, 5)), date(2024, 3, 3): (1, day(3)), date(2024, 3, 4): (1, day(4))}
    assert trip_flow.peak_concurrent_trips(trips.limit(0)).collect() == []


# Trips made up for the tests of next fares: around midnights, at equal moments, twice, and with nulls.
FARES = "fleet string, PULocationID long, DOLocationID long, pickup timestamp_ntz, dropoff timestamp_ntz"


def made_up_fares():
    draw = random.Random(5)
    start = datetime(1969, 12, 30, 23)
    rows = []
    for _ in range(600):
        pickup = start + timedelta(minutes=draw.randrange(4 * 1440))
        dropoff = draw.choice([None, pickup, *[pickup + timedelta(minutes=draw.randrange(1, 90))] * 6])
        rows.append((draw.choice(["green", "yellow"]), draw.choice([1, 1, 1, 2, None]), draw.choice([1, 1, 2, 3, None]), pickup, dropoff))
    return rows + rows[:50]


@pytest.mark.parametrize("minutes", [0, 1, 15, 3000])
def test_next_fares_equal_all_pairs(spark, minutes):
    rows, span = made_up_fares(), timedelta(minutes=minutes)
    expected = {}
    for fleet, _, place, pickup, dropoff in rows:
        if dropoff and dropoff > pickup:
            waits = [r[3] - dropoff for r in rows if place is not None and r[:2] == (fleet, place) and timedelta(0) <= r[3] - dropoff < span]
            expected.setdefault((fleet, place, dropoff.hour), []).append(waits)
    trips = spark.createDataFrame(rows, FARES)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in trip_flow.next_fare_chances(trips, minutes).collect()}
    assert found.keys() == expected.keys()
    for key, waits in expected.items():
        firsts = [min(w).total_seconds() / 60 for w in waits if w]
        mean = pytest.approx(sum(firsts) / len(firsts)) if firsts else None
        assert found[key] == (len(waits), len(firsts), sum(map(len, waits)), mean)
    assert trip_flow.next_fare_chances(trips.limit(0)).collect() == []


def test_next_fares_sort_events_once_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(trip_flow, "TRIPS_SORTED", 50)
    plan = trip_flow.next_fare_chances(spark.createDataFrame(made_up_fares(), FARES))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"day#\d+L, 13\), REPARTITION_BY_NUM", plan)
    # The second shuffle is of sums per location and hour.
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Join")) == (2, 1, 0)


def test_whole_groups_equal_dealt_ones(spark):
    rows = [(k, i, i if i % 50 == 7 else None, i % 3) for k in ("a", "b") for i in range(400)]
    df = spark.createDataFrame(rows, "k string, i int, v int, n long")
    for find in (lambda whole: carry_forward(df, ["k"], ["i"], "v", "last", whole), lambda whole: running_counts(df, ["k"], "i", "n", whole)):
        dealt, whole = find(False), find(True)
        assert sorted(whole.select(dealt.columns).collect(), key=lambda r: (r.k, r.i)) == sorted(dealt.collect(), key=lambda r: (r.k, r.i))


def test_wall_clock_ignores_the_clock_change(spark):
    # Made-up times around the night in which clocks in New York, the session's zone, go forward.
    times = [datetime(2024, 3, 10, 1, 50), datetime(2024, 3, 10, 2, 10, 0, 7), datetime(2024, 3, 10, 3, 10), datetime(1960, 1, 1, 23, 59, 59, 999999)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    rows = df.select("t", wall_time(wall_micros("t")).alias("back"), seconds_between("t", F.lit("2024-03-10 03:10:00").cast("timestamp_ntz")).alias("left")).collect()
    assert [r.back for r in rows] == times
    assert [r.left for r in rows] == [(datetime(2024, 3, 10, 3, 10) - t).total_seconds() for t in times]


def test_values_are_carried_over_tasks(spark):
    rows = [(k, i, i if i % 50 == 7 else None) for k in ("a", None) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    for r in carry_forward(df, ["k"], ["i"], "v", "last").collect():
        assert r["last"] == ((r.i - 7) // 50 * 50 + 7 if r.i >= 7 else None)


def test_warehouse_tasks_do_not_grow_with_a_month(spark, small_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_SORTED", 100)
    built = warehouse.build_trip_warehouse(spark, small_folder, str(tmp_path / "warehouse"))
    assert max(r[1] for r in built.groupBy("fleet", "source_month").count().select("fleet", "count").collect()) > 200
    assert max(r[1] for r in built.groupBy(F.input_file_name()).count().collect()) <= 200
