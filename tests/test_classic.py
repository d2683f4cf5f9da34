"""The classic questions: oracle comparisons on stored tables and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripspark.plans import classic
from sql_check import assert_same_rows

# Hand-made trips covering band edges, period edges, NULLs and an unknown zone (99).
EDGE_TRIPS = [
    (1, "2019-09-30 23:59:59", "2019-10-01 00:10:00", 1, 2, 2.0, 99.0, 120.0),
    (2, "2019-10-01 00:00:00", "2019-10-01 00:05:00", 1, 2, 1.0, 1.0, 8.0),
    (3, "2019-10-18 00:00:00", "2019-10-18 00:20:00", 1, 3, 3.0, 12.5, 40.0),
    (4, "2019-10-18 08:00:00", "2019-10-18 08:30:00", 2, 1, 7.0, 2.0, 30.0),
    (5, "2019-10-18 09:00:00", "2019-10-18 09:40:00", 2, 3, 10.0, 0.0, 25.5),
    (6, "2019-10-18 10:00:00", "2019-10-18 10:50:00", 99, 1, 10.01, 3.0, 50.0),
    (7, "2019-10-18 23:59:59", "2019-10-19 00:10:00", 3, 1, 0.0, 0.0, 10.0),
    (8, "2019-10-19 00:00:00", "2019-10-19 00:15:00", 3, 2, -1.0, 0.0, 500.0),
    (9, "2019-10-20 12:00:00", "2019-10-20 12:10:00", 2, 2, None, None, None),
    (10, "2019-10-31 23:50:00", "2019-11-01 00:00:00", 1, 2, 42.0, 5.0, 90.0),
    (11, "2019-10-25 07:00:00", None, 3, 1, 5.0, 1.0, 15.0),
]
EDGE_ZONES = [(1, "East Harlem North"), (2, "Beta"), (3, "Gamma"), (4, "Twin"), (5, "Twin"), (6, None)]


@pytest.fixture(scope="module")
def edge(spark):
    trips = spark.createDataFrame(
        EDGE_TRIPS,
        "trip_id int, pu string, do string, PULocationID bigint, DOLocationID bigint, "
        "trip_distance double, tip_amount double, total_amount double",
    ).select(
        "trip_id",
        F.col("pu").cast("timestamp_ntz").alias("lpep_pickup_datetime"),
        F.col("do").cast("timestamp_ntz").alias("lpep_dropoff_datetime"),
        "PULocationID", "DOLocationID", "trip_distance", "tip_amount", "total_amount",
    )
    zones = spark.createDataFrame(EDGE_ZONES, "LocationID bigint, Zone string")
    return trips, zones


def test_distance_bands_edges(edge):
    trips, _ = edge
    assert [tuple(r) for r in classic.distance_bands(trips).collect()] == [(3, 1, 1, 1, 1)]


def test_distance_bands_empty(edge):
    trips, _ = edge
    assert [tuple(r) for r in classic.distance_bands(trips.limit(0)).collect()] == [(0, 0, 0, 0, 0)]


def test_longest_trip_nulls_first_and_last(edge):
    trips, _ = edge
    assert [tuple(r) for r in classic.longest_trip(trips).collect()] == [(dt.datetime(2019, 10, 20, 12, 0), None)]
    assert [tuple(r) for r in classic.longest_trip(trips, nulls="last").collect()] == [(dt.datetime(2019, 10, 31, 23, 50), 42.0)]
    assert [tuple(r) for r in classic.longest_trip(trips, grain="day", nulls="last").collect()] == [(dt.date(2019, 10, 31), 42.0)]
    assert classic.longest_trip(trips.limit(0)).collect() == []


def test_longest_trip_tie_goes_to_earlier(spark):
    rows = [("2019-01-02 00:00:00", 5.0), ("2019-01-01 00:00:00", 5.0), ("2019-01-01 00:00:00", None)]
    trips = spark.createDataFrame(rows, "t string, trip_distance double").select(
        F.col("t").cast("timestamp_ntz").alias("lpep_pickup_datetime"), "trip_distance"
    )
    # 2019-01-01 has a NULL row but also 5.0, so it is not an all-NULL group.
    assert [tuple(r) for r in classic.longest_trip(trips).collect()] == [(dt.datetime(2019, 1, 1), 5.0)]


def test_top_pickup_zones_limit_before_join(edge):
    trips, zones = edge
    assert sorted(r.Zone for r in classic.top_pickup_zones(trips, zones).collect()) == ["Beta", "East Harlem North"]


def test_largest_tip_zone_cases(edge):
    trips, zones = edge
    assert [r.Zone for r in classic.largest_tip_zone(trips, zones).collect()] == ["Gamma"]
    assert [r.Zone for r in classic.largest_tip_zone(trips, zones, pickup_zone="Beta").collect()] == ["Beta"]
    assert [r.Zone for r in classic.largest_tip_zone(trips, zones, pickup_zone="Beta", nulls="last").collect()] == ["East Harlem North"]
    assert classic.largest_tip_zone(trips, zones, pickup_zone="Nowhere").collect() == []
    assert classic.largest_tip_zone(trips, zones, pickup_zone="east harlem north").collect() == []
    with pytest.raises(Exception):
        classic.largest_tip_zone(trips, zones, pickup_zone="Twin").collect()


def test_zone_id_by_name_cases(spark, folder):
    z = spark.read.parquet(f"{folder}/taxi_zones.parquet")
    assert [r.LocationID for r in classic.zone_id_by_name(z, "Dock 7 Flats").collect()] == [72]
    assert classic.zone_id_by_name(z, "dock 7 flats").collect() == []
    for ambiguous in ("Dock_7 Flats", "Three Isles Ferry"):
        with pytest.raises(Exception):
            classic.zone_id_by_name(z, ambiguous).collect()


@pytest.mark.parametrize(
    "query,sql",
    [
        (classic.distance_bands_query, classic.DISTANCE_BANDS_SQL),
        (classic.longest_trip_query, classic.LONGEST_TRIP_SQL),
        (classic.longest_trip_by_day_query, classic.LONGEST_TRIP_BY_DAY_SQL),
        (classic.top_pickup_zones_query, classic.TOP_PICKUP_ZONES_SQL),
        (classic.top_pickup_zones_nulls_last_query, classic.TOP_PICKUP_ZONES_NULLS_LAST_SQL),
        (classic.largest_tip_zone_query, classic.LARGEST_TIP_ZONE_SQL),
        (classic.largest_tip_zone_nulls_last_query, classic.LARGEST_TIP_ZONE_NULLS_LAST_SQL),
        (classic.zone_id_by_name_query, classic.ZONE_ID_BY_NAME_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_classic_matches_sql(spark, request, query, sql, scale):
    f = request.getfixturevalue(scale)
    assert_same_rows(query(spark, f), f, sql)


def test_top_k_plan_has_no_full_sort(spark, folder):
    plan = classic.top_pickup_zones_query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TakeOrdered" in plan
