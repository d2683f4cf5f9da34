"""Model queries: held-out accuracy against their baselines, and baselines against SQL."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from tripspark.plans import models
from sql_check import duck


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_tip_model_beats_mean_baseline(spark, folder, con):
    row = models.tip_amount_model_query(spark, folder).first()
    n, baseline = con.execute("""
        WITH used AS (SELECT * FROM yellow_trips WHERE payment_type = 1 AND tip_amount BETWEEN 0 AND 50 AND fare_amount > 0),
        m AS (SELECT avg(tip_amount) AS mu FROM used WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-06-01')
        SELECT count(*), sqrt(avg((tip_amount - mu) ^ 2)) FROM used, m
        WHERE tpep_pickup_datetime >= TIMESTAMP '2024-06-01' AND tpep_pickup_datetime < TIMESTAMP '2024-07-01'
    """).fetchone()
    assert row.test_rows == n
    assert math.isclose(row.baseline_rmse, baseline, rel_tol=1e-9)
    assert row.rmse <= 0.9 * row.baseline_rmse


def test_duration_model_beats_median_baseline(spark, folder, con):
    row = models.trip_duration_model_query(spark, folder).first()
    n, baseline = con.execute("""
        WITH d AS (SELECT tpep_pickup_datetime AS p, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS m, trip_distance
                   FROM yellow_trips),
        used AS (SELECT * FROM d WHERE m > 0 AND m <= 180 AND trip_distance > 0 AND trip_distance <= 100),
        med AS (SELECT quantile_disc(m, 0.5) AS md FROM used WHERE p >= TIMESTAMP '2024-01-01' AND p < TIMESTAMP '2024-06-01')
        SELECT count(*), avg(abs(m - md)) FROM used, med WHERE p >= TIMESTAMP '2024-06-01' AND p < TIMESTAMP '2024-07-01'
    """).fetchone()
    assert row.test_rows == n
    assert math.isclose(row.baseline_mae, baseline, rel_tol=1e-6)
    assert row.mae <= 0.9 * row.baseline_mae


def test_clusters_cover_every_pickup_location_once(spark, folder, con):
    got = models.zone_demand_clusters_query(spark, folder).collect()
    ids = [r.PULocationID for r in got]
    want = {r[0] for r in con.execute("SELECT PULocationID FROM green_trips UNION SELECT PULocationID FROM yellow_trips").fetchall()}
    assert len(ids) == len(set(ids)) and set(ids) == want
    assert all(0 <= r.cluster < 6 and 0 <= r.peak_hour < 24 for r in got)


def test_forecast_actual_matches_counts(spark, folder, con):
    got = {(r.PULocationID, r.weekday, r.hour): r.actual for r in models.zone_hour_demand_forecast_query(spark, folder).collect()}
    rows = con.execute("""
        SELECT PULocationID, isodow(tpep_pickup_datetime), hour(tpep_pickup_datetime), count(*) FROM yellow_trips
        WHERE tpep_pickup_datetime >= TIMESTAMP '2024-06-01' AND tpep_pickup_datetime < TIMESTAMP '2024-07-01'
        GROUP BY 1, 2, 3
    """).fetchall()
    # June 2024 has 4 or 5 of each weekday.
    occ = {1: 4, 2: 4, 3: 4, 4: 4, 5: 4, 6: 5, 7: 5}
    for pu, wd, h, n in rows:
        assert math.isclose(got[(pu, wd, h)], n / occ[wd])


def test_anomalies_are_far_from_expected(spark, folder):
    for r in models.fare_anomaly_detection_query(spark, folder).collect():
        assert r.score is None if r.reason != "unusual fare" else abs(r.score) > 6


def test_anomalies_of_incomplete_trips_and_routes(spark):
    # Trips made up for the test: fares follow the distance, except for a flat fare of 70 from 1 to 99.
    draw, start = random.Random(1), datetime(2024, 1, 1)

    def trip(name, to, distance, fare, minutes):
        return ("green", name, start, None if minutes is None else start + timedelta(minutes=minutes), 1, to, distance, fare, (minutes or 0) > 0)

    def usual(to):
        distance = (to % 20 + 1) * draw.uniform(0.9, 1.1)
        return trip("usual", to, distance, 3 + 2.5 * distance + draw.uniform(-1, 1), 4 * distance)

    rows = [usual(to) for to in range(2, 42) for _ in range(20)]
    rows += [trip("flat", 99, 6.0, 70.0 + draw.uniform(-1, 1), 24.0) for _ in range(20)]
    rows += [trip("no distance", 5, None, 900.0, 20.0), trip("no end", 5, 6.0, 900.0, None), trip("ends early", 5, 6.0, 900.0, -5.0)]
    rows += [trip("neither", 5, None, 900.0, None), trip("elsewhere", 5, 6.0, 70.0, 24.0), trip("no fare", 5, 6.0, None, 24.0), trip("unknown", 200, None, 20.0, None)]
    schema = "fleet string, source_file string, pickup timestamp_ntz, dropoff timestamp_ntz, PULocationID long, DOLocationID long, trip_distance double, fare_amount double, dropoff_ok boolean"
    trips = spark.createDataFrame(rows, schema)
    assert models.fare_anomaly_detection(trips.limit(0)).collect() == []
    got = {r.source_file: r.reason for r in models.fare_anomaly_detection(trips).collect()}
    unusual = dict.fromkeys(["no distance", "no end", "ends early", "neither", "elsewhere"], "unusual fare")
    assert got == unusual | {"no fare": "no fare", "unknown": "nothing to judge the fare by"}
