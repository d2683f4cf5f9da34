"""Approximate and sampled views of the trip histories.

* distinct routes   - HyperLogLog++ estimate of distinct (pickup, drop-off) pairs per month
* distance quantiles - Greenwald-Khanna style ``percentile_approx`` per month
* heavy pickup zones - locations holding a large share of a month's pickups
* sample            - independent per-row (Bernoulli) sample at a fixed fraction

All sketches are mergeable aggregate buffers, so each task summarises its rows and only the
small buffers are shuffled, whatever the skew of the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.functions.trips import month_of
from tripspark.sources.fleets import fleet_trips, yellow_trips

# Relative standard deviation of the distinct-route estimate (well inside a 5% bound).
ROUTE_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = (1, 50)  # a location is heavy from 2% of its month's pickups


def approx_distinct_routes(trips: DataFrame, rsd: float = ROUTE_RSD) -> DataFrame:
    """Rows and estimated distinct (pickup, drop-off) pairs per fleet and pickup month."""
    pair = F.struct("PULocationID", "DOLocationID")
    return trips.groupBy("fleet", month_of("pickup").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("approx_routes"),
    )


def approx_distinct_routes_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_routes(fleet_trips(spark, folder, ["pickup", "PULocationID", "DOLocationID"]))


def approx_distance_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip distance per fleet and month."""
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    agg = trips.where(F.col("trip_distance").isNotNull()).groupBy("fleet", month_of("pickup").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("fleet", "month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distance_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distance_quantiles(fleet_trips(spark, folder, ["pickup", "trip_distance"]))


def heavy_pickup_zones(trips: DataFrame, share: tuple[int, int] = HEAVY_SHARE) -> DataFrame:
    """Pickup locations with at least ``share`` of their fleet's monthly pickups.

    Counting per (fleet, month, location) is a partial aggregate bounded by the number of
    locations, so the counts are exact at the cost of a sketch; the month total comes from a
    window over those few rows. The share test is done in integers.
    """
    counts = trips.groupBy("fleet", month_of("pickup").alias("month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("est_trips")
    )
    total = F.sum("est_trips").over(Window.partitionBy("fleet", "month"))
    num, den = share
    with_total = counts.withColumn("_n", total)
    return with_total.where(F.col("est_trips") * den >= F.col("_n") * num).select("fleet", "month", "PULocationID", "est_trips")


def approx_heavy_pickup_zones_query(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_pickup_zones(fleet_trips(spark, folder, ["pickup", "PULocationID"]))


APPROX_HEAVY_PICKUP_ZONES_SQL = """
WITH trips AS (
    SELECT 'green' AS fleet, lpep_pickup_datetime AS pickup, CAST(PULocationID AS BIGINT) AS PULocationID FROM green_trips
    UNION ALL
    SELECT 'yellow', tpep_pickup_datetime, CAST(PULocationID AS BIGINT) FROM yellow_trips
), c AS (
    SELECT fleet, strftime(pickup, '%Y-%m') AS month, PULocationID, count(*) AS est_trips FROM trips GROUP BY 1, 2, 3
)
SELECT fleet, month, PULocationID, est_trips FROM (
    SELECT *, sum(est_trips) OVER (PARTITION BY fleet, month) AS n FROM c
) WHERE est_trips * 50 >= n
"""


def sample_trips(trips: DataFrame, fraction: float, seed: int = 2024) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (repeats decided separately)."""
    return trips.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_trips_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return sample_trips(yellow_trips(spark, folder), 0.01)
