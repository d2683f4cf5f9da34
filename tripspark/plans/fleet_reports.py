"""Per-fleet reports over the green and yellow trip histories.

Every report reads both fleets through :func:`tripspark.sources.fleets.fleet_trips`, which
selects only the columns the report needs. Reports aggregate first (map-side partial
aggregation, one row per group leaves each task) and only then rank, window or join with the
zone lookup, so what is sorted or broadcast is bounded by the number of groups (fleets, months,
days, locations), never by the number of trips.

Money is summed in whole cents (:func:`tripspark.functions.trips.cents_sum`), which makes sums
exact and independent of partitioning. Each ``*_SQL`` constant states the same result in plain
SQL over the stored tables and serves as a test oracle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.functions.trips import (
    cents_sum,
    date_of,
    distance_band_counts,
    month_of,
    seconds_between,
    wall_micros,
)
from tripspark.operators.ranking import arg_best, ordered, top_k_per_group
from tripspark.sources.fleets import GREEN, fleet_trips, standard_trips, green_trips
from tripspark.session import materialize, scratch_path
from tripspark.sources.tables import sized_broadcast, zone_lookup

# Largest (task, group) offsets table broadcast by the running counts.
MAX_BROADCAST_TASK_GROUPS = 1_000_000

# Both fleets projected onto common names, for the SQL oracles.
TRIPS_CTE = """
WITH trips AS (
    SELECT 'green' AS fleet, source_file, lpep_pickup_datetime AS pickup,
           lpep_dropoff_datetime AS dropoff, CAST(VendorID AS BIGINT) AS VendorID,
           CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
           passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
    FROM green_trips
    UNION ALL
    SELECT 'yellow', source_file, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(VendorID AS BIGINT),
           CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
           passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
    FROM yellow_trips
)
"""

_CENTS = "sum(CAST(round({c} * 100) AS BIGINT)) / 100.0"


def _trips(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return fleet_trips(spark, folder, list(columns))


# --------------------------------------------------------------------------- distance bands by month

def distance_bands_by_month(trips: DataFrame) -> DataFrame:
    """Band counts per fleet and pickup month over trips that end before the month is over."""
    next_month = F.add_months(F.trunc(date_of("pickup"), "month"), 1).cast("timestamp_ntz")
    inside = trips.where(F.col("dropoff").isNotNull() & (F.col("dropoff") < next_month))
    return inside.groupBy("fleet", month_of("pickup").alias("month")).agg(*distance_band_counts())


def distance_bands_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return distance_bands_by_month(_trips(spark, folder, "pickup", "dropoff", "trip_distance"))


DISTANCE_BANDS_BY_MONTH_SQL = TRIPS_CTE + """
SELECT fleet, strftime(pickup, '%Y-%m') AS month,
       count(*) FILTER (WHERE trip_distance <= 1) AS up_to_i1,
       count(*) FILTER (WHERE trip_distance > 1 AND trip_distance <= 3) AS range_e1_i3,
       count(*) FILTER (WHERE trip_distance > 3 AND trip_distance <= 7) AS range_e3_i7,
       count(*) FILTER (WHERE trip_distance > 7 AND trip_distance <= 10) AS range_e7_i10,
       count(*) FILTER (WHERE trip_distance > 10) AS over_e10
FROM trips
WHERE dropoff IS NOT NULL AND dropoff < date_trunc('month', pickup) + INTERVAL 1 MONTH
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- longest trip per day

def longest_trip_per_day(trips: DataFrame) -> DataFrame:
    """Trips and the longest distance per fleet and pickup day."""
    return trips.groupBy("fleet", date_of("pickup").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.max("trip_distance").alias("max_distance")
    )


def longest_trip_per_day_query(spark: SparkSession, folder: str) -> DataFrame:
    return longest_trip_per_day(_trips(spark, folder, "pickup", "trip_distance"))


LONGEST_TRIP_PER_DAY_SQL = TRIPS_CTE + """
SELECT fleet, CAST(pickup AS DATE) AS trip_date, count(*) AS trips, max(trip_distance) AS max_distance
FROM trips GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- top pickup zones per day

def top_pickup_zones_per_day(trips: DataFrame, names: DataFrame, k: int = 3) -> DataFrame:
    """Per fleet and day the ``k`` pickup locations with the most revenue, with zone names.

    Revenue is summed in cents; NULL revenue ranks first, ties go to the smaller id. Locations
    without a zone row keep their place with a NULL name.
    """
    daily = trips.groupBy("fleet", date_of("pickup").alias("trip_date"), "PULocationID").agg(
        cents_sum("total_amount").alias("revenue")
    )
    top = top_k_per_group(
        daily, ["fleet", "trip_date"], [ordered(F.col("revenue"), True, "first"), F.col("PULocationID").asc()], k
    )
    named = top.join(names, top["PULocationID"] == names["LocationID"], "left")
    return named.select("fleet", "trip_date", "rank", "PULocationID", "Zone", "revenue")


def top_pickup_zones_per_day_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_pickup_zones_per_day(
        _trips(spark, folder, "pickup", "PULocationID", "total_amount"), zone_lookup(spark, folder, "Zone")
    )


TOP_PICKUP_ZONES_PER_DAY_SQL = TRIPS_CTE + f"""
, daily AS (
    SELECT fleet, CAST(pickup AS DATE) AS trip_date, PULocationID, {_CENTS.format(c='total_amount')} AS revenue
    FROM trips GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY fleet, trip_date
                                      ORDER BY revenue DESC NULLS FIRST, PULocationID) AS INTEGER) AS rank
    FROM daily
)
SELECT r.fleet, r.trip_date, r.rank, r.PULocationID, z.Zone, r.revenue
FROM ranked r LEFT JOIN taxi_zones z ON z.LocationID = r.PULocationID
WHERE r.rank <= 3
"""


# --------------------------------------------------------------------------- largest tip per pickup

def largest_tip_zone_per_pickup(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Per pickup month and location, the drop-off with the largest single tip (NULL first)."""
    tips = trips.groupBy(month_of("pickup").alias("month"), "PULocationID", "DOLocationID").agg(
        F.max("tip_amount").alias("max_tip")
    )
    best = arg_best(
        tips,
        ["month", "PULocationID"],
        [F.col("max_tip").isNull(), F.col("max_tip"), -F.col("DOLocationID")],
        {"DOLocationID": F.col("DOLocationID"), "max_tip": F.col("max_tip")},
    )
    named = best.join(names, best["DOLocationID"] == names["LocationID"], "left")
    return named.select("month", "PULocationID", "DOLocationID", "max_tip", "Zone")


def largest_tip_zone_per_pickup_query(spark: SparkSession, folder: str) -> DataFrame:
    trips = standard_trips(green_trips(spark, folder), GREEN, ["pickup", "PULocationID", "DOLocationID", "tip_amount"])
    return largest_tip_zone_per_pickup(trips, zone_lookup(spark, folder, "Zone"))


LARGEST_TIP_ZONE_PER_PICKUP_SQL = """
WITH tips AS (
    SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS month, PULocationID, DOLocationID, max(tip_amount) AS max_tip
    FROM green_trips GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, PULocationID ORDER BY max_tip DESC NULLS FIRST, DOLocationID) AS rn
    FROM tips
)
SELECT r.month, r.PULocationID, r.DOLocationID, r.max_tip, z.Zone
FROM ranked r LEFT JOIN taxi_zones z ON z.LocationID = r.DOLocationID
WHERE rn = 1
"""


# --------------------------------------------------------------------------- revenue by zone and month

def revenue_by_zone_month(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Trips, revenue and tips per fleet, pickup month and location, with zone and borough."""
    agg = trips.groupBy("fleet", month_of("pickup").alias("month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        cents_sum("total_amount").alias("revenue"),
        cents_sum("tip_amount").alias("tips"),
    )
    named = agg.join(names, agg["PULocationID"] == names["LocationID"], "left")
    return named.select("fleet", "month", "PULocationID", "Borough", "Zone", "trips", "revenue", "tips")


def revenue_by_zone_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_zone_month(
        _trips(spark, folder, "pickup", "PULocationID", "total_amount", "tip_amount"),
        zone_lookup(spark, folder, "Borough", "Zone"),
    )


REVENUE_BY_ZONE_MONTH_SQL = TRIPS_CTE + f"""
, agg AS (
    SELECT fleet, strftime(pickup, '%Y-%m') AS month, PULocationID, count(*) AS trips,
           {_CENTS.format(c='total_amount')} AS revenue, {_CENTS.format(c='tip_amount')} AS tips
    FROM trips GROUP BY 1, 2, 3
)
SELECT a.fleet, a.month, a.PULocationID, z.Borough, z.Zone, a.trips, a.revenue, a.tips
FROM agg a LEFT JOIN taxi_zones z ON z.LocationID = a.PULocationID
"""


# --------------------------------------------------------------------------- origin-destination matrix

def od_matrix_month(trips: DataFrame) -> DataFrame:
    """Trips and summed distance per fleet, pickup month and (pickup, drop-off) pair."""
    return trips.groupBy("fleet", month_of("pickup").alias("month"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("total_distance")
    )


def od_matrix_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return od_matrix_month(_trips(spark, folder, "pickup", "PULocationID", "DOLocationID", "trip_distance"))


OD_MATRIX_MONTH_SQL = TRIPS_CTE + """
SELECT fleet, strftime(pickup, '%Y-%m') AS month, PULocationID, DOLocationID,
       count(*) AS trips, sum(trip_distance) AS total_distance
FROM trips GROUP BY 1, 2, 3, 4
"""


# --------------------------------------------------------------------------- hourly profile

def hourly_pickup_profile(trips: DataFrame) -> DataFrame:
    """Pickups per fleet, location and hour of day over the whole history."""
    return trips.groupBy("fleet", "PULocationID", F.hour("pickup").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def hourly_pickup_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_pickup_profile(_trips(spark, folder, "pickup", "PULocationID"))


HOURLY_PICKUP_PROFILE_SQL = TRIPS_CTE + """
SELECT fleet, PULocationID, CAST(hour(pickup) AS INTEGER) AS hour, count(*) AS trips
FROM trips GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- daily fleet summary

def daily_fleet_summary(trips: DataFrame) -> DataFrame:
    """Trips, revenue, tips and mean distance per fleet and pickup day."""
    return trips.groupBy("fleet", date_of("pickup").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        cents_sum("total_amount").alias("revenue"),
        cents_sum("tip_amount").alias("tips"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def daily_fleet_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return daily_fleet_summary(_trips(spark, folder, "pickup", "total_amount", "tip_amount", "trip_distance"))


DAILY_FLEET_SUMMARY_SQL = TRIPS_CTE + f"""
SELECT fleet, CAST(pickup AS DATE) AS trip_date, count(*) AS trips,
       {_CENTS.format(c='total_amount')} AS revenue, {_CENTS.format(c='tip_amount')} AS tips,
       avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- duration percentiles

def running_counts(counts: DataFrame, group_cols: list[str], value: str, count_col: str, whole_groups: bool = False) -> DataFrame:
    """Add ``_cum`` (rows of the group with a value up to this one) and ``_n`` (rows of the group).

    A distributed prefix sum: rows are range-partitioned on (group, value), so even a group that
    holds a third of all values spreads over many tasks; each task sums within itself, and a
    small table of per-task totals gives every (task, group) the count of the tasks before it.
    The partitioned rows are written to the shared folder first, so every pass sees the same
    partitions.

    Set ``whole_groups`` if the group columns bound every group to what one task can hold, such as
    the events of one place on one day. Groups then stay whole, which takes one shuffle and stores
    nothing, and values may repeat within a group.
    """
    if whole_groups:
        group = Window.partitionBy(*group_cols)
        return counts.withColumns({"_cum": F.sum(count_col).over(group.orderBy(value)), "_n": F.sum(count_col).over(group)})
    ranged = counts.repartitionByRange(*group_cols, value).withColumn("_pid", F.spark_partition_id())
    tagged = materialize(ranged, scratch_path(counts.sparkSession, "prefix-sums"))
    local = Window.partitionBy("_pid", *group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_task = tagged.groupBy("_pid", *group_cols).agg(F.sum(count_col).alias("_task_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_pid", *group_cols,
        F.coalesce(F.sum("_task_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_task_total").over(Window.partitionBy(*group_cols)).alias("_n"),
    )
    with_local = tagged.withColumn("_local", F.sum(count_col).over(local))
    joined = with_local.join(sized_broadcast(offsets, MAX_BROADCAST_TASK_GROUPS), ["_pid", *group_cols], "inner")
    return joined.withColumn("_cum", F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value: str,
    percentiles: dict[str, Fraction],
    count_alias: str,
) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest value with at least ``p * n`` rows at or below it.

    Rows are first counted per (group, value) - a partial aggregate, so a hot group is reduced
    on the map side to one row per distinct value - and a distributed running count over those
    distinct values (:func:`running_counts`) finds each percentile. Comparisons use integers, so
    ``p * n`` never rounds.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_counts(counts, group_cols, value, "_c")
    aggs = [F.max("_n").alias(count_alias)]
    for name, p in percentiles.items():
        reached = F.col("_cum") * p.denominator >= F.col("_n") * p.numerator
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(*group_cols).agg(*aggs)


def trip_duration_percentiles_by_zone(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip minutes per fleet and pickup location."""
    used = trips.where(F.col("dropoff").isNotNull() & (F.col("dropoff") >= F.col("pickup")))
    micros = used.select("fleet", "PULocationID", (wall_micros("dropoff") - wall_micros("pickup")).alias("_us"))
    pct = exact_percentiles(micros, ["fleet", "PULocationID"], "_us", {"_p50": Fraction(1, 2), "_p90": Fraction(9, 10)}, "trips_used")
    return pct.select(
        "fleet", "PULocationID", "trips_used",
        (F.col("_p50") / 60_000_000.0).alias("p50_min"),
        (F.col("_p90") / 60_000_000.0).alias("p90_min"),
    )


def trip_duration_percentiles_by_zone_query(spark: SparkSession, folder: str) -> DataFrame:
    return trip_duration_percentiles_by_zone(_trips(spark, folder, "pickup", "dropoff", "PULocationID"))


TRIP_DURATION_PERCENTILES_BY_ZONE_SQL = TRIPS_CTE + """
, d AS (
    SELECT fleet, PULocationID, date_diff('microsecond', pickup, dropoff) AS us
    FROM trips WHERE dropoff IS NOT NULL AND dropoff >= pickup
), r AS (
    SELECT *, count(*) OVER (PARTITION BY fleet, PULocationID) AS n,
           row_number() OVER (PARTITION BY fleet, PULocationID ORDER BY us) AS rn
    FROM d
)
SELECT fleet, PULocationID, max(n) AS trips_used,
       min(us) FILTER (WHERE rn * 2 >= n) / 60000000.0 AS p50_min,
       min(us) FILTER (WHERE rn * 10 >= n * 9) / 60000000.0 AS p90_min
FROM r GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- borough revenue share

def borough_revenue_share(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Per fleet and month, each pickup borough's revenue and share of the month's revenue."""
    per_zone = trips.groupBy("fleet", month_of("pickup").alias("month"), "PULocationID").agg(
        F.sum(F.round(F.col("total_amount") * 100).cast("long")).alias("_cents")
    )
    named = per_zone.join(names, per_zone["PULocationID"] == names["LocationID"], "left")
    per_borough = named.groupBy("fleet", "month", "Borough").agg(F.coalesce(F.sum("_cents"), F.lit(0)).alias("_cents"))
    month_total = F.sum("_cents").over(Window.partitionBy("fleet", "month"))
    return per_borough.select(
        "fleet", "month", "Borough",
        (F.col("_cents") / 100.0).alias("revenue"),
        F.when(month_total != 0, F.col("_cents") / month_total).alias("share"),
    )


def borough_revenue_share_query(spark: SparkSession, folder: str) -> DataFrame:
    return borough_revenue_share(
        _trips(spark, folder, "pickup", "PULocationID", "total_amount"), zone_lookup(spark, folder, "Borough")
    )


BOROUGH_REVENUE_SHARE_SQL = TRIPS_CTE + """
, b AS (
    SELECT t.fleet, strftime(t.pickup, '%Y-%m') AS month, z.Borough,
           coalesce(sum(CAST(round(t.total_amount * 100) AS BIGINT)), 0) AS cents
    FROM trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
    GROUP BY 1, 2, 3
)
SELECT fleet, month, Borough, cents / 100.0 AS revenue,
       CASE WHEN sum(cents) OVER (PARTITION BY fleet, month) <> 0
            THEN cents / sum(cents) OVER (PARTITION BY fleet, month) END AS share
FROM b
"""


# --------------------------------------------------------------------------- payment type mix

def payment_type_mix(trips: DataFrame) -> DataFrame:
    """Trips per payment type and their share of the fleet's month."""
    agg = trips.groupBy("fleet", month_of("pickup").alias("month"), "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("fleet", "month"))
    return agg.select("fleet", "month", "payment_type", "trips", (F.col("trips") / total).alias("share"))


def payment_type_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_mix(_trips(spark, folder, "pickup", "payment_type"))


PAYMENT_TYPE_MIX_SQL = TRIPS_CTE + """
, a AS (SELECT fleet, strftime(pickup, '%Y-%m') AS month, payment_type, count(*) AS trips FROM trips GROUP BY 1, 2, 3)
SELECT fleet, month, payment_type, trips, trips / sum(trips) OVER (PARTITION BY fleet, month) AS share FROM a
"""


# --------------------------------------------------------------------------- tip rate by zone

def tip_rate_by_zone(trips: DataFrame) -> DataFrame:
    """Card tips over card fares per fleet and pickup location."""
    used = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    return used.groupBy("fleet", "PULocationID").agg(
        F.count(F.lit(1)).alias("card_trips"),
        (cents_sum("tip_amount") / cents_sum("fare_amount")).alias("tip_rate"),
    )


def tip_rate_by_zone_query(spark: SparkSession, folder: str) -> DataFrame:
    return tip_rate_by_zone(_trips(spark, folder, "PULocationID", "payment_type", "fare_amount", "tip_amount"))


TIP_RATE_BY_ZONE_SQL = TRIPS_CTE + f"""
SELECT fleet, PULocationID, count(*) AS card_trips,
       ({_CENTS.format(c='tip_amount')}) / ({_CENTS.format(c='fare_amount')}) AS tip_rate
FROM trips WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- fleet monthly comparison

def fleet_monthly_comparison(trips: DataFrame) -> DataFrame:
    """Trips per pickup month, green and yellow side by side, in one aggregate."""
    return trips.groupBy(month_of("pickup").alias("month")).agg(
        F.count_if(F.col("fleet") == "green").alias("green_trips"),
        F.count_if(F.col("fleet") == "yellow").alias("yellow_trips"),
    )


def fleet_monthly_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_monthly_comparison(_trips(spark, folder, "pickup"))


FLEET_MONTHLY_COMPARISON_SQL = TRIPS_CTE + """
SELECT strftime(pickup, '%Y-%m') AS month,
       count(*) FILTER (WHERE fleet = 'green') AS green_trips,
       count(*) FILTER (WHERE fleet = 'yellow') AS yellow_trips
FROM trips GROUP BY 1
"""


# --------------------------------------------------------------------------- revenue rank in borough

def zone_revenue_rank_in_borough(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Dense rank of each pickup zone's total revenue within its borough, per fleet."""
    revenue = trips.groupBy("fleet", "PULocationID").agg(cents_sum("total_amount").alias("revenue"))
    known = revenue.join(names, revenue["PULocationID"] == names["LocationID"], "inner")
    w = Window.partitionBy("fleet", "Borough").orderBy(F.col("revenue").desc_nulls_last())
    return known.select("fleet", "Borough", "PULocationID", "revenue", F.dense_rank().over(w).alias("rank"))


def zone_revenue_rank_in_borough_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_revenue_rank_in_borough(
        _trips(spark, folder, "PULocationID", "total_amount"), zone_lookup(spark, folder, "Borough")
    )


ZONE_REVENUE_RANK_IN_BOROUGH_SQL = TRIPS_CTE + f"""
, r AS (SELECT fleet, PULocationID, {_CENTS.format(c='total_amount')} AS revenue FROM trips GROUP BY 1, 2)
SELECT r.fleet, z.Borough, r.PULocationID, r.revenue,
       CAST(dense_rank() OVER (PARTITION BY r.fleet, z.Borough ORDER BY r.revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM r JOIN taxi_zones z ON z.LocationID = r.PULocationID
"""


# --------------------------------------------------------------------------- borough OD matrix

def borough_od_matrix(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Trips and revenue between pickup and drop-off boroughs per fleet and month.

    Trips are first reduced to (fleet, month, pickup id, drop-off id) groups, so the two lookups
    into the broadcast zone table touch one row per location pair, not one per trip.
    """
    pairs = trips.groupBy("fleet", month_of("pickup").alias("month"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.round(F.col("total_amount") * 100).cast("long")).alias("_cents")
    )
    pu = names.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pu_borough"))
    do = names.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("do_borough"))
    named = pairs.join(pu, pairs["PULocationID"] == pu["_pu"], "left").join(do, pairs["DOLocationID"] == do["_do"], "left")
    return named.groupBy("fleet", "month", "pu_borough", "do_borough").agg(
        F.sum("_n").alias("trips"), (F.sum("_cents") / 100.0).alias("revenue")
    )


def borough_od_matrix_query(spark: SparkSession, folder: str) -> DataFrame:
    return borough_od_matrix(
        _trips(spark, folder, "pickup", "PULocationID", "DOLocationID", "total_amount"),
        zone_lookup(spark, folder, "Borough"),
    )


BOROUGH_OD_MATRIX_SQL = TRIPS_CTE + f"""
SELECT t.fleet, strftime(t.pickup, '%Y-%m') AS month, pz.Borough AS pu_borough, dz.Borough AS do_borough,
       count(*) AS trips, {_CENTS.format(c='t.total_amount')} AS revenue
FROM trips t
LEFT JOIN taxi_zones pz ON pz.LocationID = t.PULocationID
LEFT JOIN taxi_zones dz ON dz.LocationID = t.DOLocationID
GROUP BY 1, 2, 3, 4
"""


# --------------------------------------------------------------------------- weekday x hour heatmap

def weekday_hour_heatmap(trips: DataFrame) -> DataFrame:
    """Pickups per fleet, ISO weekday (1 Monday .. 7 Sunday) and hour."""
    weekday = (F.weekday(date_of("pickup")) + 1).alias("weekday")
    return trips.groupBy("fleet", weekday, F.hour("pickup").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def weekday_hour_heatmap_query(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_hour_heatmap(_trips(spark, folder, "pickup"))


WEEKDAY_HOUR_HEATMAP_SQL = TRIPS_CTE + """
SELECT fleet, CAST(isodow(pickup) AS INTEGER) AS weekday, CAST(hour(pickup) AS INTEGER) AS hour, count(*) AS trips
FROM trips GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- fare per mile

def fare_per_mile_by_month(trips: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Summed fare over summed distance per fleet and month, over plausible trips."""
    used = trips.where((F.col("trip_distance") > 0) & (F.col("trip_distance") <= max_miles) & (F.col("fare_amount") > 0))
    return used.groupBy("fleet", month_of("pickup").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        (cents_sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
    )


def fare_per_mile_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return fare_per_mile_by_month(_trips(spark, folder, "pickup", "trip_distance", "fare_amount"))


FARE_PER_MILE_BY_MONTH_SQL = TRIPS_CTE + f"""
SELECT fleet, strftime(pickup, '%Y-%m') AS month, count(*) AS trips,
       ({_CENTS.format(c='fare_amount')}) / sum(trip_distance) AS fare_per_mile
FROM trips WHERE trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- cumulative daily revenue

def cumulative_daily_revenue(trips: DataFrame) -> DataFrame:
    """Daily revenue per fleet and its running month-to-date total (exact, in cents)."""
    daily = trips.groupBy("fleet", date_of("pickup").alias("trip_date")).agg(
        F.sum(F.round(F.col("total_amount") * 100).cast("long")).alias("_cents")
    )
    w = (
        Window.partitionBy("fleet", F.trunc("trip_date", "month"))
        .orderBy("trip_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "fleet", "trip_date",
        (F.col("_cents") / 100.0).alias("revenue"),
        (F.sum(F.coalesce(F.col("_cents"), F.lit(0))).over(w) / 100.0).alias("month_to_date"),
    )


def cumulative_daily_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_daily_revenue(_trips(spark, folder, "pickup", "total_amount"))


CUMULATIVE_DAILY_REVENUE_SQL = TRIPS_CTE + """
, d AS (
    SELECT fleet, CAST(pickup AS DATE) AS trip_date, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents
    FROM trips GROUP BY 1, 2
)
SELECT fleet, trip_date, cents / 100.0 AS revenue,
       sum(coalesce(cents, 0)) OVER (PARTITION BY fleet, date_trunc('month', trip_date) ORDER BY trip_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0 AS month_to_date
FROM d
"""


# --------------------------------------------------------------------------- vendor monthly stats

def vendor_monthly_stats(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean passengers per fleet, month and vendor (NULL vendor included)."""
    return trips.groupBy("fleet", month_of("pickup").alias("month"), "VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        cents_sum("total_amount").alias("revenue"),
        F.avg("passenger_count").alias("avg_passengers"),
    )


def vendor_monthly_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_monthly_stats(_trips(spark, folder, "pickup", "VendorID", "total_amount", "passenger_count"))


VENDOR_MONTHLY_STATS_SQL = TRIPS_CTE + f"""
SELECT fleet, strftime(pickup, '%Y-%m') AS month, VendorID, count(*) AS trips,
       {_CENTS.format(c='total_amount')} AS revenue, avg(passenger_count) AS avg_passengers
FROM trips GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- implied speed outliers

def implied_speed_outliers(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Trips whose distance over wall-clock duration exceeds ``max_mph``; a pure filter, no shuffle."""
    checked = trips.where(
        F.col("dropoff").isNotNull() & (F.col("dropoff") > F.col("pickup")) & (F.col("trip_distance") > 0)
    )
    mph = F.col("trip_distance") / (seconds_between("pickup", "dropoff") / 3600.0)
    return checked.select(
        "fleet", "source_file", "pickup", "dropoff", "PULocationID", "DOLocationID", "trip_distance", mph.alias("mph")
    ).where(F.col("mph") > max_mph)


def implied_speed_outliers_query(spark: SparkSession, folder: str) -> DataFrame:
    return implied_speed_outliers(
        _trips(spark, folder, "source_file", "pickup", "dropoff", "PULocationID", "DOLocationID", "trip_distance")
    )


IMPLIED_SPEED_OUTLIERS_SQL = TRIPS_CTE + """
SELECT * FROM (
    SELECT fleet, source_file, pickup, dropoff, PULocationID, DOLocationID, trip_distance,
           trip_distance / ((date_diff('microsecond', pickup, dropoff) / 1000000.0) / 3600.0) AS mph
    FROM trips WHERE dropoff IS NOT NULL AND dropoff > pickup AND trip_distance > 0
) WHERE mph > 100
"""


# --------------------------------------------------------------------------- busiest hour per zone

def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    """Per fleet and pickup location, the hour with the most pickups (smallest hour on ties)."""
    hourly = hourly_pickup_profile(trips)
    return arg_best(
        hourly,
        ["fleet", "PULocationID"],
        [F.col("trips"), -F.col("hour")],
        {"hour": F.col("hour"), "trips": F.col("trips")},
    )


def busiest_hour_per_zone_query(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_hour_per_zone(_trips(spark, folder, "pickup", "PULocationID"))


BUSIEST_HOUR_PER_ZONE_SQL = TRIPS_CTE + """
, h AS (SELECT fleet, PULocationID, CAST(hour(pickup) AS INTEGER) AS hour, count(*) AS trips FROM trips GROUP BY 1, 2, 3)
SELECT fleet, PULocationID, hour, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY fleet, PULocationID ORDER BY trips DESC, hour) AS rn FROM h
) WHERE rn = 1
"""


# --------------------------------------------------------------------------- month over month

def zone_month_over_month(trips: DataFrame) -> DataFrame:
    """Each month's revenue per fleet and location next to the previous calendar month's."""
    monthly = trips.groupBy(
        "fleet", "PULocationID",
        month_of("pickup").alias("month"),
        (F.year("pickup") * 12 + F.month("pickup")).alias("_idx"),
    ).agg(F.coalesce(F.sum(F.round(F.col("total_amount") * 100).cast("long")), F.lit(0)).alias("_cents"))
    w = Window.partitionBy("fleet", "PULocationID").orderBy("_idx")
    prev_cents = F.when(F.lag("_idx").over(w) == F.col("_idx") - 1, F.lag("_cents").over(w))
    with_prev = monthly.withColumn("_prev", prev_cents)
    return with_prev.select(
        "fleet", "PULocationID", "month",
        (F.col("_cents") / 100.0).alias("revenue"),
        (F.col("_prev") / 100.0).alias("prev_revenue"),
        ((F.col("_cents") - F.col("_prev")) / 100.0).alias("change"),
    )


def zone_month_over_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_month_over_month(_trips(spark, folder, "pickup", "PULocationID", "total_amount"))


ZONE_MONTH_OVER_MONTH_SQL = TRIPS_CTE + """
, m AS (
    SELECT fleet, PULocationID, strftime(pickup, '%Y-%m') AS month,
           year(pickup) * 12 + month(pickup) AS idx,
           coalesce(sum(CAST(round(total_amount * 100) AS BIGINT)), 0) AS cents
    FROM trips GROUP BY 1, 2, 3, 4
)
SELECT a.fleet, a.PULocationID, a.month, a.cents / 100.0 AS revenue, b.cents / 100.0 AS prev_revenue,
       (a.cents - b.cents) / 100.0 AS change
FROM m a LEFT JOIN m b ON b.fleet = a.fleet AND b.PULocationID = a.PULocationID AND b.idx = a.idx - 1
"""


# --------------------------------------------------------------------------- rolling 7-day pickups

def rolling_7day_pickups(trips: DataFrame) -> DataFrame:
    """Per fleet, location and day: that day's pickups and those of the 7 days ending on it."""
    daily = trips.groupBy("fleet", "PULocationID", date_of("pickup").alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("fleet", "PULocationID").orderBy(F.unix_date("trip_date")).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


def rolling_7day_pickups_query(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_7day_pickups(_trips(spark, folder, "pickup", "PULocationID"))


ROLLING_7DAY_PICKUPS_SQL = TRIPS_CTE + """
, d AS (SELECT fleet, PULocationID, CAST(pickup AS DATE) AS trip_date, count(*) AS trips FROM trips GROUP BY 1, 2, 3)
SELECT fleet, PULocationID, trip_date, trips,
       CAST(sum(trips) OVER (PARTITION BY fleet, PULocationID ORDER BY trip_date
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM d
"""


# --------------------------------------------------------------------------- top routes per month

def top_routes_per_month(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (pickup, drop-off) pairs per fleet and month."""
    pairs = trips.groupBy("fleet", month_of("pickup").alias("month"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    top = top_k_per_group(
        pairs, ["fleet", "month"], [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()], k
    )
    return top.select("fleet", "month", "rank", "PULocationID", "DOLocationID", "trips")


def top_routes_per_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_routes_per_month(_trips(spark, folder, "pickup", "PULocationID", "DOLocationID"))


TOP_ROUTES_PER_MONTH_SQL = TRIPS_CTE + """
, p AS (SELECT fleet, strftime(pickup, '%Y-%m') AS month, PULocationID, DOLocationID, count(*) AS trips
        FROM trips GROUP BY 1, 2, 3, 4)
SELECT fleet, month, rank, PULocationID, DOLocationID, trips FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY fleet, month ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank
    FROM p
) WHERE rank <= 10
"""
