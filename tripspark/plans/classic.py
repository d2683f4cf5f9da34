"""The four classic trip questions and their variants.

* distance bands   - trips inside a period counted in five distance bands
* longest trip     - the pickup time (or day) whose trips include the greatest distance
* top pickup zones - the k pickup zones with the most revenue on one day
* largest tip zone - the drop-off zone of the largest tip from one named pickup zone in a month

Each question is a function of DataFrames with the original constants as defaults, plus a
``*_query(spark, folder)`` wrapper that reads the green history and the zone lookup from a
warehouse folder. Descending orders put NULL first by default, as the original SQL does; ties
go to the smaller key so results are deterministic. The ``*_SQL`` constants state the same
results in plain SQL and serve as test oracles.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.trips import cents_sum, distance_band_counts, month_start, next_month, ts_literal
from tripspark.operators.lookup import resolve_single, single_id
from tripspark.operators.ranking import ordered
from tripspark.sources.fleets import GREEN, green_trips
from tripspark.sources.tables import sized_broadcast, zones

# Parameters the classic questions were asked with.
DEFAULT_PERIOD = ("2019-10-01 00:00:00", "2019-11-01 00:00:00")
DEFAULT_DAY = "2019-10-18"
DEFAULT_PICKUP_ZONE = "East Harlem North"
DEFAULT_MONTH = "2019-10"
# The pickup zone the stored zone lookup is queried with (it has no 'East Harlem North').
LOOKUP_PICKUP_ZONE = "Kestrel Yards North"
LOOKUP_ZONE_PATTERN = "Dock 7 Flats"


# --------------------------------------------------------------------------- distance bands

def distance_bands(
    trips: DataFrame,
    start: str = DEFAULT_PERIOD[0],
    end: str = DEFAULT_PERIOD[1],
    pickup: str = GREEN.pickup,
    dropoff: str = GREEN.dropoff,
) -> DataFrame:
    """One row of five band counts over trips that start at/after ``start`` and end before ``end``.

    A NULL drop-off or one exactly at ``end`` does not qualify; zero and negative distances fall
    in the first band and NULL distances in none. An ungrouped aggregate, so an empty input still
    gives one row of zeros.
    """
    inside = trips.where((F.col(pickup) >= ts_literal(start)) & (F.col(dropoff) < ts_literal(end)))
    return inside.agg(*distance_band_counts("trip_distance"))


def distance_bands_query(spark: SparkSession, folder: str) -> DataFrame:
    return distance_bands(green_trips(spark, folder))


DISTANCE_BANDS_SQL = """
SELECT count(*) FILTER (WHERE trip_distance <= 1) AS up_to_i1,
       count(*) FILTER (WHERE trip_distance > 1 AND trip_distance <= 3) AS range_e1_i3,
       count(*) FILTER (WHERE trip_distance > 3 AND trip_distance <= 7) AS range_e3_i7,
       count(*) FILTER (WHERE trip_distance > 7 AND trip_distance <= 10) AS range_e7_i10,
       count(*) FILTER (WHERE trip_distance > 10) AS over_e10
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01 00:00:00'
  AND lpep_dropoff_datetime < TIMESTAMP '2019-11-01 00:00:00'
"""


# --------------------------------------------------------------------------- longest trip

def longest_trip(
    trips: DataFrame,
    grain: str = "timestamp",
    nulls: str = "first",
    pickup: str = GREEN.pickup,
) -> DataFrame:
    """The pickup time (``grain='timestamp'``) or day (``grain='day'``) with the longest trip.

    Groups by the key, takes the maximum ``trip_distance`` and keeps the first group by that
    maximum descending (NULL first unless ``nulls='last'``), ties to the earlier key. Returns
    ``date, max_distance_trip``; no row for an empty input.
    """
    key = F.col(pickup) if grain == "timestamp" else F.col(pickup).cast("date")
    longest = trips.groupBy(key.alias("date")).agg(F.max("trip_distance").alias("max_distance_trip"))
    return longest.orderBy(ordered(F.col("max_distance_trip"), True, nulls), F.col("date").asc()).limit(1)


def longest_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    return longest_trip(green_trips(spark, folder))


def longest_trip_by_day_query(spark: SparkSession, folder: str) -> DataFrame:
    return longest_trip(green_trips(spark, folder), grain="day", nulls="last")


LONGEST_TRIP_SQL = """
SELECT lpep_pickup_datetime AS date, max(trip_distance) AS max_distance_trip
FROM green_trips
GROUP BY 1
ORDER BY 2 DESC NULLS FIRST, 1
LIMIT 1
"""

LONGEST_TRIP_BY_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS date, max(trip_distance) AS max_distance_trip
FROM green_trips
GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1
LIMIT 1
"""


# --------------------------------------------------------------------------- top pickup zones

def top_pickup_zones(
    trips: DataFrame,
    zone_lookup: DataFrame,
    day: str = DEFAULT_DAY,
    k: int = 3,
    nulls: str = "first",
    pickup: str = GREEN.pickup,
) -> DataFrame:
    """Zone names of the ``k`` pickup locations with the greatest revenue on ``day``.

    Revenue is ``total_amount`` summed in cents per ``PULocationID``. The top ``k`` ids are kept
    *before* the zone lookup, so an id without a zone row uses up a place and fewer than ``k``
    names may come back. Output order is unspecified.
    """
    next_day = (date.fromisoformat(day) + timedelta(days=1)).isoformat()
    day_trips = trips.where((F.col(pickup) >= ts_literal(day)) & (F.col(pickup) < ts_literal(next_day)))
    revenue = day_trips.groupBy("PULocationID").agg(cents_sum("total_amount").alias("revenue"))
    top = revenue.orderBy(ordered(F.col("revenue"), True, nulls), F.col("PULocationID").asc()).limit(k)
    names = zone_lookup.select(F.col("LocationID"), F.col("Zone"))
    return top.join(names, top["PULocationID"] == names["LocationID"], "inner").select("Zone")


def top_pickup_zones_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_pickup_zones(green_trips(spark, folder), zones(spark, folder))


def top_pickup_zones_nulls_last_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_pickup_zones(green_trips(spark, folder), zones(spark, folder), nulls="last")


_TOP_PICKUP_ZONES_SQL = """
SELECT z.Zone
FROM (
    SELECT PULocationID, sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS revenue
    FROM green_trips
    WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-18 00:00:00'
      AND lpep_pickup_datetime < TIMESTAMP '2019-10-19 00:00:00'
    GROUP BY 1
    ORDER BY 2 DESC NULLS {nulls}, 1
    LIMIT 3
) t
JOIN taxi_zones z ON z.LocationID = t.PULocationID
"""
TOP_PICKUP_ZONES_SQL = _TOP_PICKUP_ZONES_SQL.format(nulls="FIRST")
TOP_PICKUP_ZONES_NULLS_LAST_SQL = _TOP_PICKUP_ZONES_SQL.format(nulls="LAST")


# --------------------------------------------------------------------------- largest tip zone

def largest_tip_zone(
    trips: DataFrame,
    zone_lookup: DataFrame,
    pickup_zone: str = DEFAULT_PICKUP_ZONE,
    month: str = DEFAULT_MONTH,
    nulls: str = "first",
    pickup: str = GREEN.pickup,
) -> DataFrame:
    """Zone name of the drop-off with the largest single tip from ``pickup_zone`` in ``month``.

    ``pickup_zone`` is a case-sensitive LIKE pattern that must match exactly one zone: no match
    gives no rows and several matches fail the job. Only the pickup must fall in the month.
    """
    pu_id = single_id(zone_lookup, "Zone", pickup_zone, "LocationID")
    in_month = trips.where(
        (F.col(pickup) >= month_start(month))
        & (F.col(pickup) < month_start(next_month(month)))
        & (F.col("PULocationID") == pu_id)
    )
    tips = in_month.groupBy("DOLocationID").agg(F.max("tip_amount").alias("max_tip"))
    winner = tips.orderBy(ordered(F.col("max_tip"), True, nulls), F.col("DOLocationID").asc()).limit(1)
    names = zone_lookup.select("LocationID", "Zone")
    return winner.join(names, winner["DOLocationID"] == names["LocationID"], "inner").select("Zone")


def largest_tip_zone_query(spark: SparkSession, folder: str) -> DataFrame:
    return largest_tip_zone(green_trips(spark, folder), zones(spark, folder), pickup_zone=LOOKUP_PICKUP_ZONE)


def largest_tip_zone_nulls_last_query(spark: SparkSession, folder: str) -> DataFrame:
    return largest_tip_zone(green_trips(spark, folder), zones(spark, folder), pickup_zone=LOOKUP_PICKUP_ZONE, nulls="last")


_LARGEST_TIP_ZONE_SQL = """
SELECT z.Zone
FROM (
    SELECT DOLocationID, max(tip_amount) AS max_tip
    FROM green_trips
    WHERE PULocationID = (SELECT LocationID FROM taxi_zones WHERE Zone LIKE 'Kestrel Yards North')
      AND lpep_pickup_datetime >= TIMESTAMP '2019-10-01 00:00:00'
      AND lpep_pickup_datetime < TIMESTAMP '2019-11-01 00:00:00'
    GROUP BY 1
    ORDER BY 2 DESC NULLS {nulls}, 1
    LIMIT 1
) t
JOIN taxi_zones z ON z.LocationID = t.DOLocationID
"""
LARGEST_TIP_ZONE_SQL = _LARGEST_TIP_ZONE_SQL.format(nulls="FIRST")
LARGEST_TIP_ZONE_NULLS_LAST_SQL = _LARGEST_TIP_ZONE_SQL.format(nulls="LAST")


# --------------------------------------------------------------------------- zone id by name

def zone_id_by_name(zone_lookup: DataFrame, pattern: str) -> DataFrame:
    """The one ``LocationID`` whose ``Zone`` matches the LIKE ``pattern``; fails when ambiguous."""
    return resolve_single(zone_lookup, "Zone", pattern, "LocationID")


def zone_id_by_name_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_id_by_name(zones(spark, folder), LOOKUP_ZONE_PATTERN)


ZONE_ID_BY_NAME_SQL = """
SELECT LocationID FROM taxi_zones WHERE Zone LIKE 'Dock 7 Flats'
"""


def broadcast_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup, broadcast after a size check."""
    return sized_broadcast(zones(spark, folder))
