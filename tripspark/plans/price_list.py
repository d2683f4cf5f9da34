"""A price list from every zone to every other, resting on wider areas where trips are few."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.trips import wall_micros
from tripspark.plans.fleet_reports import running_counts
from tripspark.sources.fleets import YELLOW, fleet_trips
from tripspark.sources.tables import zones

AREA = ("level", "start", "end")


def area_medians(trips: DataFrame, places: DataFrame) -> DataFrame:
    """``(level, start, end, trips, fare, minutes)``: exact medians between zones, between boroughs and of all trips.

    Trips are first counted per route and value. The three levels then share one distributed running
    count over those values, so that neither a busy route nor all trips together have to fit one task.
    """
    used = trips.where((F.col("fare_amount") > 0) & (F.col("dropoff") > F.col("pickup")))
    micros = (wall_micros("dropoff") - wall_micros("pickup")).cast("double")
    measures = F.array(F.struct(F.lit("fare").alias("measure"), F.col("fare_amount").alias("value")), F.struct(F.lit("time").alias("measure"), micros.alias("value")))
    counts = used.select("PULocationID", "DOLocationID", F.inline(measures)).groupBy("PULocationID", "DOLocationID", "measure", "value").agg(F.count("*").alias("n"))

    start = places.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("start_borough"))
    end = places.select(F.col("LocationID").alias("DOLocationID"), F.col("Borough").alias("end_borough"))
    located = counts.join(start, "PULocationID", "left").join(end, "DOLocationID", "left")

    def area(level: str, start: Column, end: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), start.cast("string").alias("start"), end.cast("string").alias("end"))

    areas = F.array(area("zone", F.col("PULocationID"), F.col("DOLocationID")), area("borough", F.col("start_borough"), F.col("end_borough")), area("all", F.lit(""), F.lit("")))
    spread = located.select("measure", "value", "n", F.inline(areas)).where("start is not null and end is not null")
    summed = spread.groupBy(*AREA, "measure", "value").agg(F.sum("n").alias("n"))
    ranked = running_counts(summed, [*AREA, "measure"], "value", "n")

    def median(measure: str) -> Column:
        of = F.col("measure") == measure
        lower = F.min(F.when(of & (F.col("_cum") * 2 >= F.col("_n")), F.col("value")))
        upper = F.min(F.when(of & (F.col("_cum") * 2 > F.col("_n")), F.col("value")))
        return (lower + upper) / 2

    return ranked.groupBy(*AREA).agg(F.max("_n").alias("trips"), median("fare").alias("fare"), (median("time") / 60_000_000).alias("minutes"))


def zone_price_list(trips: DataFrame, places: DataFrame, min_trips: int = 20) -> DataFrame:
    """The median fare and minutes for each ordered pair of zones, a zone with itself included.

    A pair rests on the trips between its two zones if there are ``min_trips``, else on those between
    their boroughs, else on all trips; ``level`` says which. Trips without a positive fare, or that do
    not end after they begin, are left out. Without any other trip, fare and minutes are null.
    """
    medians = area_medians(trips, places)

    def of(level: str) -> DataFrame:
        found = medians.where((F.col("level") == level) & ((F.col("trips") >= min_trips) | (F.col("level") == "all")))
        return found.select(F.col("start").alias(f"{level}_start"), F.col("end").alias(f"{level}_end"), F.struct("level", "trips", "fare", "minutes").alias(level))

    start = places.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("start_borough"))
    end = places.select(F.col("LocationID").alias("DOLocationID"), F.col("Borough").alias("end_borough"))
    # The list itself has a row for every pair of zones.
    pairs = start.crossJoin(end)
    pairs = pairs.join(of("zone"), (F.col("PULocationID").cast("string") == F.col("zone_start")) & (F.col("DOLocationID").cast("string") == F.col("zone_end")), "left")
    pairs = pairs.join(of("borough"), (F.col("start_borough") == F.col("borough_start")) & (F.col("end_borough") == F.col("borough_end")), "left")
    pairs = pairs.join(of("all"), F.lit("") == F.col("all_start"), "left")
    best = F.coalesce("zone", "borough", "all")
    return pairs.select(
        F.col("PULocationID").cast("bigint").alias("PULocationID"), F.col("DOLocationID").cast("bigint").alias("DOLocationID"),
        F.coalesce(best["level"], F.lit("all")).alias("level"), F.coalesce(best["trips"], F.lit(0)).cast("bigint").alias("trips"),
        best["fare"].alias("fare"), best["minutes"].alias("minutes"),
    )


def zone_price_list_query(spark: SparkSession, folder: str) -> DataFrame:
    trips = fleet_trips(spark, folder, ["pickup", "dropoff", "PULocationID", "DOLocationID", "fare_amount"], (YELLOW,))
    return zone_price_list(trips, zones(spark, folder))


ZONE_PRICE_LIST_SQL = """
WITH used AS (
    SELECT t.PULocationID AS a, t.DOLocationID AS b, p.Borough AS from_borough, d.Borough AS to_borough, fare_amount AS fare,
           date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS minutes
    FROM yellow_trips t LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID
    WHERE fare_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
), by_zone AS (
    SELECT a, b, count(*) AS n, median(fare) AS fare, median(minutes) AS minutes FROM used GROUP BY 1, 2 HAVING count(*) >= 20
), by_borough AS (
    SELECT from_borough, to_borough, count(*) AS n, median(fare) AS fare, median(minutes) AS minutes FROM used GROUP BY 1, 2 HAVING count(*) >= 20
), overall AS (
    SELECT count(*) AS n, median(fare) AS fare, median(minutes) AS minutes FROM used
)
SELECT CAST(p.LocationID AS BIGINT) AS PULocationID, CAST(d.LocationID AS BIGINT) AS DOLocationID,
       CASE WHEN z.n IS NOT NULL THEN 'zone' WHEN b.n IS NOT NULL THEN 'borough' ELSE 'all' END AS level,
       coalesce(z.n, b.n, o.n) AS trips,
       CASE WHEN z.n IS NOT NULL THEN z.fare WHEN b.n IS NOT NULL THEN b.fare ELSE o.fare END AS fare,
       CASE WHEN z.n IS NOT NULL THEN z.minutes WHEN b.n IS NOT NULL THEN b.minutes ELSE o.minutes END AS minutes
FROM taxi_zones p CROSS JOIN taxi_zones d CROSS JOIN overall o
LEFT JOIN by_zone z ON z.a = p.LocationID AND z.b = d.LocationID
LEFT JOIN by_borough b ON b.from_borough = p.Borough AND b.to_borough = d.Borough
"""
