"""Data-quality reports on the stored trip histories.

The loaders keep every row as published: repeated rows, trips dated outside their file's month,
impossible durations, refunds, unknown zones. These reports count such rows per source file so a
data team can see what each monthly file brought, without changing the history itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.trips import file_month, month_of
from tripspark.sources.fleets import FLEETS, GREEN, YELLOW, Fleet, fleet_trips, read_fleet, yellow_trips
from tripspark.sources.tables import zone_lookup
from tripspark.plans.fleet_reports import TRIPS_CTE

# Components whose sum should equal total_amount, per fleet.
FARE_COMPONENTS = {
    "green": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
              "improvement_surcharge", "congestion_surcharge"],
    "yellow": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "congestion_surcharge", "Airport_fee"],
}
MISMATCH_TOLERANCE = 0.005
# Rows that one task compares with one another, whole.
ROWS_TOGETHER = 500_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- stray month rows

def stray_month_rows(trips: DataFrame) -> DataFrame:
    """Per fleet and file: rows, rows picked up outside the file's month, and their time range."""
    tagged = trips.select("fleet", "source_file", "pickup", file_month("source_file").alias("source_month"))
    stray = month_of("pickup") != F.col("source_month")
    return tagged.groupBy("fleet", "source_file", "source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(stray).alias("stray_rows"),
        F.min(F.when(stray, F.col("pickup"))).alias("first_stray"),
        F.max(F.when(stray, F.col("pickup"))).alias("last_stray"),
    )


def stray_month_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return stray_month_rows(fleet_trips(spark, folder, ["source_file", "pickup"]))


STRAY_MONTH_ROWS_SQL = TRIPS_CTE + """
SELECT fleet, source_file, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month,
       count(*) AS rows,
       count(*) FILTER (WHERE strftime(pickup, '%Y-%m') <> regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)) AS stray_rows,
       min(pickup) FILTER (WHERE strftime(pickup, '%Y-%m') <> regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)) AS first_stray,
       max(pickup) FILTER (WHERE strftime(pickup, '%Y-%m') <> regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)) AS last_stray
FROM trips GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- trip quality

def trip_quality_report(trips: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Per fleet and file, counts of implausible or incomplete values (a row may count twice).

    ``known_ids`` is the (broadcast) set of zone ids; unknown pickup and drop-off ids are found
    with two map-side broadcast lookups, before the single aggregation.
    """
    pu = known_ids.select(F.col("LocationID").alias("_pu_known"))
    do = known_ids.select(F.col("LocationID").alias("_do_known"))
    t = trips.join(pu, trips["PULocationID"] == pu["_pu_known"], "left").join(
        do, trips["DOLocationID"] == do["_do_known"], "left"
    )
    return t.groupBy("fleet", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dropoff").isNull()).alias("null_dropoff"),
        F.count_if(F.col("dropoff") < F.col("pickup")).alias("dropoff_before_pickup"),
        F.count_if(F.col("dropoff") > F.col("pickup") + F.expr("INTERVAL 24 HOURS")).alias("over_24h"),
        F.count_if(F.col("trip_distance") <= 0).alias("nonpositive_distance"),
        F.count_if(F.col("trip_distance").isNull()).alias("null_distance"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("_pu_known").isNull()).alias("unknown_pickup_zone"),
        F.count_if(F.col("_do_known").isNull()).alias("unknown_dropoff_zone"),
    )


def trip_quality_report_query(spark: SparkSession, folder: str) -> DataFrame:
    trips = fleet_trips(
        spark, folder,
        ["source_file", "pickup", "dropoff", "trip_distance", "total_amount", "PULocationID", "DOLocationID"],
    )
    return trip_quality_report(trips, zone_lookup(spark, folder))


TRIP_QUALITY_REPORT_SQL = TRIPS_CTE + """
SELECT fleet, source_file, count(*) AS rows,
       count(*) FILTER (WHERE dropoff IS NULL) AS null_dropoff,
       count(*) FILTER (WHERE dropoff < pickup) AS dropoff_before_pickup,
       count(*) FILTER (WHERE dropoff > pickup + INTERVAL 24 HOURS) AS over_24h,
       count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance,
       count(*) FILTER (WHERE trip_distance IS NULL) AS null_distance,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zones)) AS unknown_pickup_zone,
       count(*) FILTER (WHERE DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)) AS unknown_dropoff_zone
FROM trips GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- duplicate rows

def equal_rows_together(df: DataFrame) -> DataFrame:
    """``df`` dealt by whole rows into tasks of about ``ROWS_TOGETHER`` rows.

    Grouping by every column holds a task's different rows in memory, so the number of tasks has to
    grow with the table. Each task's share of a scan grows with it instead.
    """
    return df.repartition(-(-df.count() // ROWS_TOGETHER) or 1, *df.columns)


def duplicate_trip_rows(trips: DataFrame, fleet: str) -> DataFrame:
    """Per file of one fleet: rows, distinct rows, repeats and the largest number of copies.

    Rows are equal when every column is (NULL equal to NULL).
    """
    copies = equal_rows_together(trips).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("max_copies"),
    )
    return per_file.select(
        F.lit(fleet).alias("fleet"), "source_file", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"), "max_copies",
    )


def duplicate_trip_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return _union([duplicate_trip_rows(read_fleet(spark, folder, f), f.name) for f in FLEETS])


# Stored columns of each fleet's history, for the SQL oracle of the duplicate report.
GREEN_COLUMNS = (
    "source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, "
    "PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge"
)
YELLOW_COLUMNS = (
    "source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee"
)

DUPLICATE_TRIP_ROWS_SQL = f"""
WITH c AS (
    SELECT 'green' AS fleet, source_file, count(*) AS copies FROM green_trips GROUP BY {GREEN_COLUMNS}
    UNION ALL
    SELECT 'yellow' AS fleet, source_file, count(*) AS copies FROM yellow_trips GROUP BY {YELLOW_COLUMNS}
)
SELECT fleet, source_file, sum(copies) AS rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS duplicate_rows, max(copies) AS max_copies
FROM c GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- dedupe

def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Each distinct row once (all columns compared, NULL equal to NULL)."""
    return equal_rows_together(trips).dropDuplicates()


def dedupe_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_trips(yellow_trips(spark, folder))


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM yellow_trips"


# --------------------------------------------------------------------------- unknown locations

def unknown_location_trips(trips: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Trips per fleet, side and location id that has no zone row.

    Counts are taken per id first (bounded by the id domain), then the anti join against the
    zone ids runs on those few rows.
    """
    sides = trips.select(
        "fleet",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("LocationID")),
                F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("LocationID")),
            )
        ).alias("_s"),
    ).select("fleet", "_s.side", "_s.LocationID")
    counts = sides.groupBy("fleet", "side", "LocationID").agg(F.count(F.lit(1)).alias("trips"))
    return counts.join(known_ids.select("LocationID"), "LocationID", "left_anti").select("fleet", "side", "LocationID", "trips")


def unknown_location_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_location_trips(
        fleet_trips(spark, folder, ["PULocationID", "DOLocationID"]), zone_lookup(spark, folder)
    )


UNKNOWN_LOCATION_TRIPS_SQL = TRIPS_CTE + """
, s AS (
    SELECT fleet, 'pickup' AS side, PULocationID AS LocationID FROM trips
    UNION ALL
    SELECT fleet, 'dropoff' AS side, DOLocationID AS LocationID FROM trips
)
SELECT fleet, side, LocationID, count(*) AS trips FROM s
WHERE LocationID NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- fare components

def fare_component_mismatch(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Per file: rows with a total, and those whose total differs from the component sum."""
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_COMPONENTS[fleet.name]]
    component_sum = reduce(lambda a, b: a + b, parts)
    has_total = F.col("total_amount").isNotNull()
    return trips.groupBy("source_file").agg(
        F.count_if(has_total).alias("checked"),
        F.count_if(has_total & (F.abs(F.col("total_amount") - component_sum) > MISMATCH_TOLERANCE)).alias("mismatched"),
    ).select(F.lit(fleet.name).alias("fleet"), "source_file", "checked", "mismatched")


def fare_component_mismatch_query(spark: SparkSession, folder: str) -> DataFrame:
    return _union([fare_component_mismatch(read_fleet(spark, folder, f), f) for f in FLEETS])


def _mismatch_sql(fleet: Fleet) -> str:
    parts = " + ".join(f"coalesce({c}, 0.0)" for c in FARE_COMPONENTS[fleet.name])
    return f"""
    SELECT '{fleet.name}' AS fleet, source_file,
           count(*) FILTER (WHERE total_amount IS NOT NULL) AS checked,
           count(*) FILTER (WHERE total_amount IS NOT NULL AND abs(total_amount - ({parts})) > 0.005) AS mismatched
    FROM {fleet.table} GROUP BY 1, 2"""


FARE_COMPONENT_MISMATCH_SQL = _mismatch_sql(GREEN) + "\nUNION ALL" + _mismatch_sql(YELLOW)
