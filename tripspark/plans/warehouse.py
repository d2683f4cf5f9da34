"""Reports and tables over all trips of both fleets with the zone lookup.

* one wide table of all trips with zone names
* revenue with every subtotal
* zone names that stand for several locations
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.trips import file_month, month_of
from tripspark.plans.fleet_reports import TRIPS_CTE
from tripspark.session import scratch_path
from tripspark.sources.fleets import fleet_trips
from tripspark.sources.tables import zones

WAREHOUSE_COLUMNS = (
    "fleet, source_file, source_month, VendorID, pickup_datetime, dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, "
    "pickup_borough, pickup_zone, DOLocationID, dropoff_borough, dropoff_zone, passenger_count, trip_distance, fare_amount, extra, "
    "mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, airport_fee"
).split(", ")
_RENAMED = {"pickup_datetime": "pickup", "dropoff_datetime": "dropoff", "airport_fee": "Airport_fee"}
# Rows that one task sorts and writes.
ROWS_SORTED = 500_000
_ADDED = ("fleet", "source_month", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")


def trip_warehouse(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """All trips with the borough and zone of both ends; a location without a zone row has none."""
    for side, location in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        named = zone_table.select(F.col("LocationID").alias(location), F.col("Borough").alias(f"{side}_borough"), F.col("Zone").alias(f"{side}_zone"))
        trips = trips.join(named, location, "left")
    return trips.select(*WAREHOUSE_COLUMNS)


def build_trip_warehouse(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Writes the warehouse table to ``path``, by fleet and file month, and returns it read back."""
    stored = [c for c in WAREHOUSE_COLUMNS if c not in _ADDED]
    trips = fleet_trips(spark, folder, [_RENAMED.get(c, c) for c in stored]).toDF("fleet", *stored)
    built = trip_warehouse(trips.withColumn("source_month", file_month("source_file")), zones(spark, folder))
    # Each task sorts its rows by month to write them. Its share stays the same however large the table or a month is.
    tasks = -(-trips.count() // ROWS_SORTED) or 1
    share = F.pmod(F.xxhash64("pickup_datetime"), F.lit(tasks))
    built.repartition(tasks, "fleet", "source_month", share).write.partitionBy("fleet", "source_month").parquet(path)
    return spark.read.schema(built.schema).parquet(path).select(*WAREHOUSE_COLUMNS)


def build_trip_warehouse_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_trip_warehouse(spark, folder, scratch_path(spark, "trip-warehouse"))


def _fleet_sql(fleet: str, time: str, fee: str, kind: str, airport: str) -> str:
    return f"""
    SELECT '{fleet}' AS fleet, source_file, regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') AS source_month, CAST(VendorID AS BIGINT) AS VendorID,
           {time}_pickup_datetime AS pickup_datetime, {time}_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, RatecodeID,
           CAST(PULocationID AS BIGINT) AS PULocationID, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
           CAST(DOLocationID AS BIGINT) AS DOLocationID, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone,
           passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, {fee} AS ehail_fee,
           improvement_surcharge, total_amount, payment_type, {kind} AS trip_type, congestion_surcharge, {airport} AS airport_fee
    FROM {fleet}_trips LEFT JOIN taxi_zones p ON p.LocationID = PULocationID LEFT JOIN taxi_zones d ON d.LocationID = DOLocationID
"""


TRIP_WAREHOUSE_SQL = f"{_fleet_sql('green', 'lpep', 'ehail_fee', 'trip_type', 'NULL')} UNION ALL {_fleet_sql('yellow', 'tpep', 'NULL', 'NULL', 'Airport_fee')}"

# --------------------------------------------------------------------------- revenue with subtotals


def revenue_subtotals(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Trips, revenue and distinct routes by fleet, month and borough, with every subtotal.

    A column that a subtotal spans is null and has its ``all_`` flag set, so an unknown borough is a
    null without the flag. Trips are summed per route first: the eight groupings then multiply one
    row per route and month, not one per trip.
    """
    routes = trips.groupBy("fleet", month_of("pickup").alias("month"), "PULocationID", "DOLocationID").agg(
        F.count("*").alias("trips"), F.sum(F.round(F.col("total_amount") * 100).cast("long")).alias("cents")
    )
    named = routes.join(zone_table.select(F.col("LocationID").alias("PULocationID"), "Borough"), "PULocationID", "left")
    flags = {"all_fleets": "fleet", "all_months": "month", "all_boroughs": "Borough"}
    every = named.cube("fleet", "month", "Borough").agg(
        *((F.grouping(c) == 1).alias(flag) for flag, c in flags.items()),
        F.sum("trips").alias("trips"), (F.sum("cents") / 100.0).alias("revenue"), F.count_distinct("PULocationID", "DOLocationID").alias("routes"),
    )
    # Without trips there is no grand total either.
    return every.where("trips > 0")


def revenue_subtotals_query(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_subtotals(fleet_trips(spark, folder, ["pickup", "PULocationID", "DOLocationID", "total_amount"]), zones(spark, folder))


REVENUE_SUBTOTALS_SQL = TRIPS_CTE + """
, named AS (
    SELECT fleet, strftime(pickup, '%Y-%m') AS month, Borough, PULocationID, DOLocationID, total_amount
    FROM trips LEFT JOIN taxi_zones ON LocationID = PULocationID
)
SELECT fleet, month, Borough, grouping(fleet) = 1 AS all_fleets, grouping(month) = 1 AS all_months, grouping(Borough) = 1 AS all_boroughs,
       count(*) AS trips, sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS revenue, count(DISTINCT (PULocationID, DOLocationID)) AS routes
FROM named GROUP BY CUBE (fleet, month, Borough) HAVING count(*) > 0
"""

# --------------------------------------------------------------------------- zone names


def zone_lookup_conflicts(zone_table: DataFrame, trips: DataFrame) -> DataFrame:
    """Zones whose name, case and outer blanks aside, stands for several ids, with the trips of each id."""
    name = F.trim(F.lower("Zone"))
    named = zone_table.where("Zone is not null").select(name.alias("name"), "LocationID", "Zone")
    ids = named.groupBy("name").agg(F.count("*").alias("ids")).where("ids > 1")
    spellings = named.groupBy("Zone").agg((F.count("*") > 1).alias("same_spelling"))
    ends = F.array(F.struct(F.col("PULocationID").alias("LocationID"), F.lit(True).alias("pickup")), F.struct(F.col("DOLocationID").alias("LocationID"), F.lit(False).alias("pickup")))
    used = trips.groupBy("PULocationID", "DOLocationID").agg(F.count("*").alias("n")).select("n", F.inline(ends))
    used = used.groupBy("LocationID").agg(F.sum(F.when(F.col("pickup"), F.col("n"))).alias("pickups"), F.sum(F.when(~F.col("pickup"), F.col("n"))).alias("dropoffs"))
    found = named.join(ids, "name").join(spellings, "Zone").join(used, "LocationID", "left")
    return found.select("name", "LocationID", "Zone", "ids", "same_spelling", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("pickups", "dropoffs")))


def zone_lookup_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_lookup_conflicts(zones(spark, folder), fleet_trips(spark, folder, ["PULocationID", "DOLocationID"]))


ZONE_LOOKUP_CONFLICTS_SQL = TRIPS_CTE + """
, named AS (SELECT trim(lower(Zone), ' ') AS name, LocationID, Zone FROM taxi_zones WHERE Zone IS NOT NULL)
SELECT name, LocationID, Zone, count(*) OVER (PARTITION BY name) AS ids, count(*) OVER (PARTITION BY Zone) > 1 AS same_spelling,
       (SELECT count(*) FROM trips WHERE PULocationID = LocationID) AS pickups,
       (SELECT count(*) FROM trips WHERE DOLocationID = LocationID) AS dropoffs
FROM named QUALIFY count(*) OVER (PARTITION BY name) > 1
"""
