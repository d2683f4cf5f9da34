"""The building blocks of the classic questions, each as a query over the green history.

Every block the four classic questions are made of - selecting and renaming, the three kinds of
time filter, distance bands, LIKE matching, derived tables, the zone join, scalar lookups,
conditional counts, grouped maxima and sums, descending sorts with NULL first, top-k, timestamp
parsing and literals, year and month extraction - is exposed here on its own, with the
parameters the classic questions use and a SQL statement of the same result. The table
operations of the loaders (create if absent, replace, append, positional insert, dropping a
staging copy, counting rows written) are exposed the same way on scratch tables in the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.trips import cents_sum, distance_band_counts, file_month, month_start, next_month, ts_literal
from tripspark.loads.history import GREEN_HISTORY, PARTITION, append_rows, create_if_absent, rows_per_month
from tripspark.loads.staging import StagingTable, create_like, insert_by_position
from tripspark.operators.lookup import single_id
from tripspark.operators.ranking import ordered
from tripspark.plans.classic import DEFAULT_DAY, DEFAULT_MONTH, DEFAULT_PERIOD, LOOKUP_PICKUP_ZONE
from tripspark.session import scratch_path
from tripspark.sources.csv_text import parse_lines
from tripspark.sources.fleets import GREEN, green_trips
from tripspark.sources.tables import read_table, zones

PU, DO = GREEN.pickup, GREEN.dropoff
_NEXT_DAY = "2019-10-19"


def project_alias_query(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names with their ids, renamed as the questions present them."""
    return zones(spark, folder).select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone_name"))


PROJECT_ALIAS_SQL = 'SELECT LocationID AS location_id, "Zone" AS zone_name FROM taxi_zones'


def filter_time_range_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips picked up in the half-open day ``[day, next day)``."""
    t = green_trips(spark, folder)
    return t.where((F.col(PU) >= ts_literal(DEFAULT_DAY)) & (F.col(PU) < ts_literal(_NEXT_DAY)))


FILTER_TIME_RANGE_SQL = f"""
SELECT * FROM green_trips
WHERE {PU} >= TIMESTAMP '2019-10-18 00:00:00' AND {PU} < TIMESTAMP '2019-10-19 00:00:00'
"""


def filter_trip_within_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that start at or after the period's start and end before its end."""
    t = green_trips(spark, folder)
    return t.where((F.col(PU) >= ts_literal(DEFAULT_PERIOD[0])) & (F.col(DO) < ts_literal(DEFAULT_PERIOD[1])))


FILTER_TRIP_WITHIN_SQL = f"""
SELECT * FROM green_trips
WHERE {PU} >= TIMESTAMP '2019-10-01 00:00:00' AND {DO} < TIMESTAMP '2019-11-01 00:00:00'
"""


def filter_calendar_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips picked up in one calendar month, as a range the Parquet scan can use."""
    t = green_trips(spark, folder)
    return t.where((F.col(PU) >= month_start(DEFAULT_MONTH)) & (F.col(PU) < month_start(next_month(DEFAULT_MONTH))))


FILTER_CALENDAR_MONTH_SQL = f"""
SELECT * FROM green_trips WHERE year({PU}) = 2019 AND month({PU}) = 10
"""


def case_band_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's distance band (open below, closed above); NULL distance has no band."""
    d = F.col("trip_distance")
    band = (
        F.when(d <= 1, "up_to_i1").when((d > 1) & (d <= 3), "range_e1_i3").when((d > 3) & (d <= 7), "range_e3_i7")
        .when((d > 7) & (d <= 10), "range_e7_i10").when(d > 10, "over_e10")
    )
    return green_trips(spark, folder).select("source_file", PU, "trip_distance", band.alias("band"))


CASE_BAND_SQL = f"""
SELECT source_file, {PU}, trip_distance,
       CASE WHEN trip_distance <= 1 THEN 'up_to_i1'
            WHEN trip_distance > 1 AND trip_distance <= 3 THEN 'range_e1_i3'
            WHEN trip_distance > 3 AND trip_distance <= 7 THEN 'range_e3_i7'
            WHEN trip_distance > 7 AND trip_distance <= 10 THEN 'range_e7_i10'
            WHEN trip_distance > 10 THEN 'over_e10' END AS band
FROM green_trips
"""


def filter_like_query(spark: SparkSession, folder: str) -> DataFrame:
    """Zones whose name matches a case-sensitive LIKE pattern with wildcards."""
    return zones(spark, folder).where(F.col("Zone").like("%North%"))


FILTER_LIKE_SQL = "SELECT * FROM taxi_zones WHERE \"Zone\" LIKE '%North%'"


def derived_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """A query over a query: the bands counted over the trips inside the period."""
    inside = filter_trip_within_query(spark, folder).select("trip_distance").alias("t")
    return inside.agg(*distance_band_counts("t.trip_distance"))


DERIVED_TABLE_SQL = """
SELECT count(*) FILTER (WHERE trip_distance <= 1) AS up_to_i1,
       count(*) FILTER (WHERE trip_distance > 1 AND trip_distance <= 3) AS range_e1_i3,
       count(*) FILTER (WHERE trip_distance > 3 AND trip_distance <= 7) AS range_e3_i7,
       count(*) FILTER (WHERE trip_distance > 7 AND trip_distance <= 10) AS range_e7_i10,
       count(*) FILTER (WHERE trip_distance > 10) AS over_e10
FROM (SELECT trip_distance FROM green_trips
      WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND lpep_dropoff_datetime < TIMESTAMP '2019-11-01') t
"""


def inner_equi_join_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of the day with their pickup zone name; ids without a zone row drop out."""
    day = filter_time_range_query(spark, folder).select("PULocationID", "total_amount")
    names = zones(spark, folder).select("LocationID", "Zone")
    return day.join(names, day["PULocationID"] == names["LocationID"], "inner").select("PULocationID", "Zone", "total_amount")


INNER_EQUI_JOIN_SQL = f"""
SELECT t.PULocationID, z."Zone", t.total_amount
FROM taxi_zones z, green_trips t
WHERE t.PULocationID = z.LocationID
  AND t.{PU} >= TIMESTAMP '2019-10-18' AND t.{PU} < TIMESTAMP '2019-10-19'
"""


def scalar_subquery_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips from the one zone matching a name; no match gives none, several fail the job."""
    z = zones(spark, folder)
    return green_trips(spark, folder).where(F.col("PULocationID") == single_id(z, "Zone", LOOKUP_PICKUP_ZONE, "LocationID"))


SCALAR_SUBQUERY_FILTER_SQL = f"""
SELECT * FROM green_trips
WHERE PULocationID = (SELECT LocationID FROM taxi_zones WHERE "Zone" LIKE '{LOOKUP_PICKUP_ZONE}')
"""


def nested_scalar_lookup_query(spark: SparkSession, folder: str) -> DataFrame:
    """The zone row of the key an aggregate query returns: the drop-off zone of the longest trip."""
    winner = green_trips(spark, folder).where(F.col("trip_distance").isNotNull()).orderBy(
        F.col("trip_distance").desc(), F.col("DOLocationID").asc()
    ).limit(1).select("DOLocationID")
    z = zones(spark, folder)
    return z.where(F.col("LocationID") == winner.scalar()).select("LocationID", "Zone")


NESTED_SCALAR_LOOKUP_SQL = """
SELECT LocationID, "Zone" FROM taxi_zones
WHERE LocationID = (SELECT DOLocationID FROM (
    SELECT DOLocationID FROM green_trips WHERE trip_distance IS NOT NULL
    ORDER BY trip_distance DESC, DOLocationID LIMIT 1) t1)
"""


def conditional_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Five conditional counts in one ungrouped pass over the whole history."""
    return green_trips(spark, folder).agg(*distance_band_counts())


CONDITIONAL_COUNT_SQL = """
SELECT count(CASE WHEN trip_distance <= 1 THEN 1 END) AS up_to_i1,
       count(CASE WHEN trip_distance > 1 AND trip_distance <= 3 THEN 1 END) AS range_e1_i3,
       count(CASE WHEN trip_distance > 3 AND trip_distance <= 7 THEN 1 END) AS range_e3_i7,
       count(CASE WHEN trip_distance > 7 AND trip_distance <= 10 THEN 1 END) AS range_e7_i10,
       count(CASE WHEN trip_distance > 10 THEN 1 END) AS over_e10
FROM green_trips
"""


def group_max_query(spark: SparkSession, folder: str) -> DataFrame:
    """Largest tip per drop-off location (NULL for an all-NULL group)."""
    return green_trips(spark, folder).groupBy("DOLocationID").agg(F.max("tip_amount").alias("max_tip"))


GROUP_MAX_SQL = "SELECT DOLocationID, max(tip_amount) AS max_tip FROM green_trips GROUP BY 1"


def group_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per pickup location, exact in cents, refunds included."""
    return green_trips(spark, folder).groupBy("PULocationID").agg(cents_sum("total_amount").alias("revenue"))


GROUP_SUM_SQL = """
SELECT PULocationID, sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS revenue FROM green_trips GROUP BY 1
"""


def sort_desc_query(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per pickup location on the day, sorted descending with NULL first."""
    day = filter_time_range_query(spark, folder)
    rev = day.groupBy("PULocationID").agg(cents_sum("total_amount").alias("revenue"))
    return rev.orderBy(ordered(F.col("revenue"), True, "first"), F.col("PULocationID").asc())


SORT_DESC_SQL = f"""
SELECT PULocationID, sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS revenue
FROM green_trips WHERE {PU} >= TIMESTAMP '2019-10-18' AND {PU} < TIMESTAMP '2019-10-19'
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1
"""


def top_k_query(spark: SparkSession, folder: str) -> DataFrame:
    """The first three of the sorted revenue groups."""
    return sort_desc_query(spark, folder).limit(3)


TOP_K_SQL = SORT_DESC_SQL + "LIMIT 3\n"


def parse_timestamps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and drop-off parsed from the raw CSV lines, wall clock kept; NULL when missing."""
    parsed = parse_lines(read_table(spark, folder, "green_csv_lines"))
    return parsed.where(F.col("error").isNull()).select("file_name", "line_no", PU, DO)


def timestamp_literal_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips at or after a date given as text, compared as midnight."""
    return green_trips(spark, folder).where(F.col(PU) >= ts_literal("2019-12-31"))


TIMESTAMP_LITERAL_SQL = f"SELECT * FROM green_trips WHERE {PU} >= '2019-12-31'"


def extract_year_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup year and month."""
    t = green_trips(spark, folder)
    return t.groupBy(F.year(PU).alias("year"), F.month(PU).alias("month")).agg(F.count(F.lit(1)).alias("trips"))


EXTRACT_YEAR_MONTH_SQL = f"""
SELECT CAST(EXTRACT(YEAR FROM {PU}) AS INTEGER) AS year, CAST(EXTRACT(MONTH FROM {PU}) AS INTEGER) AS month,
       count(*) AS trips
FROM green_trips GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- table operations


def _with_month(spark: SparkSession, folder: str) -> DataFrame:
    return green_trips(spark, folder).withColumn(PARTITION, file_month("source_file"))


def create_table_if_absent_query(spark: SparkSession, folder: str) -> DataFrame:
    """Creates a table that exists, with other columns: its rows and columns stay. Returns trips per month."""
    path = scratch_path(spark, "created")
    create_like(spark, path, _with_month(spark, folder).schema)
    insert_by_position(_with_month(spark, folder), path, spark.read.parquet(path).schema)
    create_like(spark, path, zones(spark, folder).schema)
    return spark.read.parquet(path).groupBy(PARTITION).agg(F.count("*").alias("rows"))


CREATE_TABLE_IF_ABSENT_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month, count(*) AS rows FROM green_trips GROUP BY 1
"""


def replace_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """A table of trips recreated with the zone lookup's columns and rows; returns the table."""
    table = StagingTable(spark)
    table.replace(green_trips(spark, folder))
    table.replace(zones(spark, folder))
    return spark.read.parquet(table.path)


REPLACE_TABLE_SQL = "SELECT * FROM taxi_zones"


def append_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """The history with the trips of one month appended again; returns trips per month."""
    path = scratch_path(spark, "appended")
    rows = _with_month(spark, folder)
    create_if_absent(spark, path, GREEN_HISTORY)
    append_rows(rows, path, GREEN_HISTORY)
    append_rows(rows.where(F.col(PARTITION) == "2019-02"), path, GREEN_HISTORY)
    return rows_per_month(spark, path, GREEN_HISTORY)


APPEND_ROWS_SQL = """
SELECT month AS source_month, CASE month WHEN '2019-02' THEN 2 ELSE 1 END * count(*) AS rows
FROM (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS month FROM green_trips) GROUP BY 1
"""


def insert_select_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips copied by position from a table that has both locations the other way round.

    Returns trips per route of the filled table, where the two therefore come out swapped.
    """
    path = scratch_path(spark, "inserted")
    trips = green_trips(spark, folder)
    create_like(spark, path, trips.select("PULocationID", "DOLocationID").schema)
    insert_by_position(trips.select("DOLocationID", "PULocationID"), path, spark.read.parquet(path).schema)
    return spark.read.parquet(path).groupBy("PULocationID", "DOLocationID").agg(F.count("*").alias("trips"))


INSERT_SELECT_SQL = """
SELECT DOLocationID AS PULocationID, PULocationID AS DOLocationID, count(*) AS trips FROM green_trips GROUP BY ALL
"""


def drop_staging_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Copies staged trips, drops the staging table and drops it again; returns what each step found."""
    table = StagingTable(spark)
    staged = table.replace(green_trips(spark, folder))
    found = [("staged", staged)]
    for step in ("dropped", "dropped again"):
        try:
            table.drop()
            found.append((step, staged))
        except FileNotFoundError:
            found.append((step, None))
    return spark.createDataFrame(found, "step string, rows bigint")


DROP_STAGING_TABLE_SQL = """
SELECT 'staged' AS step, count(*) AS rows FROM green_trips UNION ALL SELECT 'dropped', count(*) FROM green_trips
UNION ALL SELECT 'dropped again', NULL
"""


def loaded_row_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that each load step says it wrote, one step per month."""
    path = scratch_path(spark, "counted")
    rows = _with_month(spark, folder)
    create_if_absent(spark, path, GREEN_HISTORY)
    months = sorted(r[0] for r in rows.select(PARTITION).distinct().collect())
    written = [(month, append_rows(rows.where(F.col(PARTITION) == month), path, GREEN_HISTORY)) for month in months]
    return spark.createDataFrame(written, "source_month string, rows_written bigint")


LOADED_ROW_COUNT_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month, count(*) AS rows_written FROM green_trips GROUP BY 1
"""
