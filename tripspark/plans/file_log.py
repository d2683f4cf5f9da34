"""Reports on the log of published monthly files (``file_arrivals``).

The publication log says which file of which fleet appeared when, with its size and checksum.
A file may be announced twice, republished later with a new checksum (a correction), or arrive
months late. These reports answer which files a month has, which version is current and how
late each file was. The log grows with the number of files, not trips, yet every report is a
plain aggregate or a window over files so it stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.functions.trips import MICROS_PER_DAY, file_month, months_in_range, wall_micros
from tripspark.sources.tables import read_table


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_arrivals")


# --------------------------------------------------------------------------- month resolution

def resolve_month_files(log: DataFrame, fleet: str, first_month: str, last_month: str) -> DataFrame:
    """The distinct published files of each month in ``[first_month, last_month]`` for ``fleet``.

    A file belongs to month M when its name contains ``_M_``. Months without a file give one row
    with a NULL file name and ``present = false``.
    """
    months = months_in_range(first_month, last_month)
    spark = log.sparkSession
    wanted = spark.createDataFrame([(m,) for m in months], "source_month string")
    files = (
        log.where(F.col("fleet") == fleet)
        .select("file_name", F.regexp_extract("file_name", r"_(\d{4}-\d{2})_", 1).alias("source_month"))
        .where(F.col("source_month").isin(months))
        .distinct()
    )
    joined = wanted.join(files, "source_month", "left")
    return joined.select("source_month", "file_name", F.col("file_name").isNotNull().alias("present"))


def resolve_month_files_query(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_month_files(arrivals(spark, folder), "green", "2020-01", "2020-12")


RESOLVE_MONTH_FILES_SQL = """
WITH months AS (
    SELECT strftime(d, '%Y-%m') AS source_month
    FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 MONTH) t(d)
), files AS (
    SELECT DISTINCT file_name, regexp_extract(file_name, '_(\\d{4}-\\d{2})_', 1) AS source_month
    FROM file_arrivals WHERE fleet = 'green'
)
SELECT m.source_month, f.file_name, f.file_name IS NOT NULL AS present
FROM months m LEFT JOIN files f ON f.source_month = m.source_month
"""


# --------------------------------------------------------------------------- versions

def latest_file_versions(log: DataFrame) -> DataFrame:
    """Per file: notices, distinct versions, first and last arrival and the current version.

    The current version is the notice with the latest arrival, ties to the greatest checksum,
    found with one ``max(struct(...))`` aggregate.
    """
    latest = F.max(F.struct("arrived_at", "checksum", "size_bytes"))
    agg = log.groupBy("file_name").agg(
        F.max("fleet").alias("fleet"),
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct("checksum").alias("versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        latest.alias("_cur"),
    )
    return agg.select(
        "file_name", "fleet", "notices", "versions", "first_arrived_at", "last_arrived_at",
        F.col("_cur.checksum").alias("current_checksum"), F.col("_cur.size_bytes").alias("current_size_bytes"),
    )


def latest_file_versions_query(spark: SparkSession, folder: str) -> DataFrame:
    return latest_file_versions(arrivals(spark, folder))


LATEST_FILE_VERSIONS_SQL = """
SELECT file_name, max(fleet) AS fleet, count(*) AS notices, count(DISTINCT checksum) AS versions,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       arg_max(checksum, (arrived_at, checksum)) AS current_checksum,
       arg_max(size_bytes, (arrived_at, checksum)) AS current_size_bytes
FROM file_arrivals GROUP BY 1
"""


# --------------------------------------------------------------------------- arrival lag

def arrival_lag_report(log: DataFrame) -> DataFrame:
    """Per file: days from the end of its month to its first publication, and whether it came
    after a file of a later month of the same fleet."""
    first = log.groupBy("file_name").agg(F.max("fleet").alias("fleet"), F.min("arrived_at").alias("first_arrived_at"))
    first = first.withColumn("source_month", file_month("file_name"))
    month_end = F.add_months(F.to_date(F.concat(F.col("source_month"), F.lit("-01"))), 1).cast("timestamp_ntz")
    lag_days = F.floor((wall_micros("first_arrived_at") - wall_micros(month_end)) / F.lit(MICROS_PER_DAY))
    month_idx = F.year(F.to_date(F.concat(F.col("source_month"), F.lit("-01")))) * 12 + F.month(
        F.to_date(F.concat(F.col("source_month"), F.lit("-01")))
    )
    # The window runs over one row per fleet and month, however many files a month has.
    later = Window.partitionBy("fleet").orderBy("_idx").rangeBetween(1, Window.unboundedFollowing)
    with_idx = first.withColumn("_idx", month_idx)
    months = with_idx.groupBy("fleet", "_idx").agg(F.min("first_arrived_at").alias("_first"))
    months = months.select("fleet", "_idx", F.min("_first").over(later).alias("_later"))
    earliest_later = F.col("_later")
    return with_idx.join(months, ["fleet", "_idx"], "left").select(
        "file_name", "fleet", "source_month", "first_arrived_at",
        lag_days.cast("bigint").alias("lag_days"),
        F.coalesce(earliest_later < F.col("first_arrived_at"), F.lit(False)).alias("out_of_order"),
    )


def arrival_lag_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_lag_report(arrivals(spark, folder))


ARRIVAL_LAG_REPORT_SQL = """
WITH f AS (
    SELECT file_name, max(fleet) AS fleet, min(arrived_at) AS first_arrived_at,
           regexp_extract(file_name, '(\\d{4}-\\d{2})', 1) AS source_month
    FROM file_arrivals GROUP BY file_name
)
SELECT a.file_name, a.fleet, a.source_month, a.first_arrived_at,
       CAST(floor(date_diff('microsecond', CAST(a.source_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH,
                            a.first_arrived_at) / 86400000000.0) AS BIGINT) AS lag_days,
       EXISTS (SELECT 1 FROM f b WHERE b.fleet = a.fleet AND b.source_month > a.source_month
                                   AND b.first_arrived_at < a.first_arrived_at) AS out_of_order
FROM f a
"""
