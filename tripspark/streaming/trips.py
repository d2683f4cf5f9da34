"""Streaming jobs over trip files arriving in a folder.

Each job reads newly published files as a stream with a fixed schema and keeps its progress in a
checkpoint folder, so it can be stopped and restarted any number of times: files already read
are not read again and state is restored.

* :func:`zone_hourly_counts`   - pickups per location and hour window; late rows update their
                                 old window (no watermark)
* :func:`running_zone_revenue` - running trips and revenue per pickup location
* :func:`late_rows_watermark`  - 15-minute windows finalised behind a one-hour watermark;
                                 rows later than that are dropped, impossible ones kept apart
* :func:`dedupe_stream`        - each distinct row once, however far apart its copies arrive
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripspark.functions.trips import wall_micros, wall_time
from tripspark.sources.monthly_files import MONTH_IN_NAME
from tripspark.streaming.sinks import FILE_MEMORY, batch_log_writer, latest_per_key, run_available

PICKUP = "tpep_pickup_datetime"


FILES_PER_BATCH = 64


def trip_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """New Parquet files of ``folder`` as a stream (at most ``files_per_batch`` per micro-batch),
    with ``source_file`` naming the file each row came from."""
    stream = spark.readStream.schema(schema).options(**FILE_MEMORY).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    return stream.select(F.col("_metadata.file_name").alias("source_file"), *schema.fieldNames())


# --------------------------------------------------------------------------- hourly counts

def zone_hourly_counts(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str) -> DataFrame:
    """Run the hourly count stream over what has arrived; return the current counts.

    Without a watermark every window stays open, so a late row still updates its window.
    """
    stream = trip_stream(spark, source, schema)
    counts = stream.groupBy(F.window(PICKUP, "1 hour").alias("w"), F.col("PULocationID").cast("bigint").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    rows = counts.select(F.col("w.start").alias("window_start"), "PULocationID", "trips")
    run_available(rows.writeStream.outputMode("update").foreachBatch(batch_log_writer(out)), checkpoint)
    return latest_per_key(spark, out, ["window_start", "PULocationID"])


# --------------------------------------------------------------------------- running revenue

def running_zone_revenue(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str) -> DataFrame:
    """Run the running-revenue stream; return trips and revenue per pickup location so far.

    Revenue is kept in whole cents in the state, so it does not depend on batch order.
    """
    stream = trip_stream(spark, source, schema)
    agg = stream.groupBy(F.col("PULocationID").cast("bigint").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(F.round(F.col("total_amount") * 100).cast("long")), F.lit(0)).alias("cents"),
    )
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(out)), checkpoint)
    latest = latest_per_key(spark, out, ["PULocationID"])
    return latest.select("PULocationID", "trips", (F.col("cents") / 100.0).alias("revenue"))


# --------------------------------------------------------------------------- watermark

def late_rows_watermark(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out: str,
    checkpoint: str,
    window: str = "15 minutes",
    delay: str = "1 hour",
) -> DataFrame:
    """Pickups per location and ``window``, each window emitted once when the watermark
    (latest pickup seen minus ``delay``) passes its end; rows behind the watermark are dropped.

    A pickup after the month in its file's name cannot be right. Such rows would push the watermark
    past trips still to come, so they are kept apart, in ``<out>-ahead``, and never move it.
    """
    after_month = F.add_months(F.to_date(F.regexp_extract("source_file", MONTH_IN_NAME, 1), "yyyy-MM"), 1).cast("timestamp_ntz")
    ahead = F.coalesce(F.col(PICKUP) >= after_month, F.lit(False))
    apart = trip_stream(spark, source, schema).where(ahead)
    run_available(apart.writeStream.outputMode("append").format("parquet").option("path", f"{out}-ahead"), f"{checkpoint}-ahead")
    # Watermarks need an instant: read the wall clock as UTC, and turn window bounds back into
    # wall-clock values, so no session time zone can shift a row across a window edge.
    stream = trip_stream(spark, source, schema).where(~ahead).withColumn("_event", F.timestamp_micros(wall_micros(PICKUP)))
    stream = stream.withWatermark("_event", delay)
    counts = stream.groupBy(F.window("_event", window).alias("w"), F.col("PULocationID").cast("bigint").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    rows = counts.select(
        wall_time(F.unix_micros("w.start")).alias("window_start"),
        wall_time(F.unix_micros("w.end")).alias("window_end"),
        "PULocationID",
        "trips",
    )
    run_available(rows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- dedupe

def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a canonical text form of the whole row (NULL and empty text differ; -0.0 is 0.0).

    Deduplicating on the digest keeps 32 bytes per distinct row in the state store instead of
    the whole row.
    """
    canon = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            c = c + F.lit(0.0)
        elif field.dataType.typeName() == "timestamp":
            c = F.unix_micros(c)
        elif field.dataType.typeName() == "timestamp_ntz":
            c = c.cast("string")  # JSON would cut the microseconds
        canon.append(c.alias(field.name))
    return F.sha2(F.to_json(F.struct(*canon)), 256)


def dedupe_stream(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str) -> DataFrame:
    """Emit each distinct row once to an append-only table; return everything emitted so far."""
    stream = trip_stream(spark, source, schema)
    keyed = stream.withColumn("_digest", row_digest(stream))
    distinct = keyed.dropDuplicates(["_digest"]).drop("_digest")
    run_available(distinct.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)
