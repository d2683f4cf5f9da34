"""Busy spells of pickup locations, kept up to date while trips stream in.

A spell is an unbroken run of pickups, each less than ``minutes`` after the one before. The stream
keeps one interval per location and time slot of that length: its first and last pickup and their
number. Pickups in one slot always belong together, so a late one only changes its own slot's
interval. Intervals are joined into spells when the result is read, so a late pickup can lengthen a
spell or join two, and no state grows with the length of a spell or the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripspark.functions.trips import wall_micros
from tripspark.streaming.sinks import batch_log_writer, latest_per_key, run_available
from tripspark.streaming.trips import PICKUP, trip_stream

GAP_MINUTES = 15


def intervals(trips: DataFrame, minutes: int = GAP_MINUTES) -> DataFrame:
    """``(PULocationID, slot, first, last, trips)`` of a batch or a stream of trips."""
    slot = F.floor(wall_micros(PICKUP) / (minutes * 60_000_000))
    return trips.groupBy(F.col("PULocationID").cast("bigint").alias("PULocationID"), slot.alias("slot")).agg(
        F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"), F.count("*").alias("trips")
    )


def joined_spells(slots: DataFrame, minutes: int = GAP_MINUTES) -> DataFrame:
    """``(PULocationID, started_at, ended_at, trips)``: intervals less than ``minutes`` apart become one spell.

    A task orders at most one row per slot for a location, however many trips it has.
    """
    in_order = Window.partitionBy("PULocationID").orderBy("slot")
    apart = wall_micros("first") - wall_micros(F.lag("last").over(in_order)) >= minutes * 60_000_000
    numbered = slots.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("spell", F.sum("new").over(in_order))
    spells = numbered.groupBy("PULocationID", "spell").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("trips").alias("trips"))
    return spells.drop("spell")


def busy_spells(spark: SparkSession, source: str, schema: StructType, out: str, checkpoint: str) -> DataFrame:
    """Runs the stream over what has arrived in ``source``; returns the spells of all trips so far."""
    rows = intervals(trip_stream(spark, source, schema))
    run_available(rows.writeStream.outputMode("update").foreachBatch(batch_log_writer(out)), checkpoint)
    return joined_spells(latest_per_key(spark, out, ["PULocationID", "slot"]))


BUSY_SPELLS_SQL = """
WITH marked AS (
    SELECT PULocationID, tpep_pickup_datetime AS picked,
           coalesce(picked - lag(picked) OVER (PARTITION BY PULocationID ORDER BY picked) >= INTERVAL 15 MINUTES, true) AS new
    FROM yellow_trips
), numbered AS (
    SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY PULocationID ORDER BY picked ROWS UNBOUNDED PRECEDING) AS spell FROM marked
)
SELECT CAST(PULocationID AS BIGINT) AS PULocationID, min(picked) AS started_at, max(picked) AS ended_at, count(*) AS trips
FROM numbered GROUP BY PULocationID, spell
"""
