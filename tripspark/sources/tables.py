"""Reading the stored tables of a warehouse folder.

A warehouse folder holds one Parquet table per name (``<folder>/<name>.parquet``). Reads are lazy,
so filters and column selections of the queries reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest zone lookup we are willing to broadcast; the real lookup has a few hundred rows.
MAX_BROADCAST_ZONES = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup (LocationID, Borough, Zone, service_zone)."""
    return read_table(spark, folder, "taxi_zones")


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ZONES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger input is returned unmarked, so the
    join falls back to a shuffle join chosen by the optimizer.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def zone_lookup(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The zone lookup projected to ``LocationID`` plus ``columns``, broadcast when small."""
    z = zones(spark, folder).select("LocationID", *columns)
    return sized_broadcast(z)
