"""The two fleets and a common projection of their trip tables.

Green and yellow trips carry the same facts under slightly different names and types
(``lpep_`` versus ``tpep_`` timestamps, 64- versus 32-bit location ids). Most reports treat both
fleets alike, so :func:`fleet_trips` projects each table onto common names and unions them with a
``fleet`` column. Only the requested columns are selected, so each Parquet scan reads just those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.sources.tables import read_table


@dataclass(frozen=True)
class Fleet:
    """Where a fleet's trips live and what its timestamp columns are called."""

    name: str
    table: str
    pickup: str
    dropoff: str


GREEN = Fleet("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime")
YELLOW = Fleet("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")
FLEETS = (GREEN, YELLOW)

# Columns stored as 32-bit in one fleet and 64-bit in the other; reports use 64-bit.
_WIDENED = {"VendorID", "PULocationID", "DOLocationID"}

# Fare components that exist in only one fleet; the other reads them as NULL.
_FLEET_ONLY = {"ehail_fee": "green", "Airport_fee": "yellow", "trip_type": "green"}


def read_fleet(spark: SparkSession, folder: str, fleet: Fleet) -> DataFrame:
    """The raw trip table of one fleet."""
    return read_table(spark, folder, fleet.table)


def _column(df: DataFrame, fleet: Fleet, name: str) -> Column:
    if name == "pickup":
        return F.col(fleet.pickup).alias("pickup")
    if name == "dropoff":
        return F.col(fleet.dropoff).alias("dropoff")
    if name in _FLEET_ONLY and _FLEET_ONLY[name] != fleet.name:
        return F.lit(None).cast("double" if name != "trip_type" else "bigint").alias(name)
    if name in _WIDENED:
        return F.col(name).cast("bigint").alias(name)
    return F.col(name)


def standard_trips(df: DataFrame, fleet: Fleet, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Project one fleet's trips onto ``fleet`` plus the common ``columns``.

    ``pickup`` and ``dropoff`` name the fleet's timestamp columns; location and vendor ids are
    widened to bigint.
    """
    return df.select(F.lit(fleet.name).alias("fleet"), *[_column(df, fleet, c) for c in columns])


def fleet_trips(
    spark: SparkSession,
    folder: str,
    columns: list[str] | tuple[str, ...],
    fleets: tuple[Fleet, ...] = FLEETS,
) -> DataFrame:
    """Union of the fleets' trips with a ``fleet`` column and the common ``columns``."""
    parts = [standard_trips(read_fleet(spark, folder, f), f, columns) for f in fleets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def green_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_fleet(spark, folder, GREEN)


def yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_fleet(spark, folder, YELLOW)
