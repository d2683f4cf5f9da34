"""How many cab rides each route needs if trips that start within minutes of each other share a cab.

The fewest rides come from filling one after the other in order of pickup. That order is kept over
many tasks: trips are dealt by ranges of (route, pickup), and each task sums up its part of a route
for every way in which a ride begun before it may reach into it. A ride has few seats, so there are
few such ways, and a busy route needs one short summary per task instead of one task for all trips.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.trips import wall_micros
from tripspark.session import materialize, scratch_path
from tripspark.sources.fleets import FLEETS, read_fleet, standard_trips

ROUTE = ("fleet", "PULocationID", "DOLocationID")
STRETCHES = "fleet string, PULocationID bigint, DOLocationID bigint, trips bigint, first array<bigint>, rides array<bigint>, begun array<bigint>, taken array<bigint>"


class Stretch:
    """A task's part of one route, in order of pickup.

    Position ``k`` of ``rides``, ``begun`` and ``taken`` tells how many rides begin here, when the last of
    them began and how many trips it has, if the first ``k`` trips belong to a ride begun earlier.
    """

    def __init__(self, window: int, seats: int):
        self.window, self.seats = window, seats
        self.trips, self.first = 0, []
        self.rides, self.begun, self.taken = [0] * seats, [0] * seats, [0] * seats

    def add(self, pickup: int) -> None:
        if self.trips < self.seats - 1:
            self.first.append(pickup)
        for k in range(min(self.trips + 1, self.seats)):
            if self.rides[k] and self.taken[k] < self.seats and pickup < self.begun[k] + self.window:
                self.taken[k] += 1
            else:
                self.rides[k] += 1
                self.begun[k], self.taken[k] = pickup, 1
        self.trips += 1


def stretches(window: int, seats: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums up sorted ``(route, pickup)`` rows as one ``Stretch`` per route; only the last one stays open between batches."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        route, stretch = None, None
        for batch in batches:
            done = []
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            for key, trips in groupby(rows, itemgetter(0, 1, 2)):
                if key != route:
                    if stretch:
                        done.append((route, stretch))
                    route, stretch = key, Stretch(window, seats)
                for trip in trips:
                    stretch.add(trip[3])
            yield _rows(done)
        if stretch:
            yield _rows([(route, stretch)])

    return summed


def _rows(done: list[tuple[tuple, Stretch]]) -> pa.RecordBatch:
    longs = pa.list_(pa.int64())
    kinds = {"fleet": pa.string(), "PULocationID": pa.int64(), "DOLocationID": pa.int64(), "trips": pa.int64(), "first": longs, "rides": longs, "begun": longs, "taken": longs}
    values = [(*route, s.trips, s.first, s.rides, s.begun, s.taken) for route, s in done]
    return pa.RecordBatch.from_arrays([pa.array([v[i] for v in values], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def _joined(parts: Column, window: int, seats: int) -> Column:
    """The rides of a whole route from its stretches in order of time."""

    def follow(ride: Column, part: Column) -> Column:
        fitting = F.size(F.filter(part["first"], lambda pickup: pickup < ride["begun"] + window))
        k = F.least(fitting, (seats - ride["taken"]).cast("int"))
        rides = F.get(part["rides"], k)
        # Without a new ride, all trips of the stretch belong to the one begun before it.
        begun = F.when(rides > 0, F.get(part["begun"], k)).otherwise(ride["begun"])
        taken = F.when(rides > 0, F.get(part["taken"], k)).otherwise(ride["taken"] + part["trips"])
        return F.struct((ride["rides"] + rides).alias("rides"), begun.alias("begun"), taken.alias("taken"))

    none = F.struct(F.lit(0).cast("bigint").alias("rides"), F.lit(0).cast("bigint").alias("begun"), F.lit(seats).cast("bigint").alias("taken"))
    return F.aggregate(parts, none, follow, lambda ride: ride["rides"])


def shared_ride_savings(trips: DataFrame, window: timedelta = timedelta(minutes=5), max_trips: int = 3) -> DataFrame:
    """Per route (fleet, pickup and drop-off location): its trips, and the fewest rides that carry them all.

    ``trips`` has one row per trip, with a ``pickup`` time. Trips share a ride if they have the same route
    and the last begins less than ``window`` after the first; a ride carries up to ``max_trips`` trips.
    """
    micros = window // timedelta(microseconds=1)
    pickups = trips.select(*ROUTE, wall_micros("pickup").alias("moment"))
    # Read twice, to find the ranges and to deal by them. Stored first, so that ``trips`` and its shuffles are not.
    pickups = materialize(pickups, scratch_path(trips.sparkSession, "pickups"))
    dealt = pickups.repartitionByRange(*ROUTE, "moment").sortWithinPartitions(*ROUTE, "moment")
    parts = dealt.mapInArrow(stretches(micros, max_trips), STRETCHES)
    # Stretches do not overlap in time, so the beginning of any of their rides puts them in order.
    part = F.struct("begun", "trips", "first", "rides", "taken")
    return parts.groupBy(*ROUTE).agg(
        F.sum("trips").alias("trips"), _joined(F.array_sort(F.collect_list(part)), micros, max_trips).alias("rides")
    )


def shared_ride_savings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rides that trips starting within six hours could share, exact repeats of a row being one trip."""
    green, yellow = (standard_trips(read_fleet(spark, folder, f).distinct(), f, ["PULocationID", "DOLocationID", "pickup"]) for f in FLEETS)
    return shared_ride_savings(green.unionByName(yellow), timedelta(hours=6))


SHARED_RIDE_SAVINGS_SQL = """
WITH RECURSIVE trips AS (
    SELECT 'green' AS fleet, CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
           lpep_pickup_datetime AS pickup FROM (SELECT DISTINCT * FROM green_trips)
    UNION ALL
    SELECT 'yellow', CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), tpep_pickup_datetime
    FROM (SELECT DISTINCT * FROM yellow_trips)
), numbered AS (
    SELECT fleet, PULocationID, DOLocationID, row_number() OVER (route ORDER BY pickup) AS i,
           count(*) OVER (route ORDER BY pickup RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 21599999999 MICROSECONDS FOLLOWING) AS fitting
    FROM trips WINDOW route AS (PARTITION BY fleet, PULocationID, DOLocationID)
), rides AS (
    SELECT fleet, PULocationID, DOLocationID, i, least(i + 2, fitting) AS last FROM numbered WHERE i = 1
    UNION ALL
    SELECT n.fleet, n.PULocationID, n.DOLocationID, n.i, least(n.i + 2, n.fitting)
    FROM rides r JOIN numbered n ON n.fleet = r.fleet AND n.PULocationID = r.PULocationID AND n.DOLocationID = r.DOLocationID AND n.i = r.last + 1
)
SELECT fleet, PULocationID, DOLocationID, max(last) AS trips, count(*) AS rides FROM rides GROUP BY 1, 2, 3
"""
