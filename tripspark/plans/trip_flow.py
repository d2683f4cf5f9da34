"""Questions about trips in time: how many are under way at once, and where a cab finds its next fare.

Both sort moments instead of pairing trips. Trips under way are summed per moment and counted over many
tasks (``running_counts``), and a location's pickups are looked at day by day, so neither a busy location
nor a whole fleet has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.trips import MICROS_PER_DAY, date_of, wall_micros
from tripspark.operators.carry import carry_forward
from tripspark.plans.fleet_reports import TRIPS_CTE, running_counts
from tripspark.session import materialize, scratch_path
from tripspark.sources.fleets import fleet_trips

# --------------------------------------------------------------------------- trips under way


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Per fleet and date, the most trips under way at one moment and the first such moment.

    A trip is under way from its pickup up to, but not including, its drop-off; rows that end before
    they begin, or not at all, are left out. Every midnight is a moment of its own, which carries over
    the trips of the days before.
    """
    used = trips.where(F.col("dropoff") > F.col("pickup"))
    change = F.array(F.struct(F.col("pickup").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("dropoff").alias("moment"), F.lit(-1).alias("change")))
    changes = used.select("fleet", F.inline(change)).groupBy("fleet", "moment").agg(F.sum("change").alias("change"))
    changes = materialize(changes, scratch_path(trips.sparkSession, "trip-changes"))
    days = changes.groupBy("fleet").agg(F.explode(F.sequence(F.min(date_of("moment")), F.max(date_of("moment")))).alias("day"))
    midnights = days.select("fleet", F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).cast("long").alias("change"))
    moments = changes.unionByName(midnights).groupBy("fleet", "moment").agg(F.sum("change").alias("change"))
    under_way = running_counts(moments, ["fleet"], "moment", "change").where("_cum > 0")
    first_peak = F.min(F.struct(-F.col("_cum"), "moment")).alias("peak")
    return under_way.groupBy("fleet", date_of("moment").alias("trip_date")).agg(first_peak).select(
        "fleet", "trip_date", (-F.col("peak.col1")).alias("peak_trips"), F.col("peak.moment").alias("peak_at")
    )


def peak_concurrent_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    return peak_concurrent_trips(fleet_trips(spark, folder, ["pickup", "dropoff"]))


PEAK_CONCURRENT_TRIPS_SQL = TRIPS_CTE + """
, changes AS (
    SELECT fleet, pickup AS moment, 1 AS change FROM trips WHERE dropoff > pickup
    UNION ALL
    SELECT fleet, dropoff, -1 FROM trips WHERE dropoff > pickup
), days AS (
    SELECT fleet, unnest(generate_series(min(date_trunc('day', moment)), max(date_trunc('day', moment)), INTERVAL 1 DAY)) AS moment
    FROM changes GROUP BY fleet
), moments AS (
    SELECT fleet, moment, sum(change) AS change
    FROM (SELECT * FROM changes UNION ALL SELECT fleet, moment, 0 FROM days) GROUP BY 1, 2
), levels AS (
    SELECT fleet, moment, sum(change) OVER (PARTITION BY fleet ORDER BY moment) AS level FROM moments
)
SELECT fleet, CAST(moment AS DATE) AS trip_date, CAST(max(level) AS BIGINT) AS peak_trips,
       arg_min(moment, (-level, moment)) AS peak_at
FROM levels WHERE level > 0 GROUP BY 1, 2
"""

# --------------------------------------------------------------------------- next fares

# Trips whose events one task sorts, three for each trip.
TRIPS_SORTED = 300_000


def next_fare_chances(trips: DataFrame, minutes: int = 15) -> DataFrame:
    """Per fleet, location and hour of drop-off: how often a pickup follows there within ``minutes``.

    A pickup follows a drop-off if it begins in the same location at that moment or less than
    ``minutes`` later. No pair is ever made: the pickups from the drop-off on, less those from the end
    of its ``minutes`` on, are the ones that follow. So a drop-off needs only pickups soon after it, and
    each location's days are looked at one by one, with the first pickups of the days after.
    """
    span = minutes * 60_000_000

    def day(moment: Column) -> Column:
        return moment - F.pmod(moment, F.lit(MICROS_PER_DAY))

    begun = trips.dropna(subset=["fleet", "PULocationID", "pickup"]).select("fleet", F.col("PULocationID").alias("LocationID"), wall_micros("pickup").alias("moment"))
    days = F.sequence(day(F.col("moment") - span), day(F.col("moment")), F.lit(MICROS_PER_DAY))
    pickups = begun.select("fleet", "LocationID", F.explode(days).alias("day"), (-F.col("moment")).alias("latest"))

    dropoffs = trips.where(F.col("dropoff") > F.col("pickup")).select("fleet", F.col("DOLocationID").alias("LocationID"), wall_micros("dropoff").alias("ended"))
    # Pickups from the drop-off on count for it, those from the end of its minutes on against it.
    edges = F.array(F.struct((-F.col("ended")).alias("latest"), F.lit(1).alias("edge")), F.struct((-F.col("ended") - span).alias("latest"), F.lit(-1).alias("edge")))
    probes = dropoffs.select("fleet", "LocationID", day(F.col("ended")).alias("day"), F.inline(edges))

    # A task's share stays the same however many trips there are. Events are narrow and pack well, so a share set by shuffled bytes would be too much to sort in memory.
    tasks = -(-trips.count() // TRIPS_SORTED) or 1
    keys = ["fleet", "LocationID", "day"]
    events = pickups.unionByName(probes, allowMissingColumns=True).repartition(tasks, *keys)
    # Latest first, and at equal moments the pickups first, as they have no edge.
    begins = F.col("edge").isNull()
    carried = carry_forward(events.withColumn("pickup", F.when(begins, -F.col("latest"))), keys, ["latest", "edge"], "pickup", "next", whole_groups=True)
    found = running_counts(carried.withColumn("n", begins.cast("long")), keys, "latest", "n", whole_groups=True).where("edge is not null")

    dropped = F.col("edge") == 1
    wait = F.col("next") + F.col("latest")
    wait = F.when(dropped & (wait < span), wait)
    ended = F.when(dropped, -F.col("latest")).otherwise(-F.col("latest") - span)
    hour = (F.pmod(ended, F.lit(MICROS_PER_DAY)) / 3_600_000_000).cast("int")
    return found.groupBy("fleet", "LocationID", hour.alias("hour")).agg(
        F.count_if(dropped).alias("dropoffs"), F.count(wait).alias("followed"), F.sum(F.col("edge") * F.col("_cum")).alias("pickups"),
        (F.sum(wait) / F.nullif(F.count(wait), F.lit(0)) / 60_000_000).alias("wait_minutes"),
    )


def next_fare_chances_query(spark: SparkSession, folder: str) -> DataFrame:
    return next_fare_chances(fleet_trips(spark, folder, ["pickup", "dropoff", "PULocationID", "DOLocationID"]))


NEXT_FARE_CHANCES_SQL = TRIPS_CTE + """
, ended AS (
    SELECT row_number() OVER () AS id, fleet, DOLocationID AS LocationID, dropoff FROM trips WHERE dropoff > pickup
), waits AS (
    SELECT e.id, count(t.pickup) AS followers, min(date_diff('microsecond', e.dropoff, t.pickup)) AS wait
    FROM ended e LEFT JOIN trips t ON t.fleet = e.fleet AND t.PULocationID = e.LocationID
        AND t.pickup >= e.dropoff AND t.pickup < e.dropoff + INTERVAL 15 MINUTES
    GROUP BY e.id
)
SELECT fleet, LocationID, CAST(hour(dropoff) AS INTEGER) AS hour, count(*) AS dropoffs,
       count(*) FILTER (WHERE followers > 0) AS followed, CAST(sum(followers) AS BIGINT) AS pickups,
       avg(wait) / 60000000.0 AS wait_minutes
FROM ended JOIN waits USING (id) GROUP BY 1, 2, 3
"""
