"""Graphs of locations built from trip flows.

* PageRank over the directed graph of yellow trips, weighted by trip counts
* connected components of locations linked by frequent trips in either direction (both fleets)

Trips are first reduced to one weighted edge per (pickup, drop-off) pair - a partial aggregate
bounded by the number of location pairs - and the iterations run on those edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.operators.graph import connected_components, pagerank
from tripspark.sources.fleets import YELLOW, fleet_trips, standard_trips, yellow_trips

DAMPING = 0.85
MIN_LINK_TRIPS = 20


def flow_edges(trips: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: trips per (pickup, drop-off) pair, self-loops included."""
    return trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def zone_flow_pagerank(trips: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of every location occurring as pickup or drop-off."""
    ranks = pagerank(flow_edges(trips), damping)
    return ranks.select(F.col("node").alias("LocationID"), "rank")


def zone_flow_pagerank_query(spark: SparkSession, folder: str) -> DataFrame:
    trips = standard_trips(yellow_trips(spark, folder), YELLOW, ["PULocationID", "DOLocationID"])
    return zone_flow_pagerank(trips)


def zone_connected_components(trips: DataFrame, min_trips: int = MIN_LINK_TRIPS) -> DataFrame:
    """Components of locations linked when trips between them, both directions, reach ``min_trips``."""
    pairs = trips.select(
        F.least("PULocationID", "DOLocationID").alias("a"), F.greatest("PULocationID", "DOLocationID").alias("b")
    ).where(F.col("a") != F.col("b"))
    links = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_trips)
    nodes = trips.select(F.col("PULocationID").alias("node")).union(trips.select(F.col("DOLocationID").alias("node"))).distinct()
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("LocationID"), "component", "size")


def zone_connected_components_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_connected_components(fleet_trips(spark, folder, ["PULocationID", "DOLocationID"]))


ZONE_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE trips AS (
    SELECT CAST(PULocationID AS BIGINT) AS pu, CAST(DOLocationID AS BIGINT) AS dropoff FROM green_trips
    UNION ALL
    SELECT CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT) FROM yellow_trips
), nodes AS (
    SELECT pu AS node FROM trips UNION SELECT dropoff FROM trips
), links AS (
    SELECT least(pu, dropoff) AS a, greatest(pu, dropoff) AS b FROM trips WHERE pu <> dropoff
    GROUP BY 1, 2 HAVING count(*) >= 20
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(node, comp) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT w.b, r.comp FROM reach r JOIN both_ways w ON w.a = r.node
), comp AS (
    SELECT node, min(comp) AS component FROM reach GROUP BY node
)
SELECT node AS LocationID, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
