"""Which published version of a file each load into the history took, and when that became outdated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.functions.trips import wall_micros
from tripspark.operators.carry import carry_forward
from tripspark.sources.tables import read_table


def audit_loaded_versions(loads: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per distinct load: the version published at that moment, a status, and when another one followed.

    Loads and versions are put in one order of time per file. Going forward, each load meets the last
    version before it; going backward, the first one after it. Of versions published at one moment the
    one with the greatest checksum is the last. ``status`` is ``current``, ``outdated`` if the load took another
    version that was known by then, or ``unknown``.
    """
    versions = arrivals.select("file_name", "arrived_at", "checksum").distinct()
    # A file is published a few times only, so one task can number its versions.
    in_order = Window.partitionBy("file_name").orderBy("arrived_at", "checksum")
    change = F.coalesce(F.col("checksum") != F.lag("checksum").over(in_order), F.lit(True))
    runs = versions.withColumns({"place": F.row_number().over(in_order), "changed_at": F.when(change, F.col("arrived_at"))})
    next_change = F.first("changed_at", ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    version = F.struct("arrived_at", "checksum", next_change.alias("replaced_at")).alias("version")
    runs = runs.select("file_name", wall_micros("arrived_at").alias("at"), F.lit(0).alias("load_last"), "place", version)

    distinct = loads.select("file_name", "fleet", "loaded_at", "checksum").distinct()
    taken = distinct.select("file_name", wall_micros("loaded_at").alias("at"), F.lit(1).alias("load_last"), F.lit(0).alias("place"), F.struct("fleet", "loaded_at", "checksum").alias("load"))
    events = runs.unionByName(taken, allowMissingColumns=True)
    forward = carry_forward(events, ["file_name"], ["at", "load_last", "place"], "version", "published").drop("version")
    # Backwards a load comes before the versions of its own moment, so it meets only later ones.
    backward = forward.where("load is not null").unionByName(runs, allowMissingColumns=True)
    backward = backward.select("*", (-F.col("at")).alias("back"), (1 - F.col("load_last")).alias("load_first"), (-F.col("place")).alias("back_place"))
    met = carry_forward(backward, ["file_name"], ["back", "load_first", "back_place"], "version", "next").where("load is not null")

    known = versions.groupBy("file_name", "checksum").agg(F.min("arrived_at").alias("known_from"))
    met = met.select("file_name", "load.*", "published", "next").join(known, ["file_name", "checksum"], "left")
    status = F.when(F.col("checksum") == F.col("published.checksum"), "current").when(F.col("known_from") <= F.col("loaded_at"), "outdated").otherwise("unknown")
    outdated = F.when(F.col("next.checksum") != F.col("checksum"), F.col("next.arrived_at")).otherwise(F.col("next.replaced_at"))
    return met.select(
        "file_name", "fleet", "loaded_at", "checksum", F.col("published.checksum").alias("published_checksum"),
        F.col("published.arrived_at").alias("published_at"), status.alias("status"), outdated.alias("outdated_at"),
    )


def audit_loaded_versions_query(spark: SparkSession, folder: str) -> DataFrame:
    return audit_loaded_versions(read_table(spark, folder, "history_loads"), read_table(spark, folder, "file_arrivals"))


AUDIT_LOADED_VERSIONS_SQL = """
WITH loads AS (SELECT DISTINCT file_name, fleet, loaded_at, checksum FROM history_loads),
published AS (
    SELECT l.*, arg_max(a.checksum, (a.arrived_at, a.checksum)) AS published_checksum, max(a.arrived_at) AS published_at
    FROM loads l LEFT JOIN file_arrivals a ON a.file_name = l.file_name AND a.arrived_at <= l.loaded_at
    GROUP BY ALL
)
SELECT *,
       CASE WHEN checksum = published_checksum THEN 'current'
            WHEN EXISTS (SELECT 1 FROM file_arrivals a WHERE a.file_name = p.file_name AND a.checksum = p.checksum AND a.arrived_at <= p.loaded_at) THEN 'outdated'
            ELSE 'unknown' END AS status,
       (SELECT min(arrived_at) FROM file_arrivals a WHERE a.file_name = p.file_name AND a.arrived_at > p.loaded_at AND a.checksum <> p.checksum) AS outdated_at
FROM published p
"""
