"""Relational database sink for history tables, through Spark's JDBC data source.

Modes follow the monthly loaders: ``replace`` drops and recreates the table from the incoming
columns, ``append`` adds rows, ``ignore`` creates an empty table only when none exists and
otherwise leaves it (rows and schema) untouched. Rows are written in parallel by the
DataFrame's partitions, ``batch_size`` rows per insert batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_MODES = {"replace": "overwrite", "append": "append", "ignore": "ignore"}


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "replace",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> int:
    """Write ``df`` to ``table`` at ``url``; returns the rows sent (counted during the write)."""
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {sorted(_MODES)}")
    obs = Observation(f"jdbc_{table}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode(_MODES[mode]).option("batchsize", batch_size)
    if partitions is not None:
        writer = writer.option("numPartitions", partitions)
    if mode == "ignore":
        # Only the table definition matters when it is absent; no rows are sent.
        out = df.limit(0)
        out.write.mode("ignore").jdbc(url, table, properties=properties or {})
        return 0
    writer.jdbc(url, table, properties=properties or {})
    return int(obs.get.get("rows", 0))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The database table read back; ``timestamp`` columns come back without a zone."""
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    return spark.read.jdbc(url, table, properties=props)
