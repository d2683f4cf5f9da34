"""Staging tables, and copying them into another table by column position.

A staging table takes the columns of whatever is loaded into it. Copying goes by position, as
``INSERT INTO ... SELECT *`` does: the nth column fills the nth, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripspark.session import scratch_path
from tripspark.sources.paths import path_exists, remove_own_path


def _written(df: DataFrame, path: str, mode: str) -> int:
    seen = Observation("written")
    df.observe(seen, F.count("*").alias("rows")).write.mode(mode).parquet(path)
    return int(seen.get.get("rows", 0))


class StagingTable:
    """A table of its own in the shared folder, made anew by each ``replace``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = scratch_path(spark, "staging")

    def replace(self, df: DataFrame) -> int:
        """Recreates the table with the columns and rows of ``df``; returns the rows written."""
        self.schema = df.schema
        return _written(df, self.path, "overwrite")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def drop(self) -> None:
        """Removes the table; a missing one is an error."""
        if not path_exists(self.spark, self.path):
            raise FileNotFoundError(f"staging table {self.path} does not exist")
        remove_own_path(self.spark, self.path)


def create_like(spark: SparkSession, path: str, schema: StructType) -> None:
    """Creates an empty table with the given columns; an existing one stays as it is."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def fits(source: StructType, target: StructType) -> bool:
    """Whether both have as many columns, of the same types in the same order."""
    return [f.dataType for f in source] == [f.dataType for f in target]


def insert_by_position(rows: DataFrame, path: str, target: StructType) -> int:
    """Appends ``rows`` to the table at ``path`` by position; returns the rows written.

    Rows with another number of columns, or another type in some place, are an error and add nothing.
    """
    if not fits(rows.schema, target):
        raise ValueError(f"columns {rows.schema.simpleString()} do not fit {target.simpleString()}")
    return _written(rows.toDF(*target.fieldNames()), path, "append")
