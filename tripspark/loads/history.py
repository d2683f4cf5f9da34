"""History tables: Parquet folders partitioned by ``source_month``.

A history table holds every row of every loaded monthly file, tagged with the file's month
(``source_month``) and name (``source_file``). Rows picked up in another month stay under their
file's month, so reloading one file never touches another month's rows.

Operations:

* :func:`create_if_absent` - create an empty table; an existing one is left untouched
* :func:`conform`          - align a DataFrame to the table's columns by name
* :func:`replace_months`   - overwrite exactly the given months (an empty month is cleared)
* :func:`append_rows`      - add rows, keeping whatever the months already hold
* :func:`rows_per_month`   - row counts per month read back from the table
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripspark.sources.csv_text import GREEN_CSV_TYPES

PARTITION = "source_month"

# Columns of a yellow monthly Parquet file, ids widened to 64 bits for the history table.
YELLOW_FILE_TYPES: dict[str, str] = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "Airport_fee": "double",
}


_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
}


def history_schema(file_types: dict[str, str]) -> StructType:
    """``source_file``, the file's typed columns, then the ``source_month`` partition column."""
    fields = [StructField("source_file", StringType())]
    fields += [StructField(n, _TYPES[t]) for n, t in file_types.items()]
    fields.append(StructField(PARTITION, StringType()))
    return StructType(fields)


GREEN_HISTORY = history_schema(GREEN_CSV_TYPES)
YELLOW_HISTORY = history_schema(YELLOW_FILE_TYPES)


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table at ``path``; an existing table keeps its rows and schema."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(PARTITION).parquet(path)


def read_history(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table with its declared schema (``source_month`` stays text)."""
    return spark.read.schema(schema).parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the table's columns by name, casting to the table's types.

    A column the table lacks is an error; a table column missing from ``df`` is NULL. Decimal
    values headed for an integer column are rounded half to even first, never truncated.
    """
    unknown = [c for c in df.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in the table: {', '.join(sorted(unknown))}")
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source_type = df.schema[field.name].dataType.typeName()
        c = F.col(field.name)
        if field.dataType.typeName() in ("long", "integer") and source_type in ("double", "float", "decimal"):
            c = F.bround(c, 0)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def replace_months(df: DataFrame, path: str, months: list[str], months_with_rows: set[str], schema: StructType) -> None:
    """Make ``months`` of the table hold exactly the rows of ``df``; other months are untouched.

    ``months_with_rows`` are the months ``df`` has rows for (known to the caller from its
    validation pass). They are written in one job with dynamic partition overwrite; a listed
    month without rows is cleared by overwriting its partition folder with no rows.
    """
    spark = df.sparkSession
    present = set(months_with_rows)
    if present - set(months):
        raise ValueError(f"rows for months not being replaced: {sorted(present - set(months))}")
    if present:
        (
            conform(df, schema)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(path)
        )
    data_schema = StructType([f for f in schema.fields if f.name != PARTITION])
    for month in sorted(set(months) - present):
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{PARTITION}={month}")


def replace_month(df: DataFrame, path: str, month: str, schema: StructType) -> int:
    """Overwrite one month's partition folder with ``df`` (cleared when empty); returns rows written."""
    data_schema = StructType([f for f in schema.fields if f.name != PARTITION])
    obs = Observation(f"rows_{month}")
    rows = conform(df, schema).drop(PARTITION).observe(obs, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("overwrite").parquet(f"{path}/{PARTITION}={month}")
    written = obs.get.get("rows", 0)
    if written == 0:
        df.sparkSession.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{PARTITION}={month}")
    return int(written)


def append_rows(df: DataFrame, path: str, schema: StructType) -> int:
    """Append ``df`` to the table by column name; returns rows written (counted during the write)."""
    obs = Observation("appended")
    conform(df, schema).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(PARTITION).parquet(path)
    return int(obs.get.get("rows", 0))


def rows_per_month(spark: SparkSession, path: str, schema: StructType, months: list[str] | None = None) -> DataFrame:
    """``(source_month, rows)`` counted from the table; a month filter prunes partitions."""
    t = read_history(spark, path, schema)
    if months is not None:
        t = t.where(F.col(PARTITION).isin(months))
    return t.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("rows"))
