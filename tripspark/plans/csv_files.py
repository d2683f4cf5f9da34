"""Queries over the raw text of the green monthly CSV files (``green_csv_lines``).

* parse    - every data line typed by its file's header; good rows and quarantined lines
* schema   - the type a loader without a given schema would infer, per file and column
* ordinals - each data row's 0-based position in its file, as the loaders' ``index`` column
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.session import materialize, scratch_path
from tripspark.sources.csv_text import infer_schema, number_rows, parse_lines, parsed_columns
from tripspark.sources.tables import read_table


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "green_csv_lines")


def store_parsed(parsed: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Write good rows to a typed table and error lines, with their raw text, to a quarantine
    table; both partitioned by ``source_month``. The lines are parsed once, into the shared folder."""
    parsed = materialize(parsed, scratch_path(parsed.sparkSession, "parsed-lines"))
    good, bad = typed_rows(parsed), quarantined(parsed)
    good.write.mode("overwrite").partitionBy("source_month").parquet(typed_path)
    bad.write.mode("overwrite").partitionBy("source_month").parquet(quarantine_path)


def typed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).drop("error", "line")


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("file_name", "line_no", "source_month", "error", "line")


def parse_green_csv_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all raw lines, store the typed and quarantine tables, and return both as one result."""
    parsed = parse_lines(csv_lines(spark, folder))
    base = scratch_path(spark, "parsed")
    typed_path, quarantine_path = f"{base}/typed", f"{base}/quarantine"
    store_parsed(parsed, typed_path, quarantine_path)
    # With given schemas, a table without rows reads as empty.
    typed = spark.read.schema(typed_rows(parsed).schema).parquet(typed_path).withColumn("error", F.lit(None).cast("string"))
    bad = spark.read.schema(quarantined(parsed).schema).parquet(quarantine_path).drop("line")
    return typed.unionByName(bad, allowMissingColumns=True).select(*parsed_columns())


def infer_csv_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    return infer_schema(csv_lines(spark, folder))


def number_file_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return number_rows(csv_lines(spark, folder))


NUMBER_FILE_ROWS_SQL = """
SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS index
FROM green_csv_lines
WHERE line_no >= 1 AND regexp_replace(line, '\\r$', '') <> ''
"""
