"""Full refresh: replace one table per source file.

Given a mapping from table name to source, each table is dropped and recreated with its file's own
columns and rows. Trip files are parsed like the monthly loads (own header, typed timestamps and numbers);
a trip file with a line that does not parse leaves its table as it was. Lookup files are read
with their header and a declared schema. Tables are Parquet folders under a warehouse folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripspark.loads.monthly import file_columns, parsed_by_file
from tripspark.session import materialize, scratch_path
from tripspark.sources.paths import remove_own_path

# Declared schema of the zone lookup CSV.
ZONES_CSV_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"


@dataclass(frozen=True)
class Source:
    """One source file: ``kind`` is ``'trips'`` (a monthly trip CSV, plain or gzip) or
    ``'lookup'`` (a CSV with a header read with ``schema``)."""

    path: str
    kind: str = "trips"
    schema: str | StructType | None = None


def read_lookup_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A lookup CSV: header, declared types, values kept with their blanks, empty field NULL."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def _write_table(df: DataFrame, path: str) -> int:
    """Replaces a table; the rows are complete in a staging folder before the old ones go."""
    obs = Observation("refresh")
    staged = scratch_path(df.sparkSession, "refresh")
    materialize(df.observe(obs, F.count(F.lit(1)).alias("rows")), staged).write.mode("overwrite").parquet(path)
    remove_own_path(df.sparkSession, staged)
    return int(obs.get.get("rows", 0))


def refresh_tables(spark: SparkSession, mapping: dict[str, Source], warehouse: str) -> DataFrame:
    """Replace every mapped table from its source; returns ``(table_name, rows_loaded, status)``.

    A failed table reports NULL rows and status ``failed`` and keeps its previous contents; the
    other tables still load.
    """
    trip_tables = {t: s for t, s in mapping.items() if s.kind == "trips"}
    # All trip files are parsed once; only tables whose file fully parses are replaced.
    parsed = None
    bad_files: set[str] = set()
    if trip_tables:
        paths = [s.path for s in trip_tables.values()]
        parsed, headers = parsed_by_file(spark, paths)
        errors = parsed.where(F.col("error").isNotNull()).select("file_name").distinct()
        bad_files = {r.file_name for r in errors.collect()}
    report = []
    for table, source in mapping.items():
        path = f"{warehouse.rstrip('/')}/{table}"
        file_name = source.path.rstrip("/").rsplit("/", 1)[-1]
        if source.kind == "lookup":
            try:
                rows = _write_table(read_lookup_csv(spark, source.path, source.schema or ZONES_CSV_SCHEMA), path)
                report.append((table, rows, "loaded"))
            except (PySparkException, Py4JJavaError):  # unreadable or malformed; the other tables go on
                report.append((table, None, "failed"))
        elif file_name in bad_files or file_name not in headers:
            report.append((table, None, "failed"))
        else:
            of_file = parsed.where(F.col("file_name") == file_name).select(*file_columns(headers[file_name]))
            rows = _write_table(of_file, path)
            report.append((table, rows, "loaded"))
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, status string")
