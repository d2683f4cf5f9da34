"""Loading months of CSV files through a staging table, by column position.

Files are staged with the columns of their own header and then copied as a whole. The first file
defines the history table. A later file that lists two columns the other way round therefore arrives
with them swapped: this is how the original monthly job published its files, and what
``tripspark.loads.monthly``, which goes by name, avoids.

Files with equal headers share a staging table, so the number of Spark jobs depends on how many
different headers there are and not on the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.trips import months_in_range
from tripspark.loads.monthly import file_columns, parsed_by_header
from tripspark.loads.staging import StagingTable, create_like, fits, insert_by_position
from tripspark.sources.monthly_files import list_month_files

REPORT = "source_month string, file_name string, rows_written bigint, status string"


def insert_months(
    spark: SparkSession, source_folder: str, first_month: str, last_month: str, table_path: str, quarantine_path: str, prefix: str = "green_tripdata_"
) -> DataFrame:
    """Copies every file of ``[first_month, last_month]`` into the table; the first by name defines a new table.

    A staged row has its 0-based number in the file (``index``) and the columns of the header. Lines
    that do not parse go to the quarantine table. Returns a row per file, ``loaded`` or, if its columns
    do not fit the table, ``rejected``, and one for each month without a file, ``missing``.
    """
    files = list_month_files(spark, source_folder, prefix, months_in_range(first_month, last_month))
    paths = [path for month in files.values() for path in month]
    report = [(month, None, None, "missing") for month, found in files.items() if not found]
    if paths:
        months = {path.rsplit("/", 1)[-1]: month for month, found in files.items() for path in found}
        parsed, headers = parsed_by_header(spark, paths)
        bad = parsed.where("error is not null").select("file_name", "line_no", "source_month", "error", "line")
        bad.write.mode("append").parquet(quarantine_path)
        good = parsed.where("error is null")
        rows = {r.file_name: r.n for r in good.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
        staging = StagingTable(spark)
        for header, (columns, names) in enumerate(headers):
            staging.replace(good.where(F.col("header") == header).select(F.col("index").cast("bigint"), *file_columns(columns)))
            create_like(spark, table_path, staging.schema)
            target = spark.read.parquet(table_path).schema
            ok = fits(staging.schema, target)
            if ok:
                insert_by_position(staging.read(), table_path, target)
            report += [(months[name], name, rows.get(name, 0) if ok else 0, "loaded" if ok else "rejected") for name in names]
            staging.drop()
    return spark.createDataFrame(report, REPORT)
