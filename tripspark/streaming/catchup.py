"""Incremental catch-up: load each newly published monthly file exactly once.

The stream's checkpoint records which files were read, so a rerun picks up only files that
appeared since, in any month order (a late earlier month is loaded when it shows up). A file
published again under the same name is not read again. History tables stay partitioned by
``source_month``.

* :func:`catchup_parquet` - Parquet files appended through the exactly-once file sink
* :func:`catchup_csv`     - CSV files (plain or gzip): each micro-batch numbers and parses its
                            files by their own headers; good rows go to the history table and
                            unparseable lines to a quarantine table. Batches are written to their
                            own partitions, so a replayed batch overwrites itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripspark.loads.history import PARTITION, YELLOW_HISTORY, conform, history_schema
from tripspark.sources.csv_text import GREEN_CSV_TYPES, parse_lines
from tripspark.sources.paths import remove_own_path
from tripspark.streaming.sinks import FILE_MEMORY, run_available

MONTH_IN_NAME = r"_(\d{4}-\d{2})_"


def tag_file(stream: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``source_month`` from the name of the file each row came from."""
    name = F.col("_metadata.file_name")
    return stream.select("*", name.alias("source_file"), F.regexp_extract(name, MONTH_IN_NAME, 1).alias(PARTITION))


# --------------------------------------------------------------------------- Parquet

def catchup_parquet(
    spark: SparkSession,
    source: str,
    file_schema: StructType,
    target: str,
    checkpoint: str,
    table_schema: StructType = YELLOW_HISTORY,
    files_per_batch: int = 64,
) -> None:
    """Append every not-yet-seen Parquet file of ``source`` to the history table at ``target``."""
    stream = spark.readStream.schema(file_schema).options(**FILE_MEMORY).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    rows = conform(tag_file(stream), table_schema)
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", target).partitionBy(PARTITION)
    run_available(writer, checkpoint)


def rows_per_file(spark: SparkSession, target: str) -> DataFrame:
    """``(file_name, source_month, rows_loaded)`` of a history table written by a stream."""
    t = spark.read.parquet(target)
    return t.groupBy(F.col("source_file").alias("file_name"), PARTITION).agg(F.count(F.lit(1)).alias("rows_loaded"))


# --------------------------------------------------------------------------- CSV

def _number_batch_lines(batch: DataFrame) -> DataFrame:
    """Line numbers of a staged batch per file, from its splits' offsets (see ``read_lines``).

    ``_mid`` was given while the files themselves were read, so it runs on within each split however
    the staged copy is read.
    """
    splits = batch.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = batch.join(offsets, ["_path", "_start"], "inner")
    return numbered.select("file_name", (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("line_no"), "line")


def catchup_csv(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    types: dict[str, str] = GREEN_CSV_TYPES,
    files_per_batch: int = 64,
) -> None:
    """Load every not-yet-seen CSV file of ``source``: good rows to ``target``, bad lines to
    ``quarantine``; both partitioned by ``source_month`` and the micro-batch that wrote them."""
    stream = spark.readStream.options(**FILE_MEMORY).option("maxFilesPerTrigger", files_per_batch).text(source)
    lines = stream.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read once into the shared checkpoint folder so that numbering and
        # both writes see the same rows.
        staged = f"{checkpoint}/staged/batch_id={batch_id}"
        batch.withColumn("_mid", F.monotonically_increasing_id()).write.mode("overwrite").parquet(staged)
        spark.read.parquet(staged).select("file_name").distinct().write.mode("overwrite").parquet(f"{checkpoint}/files/batch_id={batch_id}")
        parsed = parse_lines(_number_batch_lines(spark.read.parquet(staged)), types).withColumn("load_batch", F.lit(batch_id))
        good = parsed.where(F.col("error").isNull()).select(F.col("file_name").alias("source_file"), *types, PARTITION, "load_batch")
        bad = parsed.where(F.col("error").isNotNull()).select("file_name", "line_no", "error", "line", PARTITION, "load_batch")
        for df, path in ((good, target), (bad, quarantine)):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION, "load_batch")
                .parquet(path)
            )
        remove_own_path(spark, staged)

    run_available(lines.writeStream.foreachBatch(load_batch), checkpoint + "/stream")


def files_read(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Names of all files the CSV catch-up has read, header-only files included."""
    return spark.read.parquet(f"{checkpoint}/files").select("file_name").distinct()


QUARANTINE_SCHEMA = "file_name string, line_no bigint, error string, line string, source_month string, load_batch bigint"


def read_loaded(spark: SparkSession, target: str, types: dict[str, str] = GREEN_CSV_TYPES) -> DataFrame:
    """The history table written by :func:`catchup_csv`."""
    schema = StructType(history_schema(types).fields + [StructField("load_batch", LongType())])
    return spark.read.schema(schema).parquet(target)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)


def csv_load_report(spark: SparkSession, target: str, quarantine: str, files: DataFrame) -> DataFrame:
    """``(file_name, source_month, rows_loaded, rows_quarantined)`` for every loaded file."""
    good = read_loaded(spark, target).groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    bad = read_quarantine(spark, quarantine).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    out = files.join(good, "file_name", "left").join(bad, "file_name", "left")
    return out.select(
        "file_name",
        F.regexp_extract("file_name", MONTH_IN_NAME, 1).alias(PARTITION),
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
        F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"),
    )
