"""Monthly files on any Hadoop file system: finding them and reading their lines.

Publishers name files ``<prefix>YYYY-MM_NNN<ext>``: the month is the file's month and ``NNN``
numbers its shards. :func:`list_month_files` finds the files of a month range with one listing;
:func:`read_lines` reads plain or gzip CSV files (the codec follows the suffix) as
``(file_name, line_no, line)`` rows.

Line numbers come without a shuffle or a per-file task: every input split knows its file and
byte offset, lines inside a split keep their order, so a line's number is the number of lines in
earlier splits of the same file plus its position in its own split. Only one small row per split
is aggregated and broadcast back. The files are read once, into the shared folder: later steps need
the lines several times, and a gzip file can't be read in parts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.session import materialize, scratch_path
from tripspark.sources.paths import path_exists

MONTH_IN_NAME = r"_(\d{4}-\d{2})_"
# Upper bound on the number of input splits whose line counts are broadcast back.
MAX_BROADCAST_SPLITS = 1_000_000


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``(path, file_name, source_month)`` of the files matching a glob; empty when none match.

    Uses the binary-file source with only its ``path`` column, so file contents are not read.
    """
    try:
        found = spark.read.format("binaryFile").load(pattern).select("path")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, file_name string, source_month string")
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return found.select("path", name.alias("file_name"), F.regexp_extract(name, MONTH_IN_NAME, 1).alias("source_month"))


def list_month_files(spark: SparkSession, folder: str, prefix: str, months: list[str]) -> dict[str, list[str]]:
    """Paths of the files of each requested month (``<prefix><month>_*``); a month without a
    file maps to an empty list, a folder that does not exist is an error. The listing is one
    driver-side glob over the folder."""
    if not path_exists(spark, folder):
        raise FileNotFoundError(folder)
    files = list_files(spark, f"{folder.rstrip('/')}/{prefix}*").where(F.col("source_month").isin(months))
    by_month: dict[str, list[str]] = {m: [] for m in months}
    for row in files.collect():
        by_month[row.source_month].append(row.path)
    for m in by_month:
        by_month[m].sort()
    return by_month


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the given text files, line 0 first."""
    text = spark.read.text(paths)
    raw = text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    raw = materialize(raw, scratch_path(spark, "raw-lines"))
    splits = raw.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # Every split lies in one input partition and every file has at least one split, so the
    # listing bounds the offsets table without scanning: splits <= files + partitions.
    bound = len(text.inputFiles()) + text.rdd.getNumPartitions()
    offsets = F.broadcast(offsets) if bound <= MAX_BROADCAST_SPLITS else offsets
    numbered = raw.join(offsets, ["_path", "_start"], "inner")
    line_no = F.col("_offset") + F.col("_mid") - F.col("_first")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def file_count(spark: SparkSession, paths: list[str]) -> int:
    """Number of files the paths (or globs) resolve to, from the driver-side listing."""
    return len(spark.read.text(paths).inputFiles())
