"""File-system checks through Hadoop's FileSystem API, so they work on any cluster file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this run created itself (staging copies, scratch tables)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
