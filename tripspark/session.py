"""Session helpers: the shared scratch folder and lineage cuts.

Jobs that must write intermediate tables (loads, streaming checkpoints, iterative graph
algorithms) use the folder the cluster names in ``spark.checkpoint.dir``. That folder is shared
by all executors, so a lost executor never loses data another stage still needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    dir); without either, one on Hadoop's default file system."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return (root or default_root(spark)).rstrip("/")


def default_root(spark: SparkSession) -> str:
    """A folder on Hadoop's default file system, which all executors of a cluster share."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop.FileSystem.get(conf).makeQualified(hadoop.Path(conf.get("hadoop.tmp.dir"), "tripspark")).toString()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``sc.setCheckpointDir`` points at the shared folder so ``checkpoint()`` works."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared folder for one run of one job."""
    return f"{checkpoint_root(spark)}/tripspark-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    Used by iterative jobs whose plans would otherwise grow with every iteration.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (under the shared folder) and return it read back.

    One job, and the returned DataFrame's plan is a plain scan, so iterative jobs can chain it
    without their plans growing. Such tables are read once or twice, so they are packed tightly.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
