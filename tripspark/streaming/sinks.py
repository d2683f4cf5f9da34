"""Restart-safe sinks for streaming aggregates.

A stateful aggregation in ``update`` mode emits, per micro-batch, the groups whose value changed.
:func:`batch_log_writer` stores each batch's rows under its own ``batch_id`` folder, overwriting
that folder: when a batch is replayed after a failure it rewrites the same folder, so nothing is
counted twice. :func:`latest_per_key` reads the log back and keeps the newest row per key - the
current value of every group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A file stream forgets files older than the newest one by more than its maxFileAge, a week unless
# set: it would load a republished file again and skip a late one. Monthly files lie further apart.
FILE_MEMORY = {"maxFileAge": "36500d"}


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch idempotently to a batch log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest logged row of every key (one aggregate; no row-level sort)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, wait for it, and return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
