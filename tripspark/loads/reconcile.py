"""Checking a loaded history against the rows it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.loads.history import PARTITION


def reconcile(published: DataFrame, history: DataFrame, differences: str) -> DataFrame:
    """Compares two tables of the same columns row by row, repeats included.

    Equal rows, nulls included, are counted on both sides; what one side has more of is missing from or
    extra in the history, and is stored in ``differences`` with ``difference`` and the number of rows. Returns
    ``(source_month, published_rows, history_rows, missing_rows, extra_rows)``.
    """
    columns = published.columns
    sides = published.withColumns({"_published": F.lit(1), "_loaded": F.lit(0)}).unionByName(history.select(*columns).withColumns({"_published": F.lit(0), "_loaded": F.lit(1)}))
    counted = sides.groupBy(*columns).agg(F.sum("_published").alias("_published"), F.sum("_loaded").alias("_loaded"))
    more = F.col("_published") - F.col("_loaded")
    different = counted.where(more != 0).select(*columns, F.when(more > 0, "missing").otherwise("extra").alias("difference"), F.abs(more).alias("rows"))
    different.write.parquet(differences)
    found = different.sparkSession.read.schema(different.schema).parquet(differences)
    missing = found.groupBy(F.col(PARTITION).alias("_month")).agg(*(F.sum(F.when(F.col("difference") == d, F.col("rows")).otherwise(0)).alias(f"{d}_rows") for d in ("missing", "extra")))
    totals = sides.groupBy(PARTITION).agg(F.sum("_published").alias("published_rows"), F.sum("_loaded").alias("history_rows"))
    joined = totals.join(missing, F.col(PARTITION).eqNullSafe(F.col("_month")), "left")
    return joined.select(PARTITION, "published_rows", "history_rows", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("missing_rows", "extra_rows")))
