"""Carrying the last known value forward along an order, over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.session import materialize, scratch_path


def carry_forward(df: DataFrame, keys: list[str], order: list[str], value: str, out: str, whole_groups: bool = False) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` at or before each row of its group, in ``order``.

    Rows are dealt by ranges of (keys, order), so even one huge group spreads over many tasks. Each
    task fills its own rows; the last values of earlier tasks, one row per task and group, fill what
    is left. The dealt rows are stored first, so that both passes see the same tasks. Keys may be
    null, and nulls of ``order`` come first.

    Set ``whole_groups`` if the keys bound every group to what one task can hold, such as the events of
    one place on one day. Groups then stay whole, which takes one shuffle and stores nothing.
    """
    if whole_groups:
        so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.last(value, ignorenulls=True).over(so_far))
    dealt = df.repartitionByRange(*keys, *order).withColumn("_task", F.spark_partition_id())
    dealt = materialize(dealt, scratch_path(df.sparkSession, "carried"))
    known = F.when(F.col(value).isNotNull(), F.struct(*order))
    lasts = dealt.groupBy("_task", *keys).agg(F.max_by(value, known).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.select(F.struct("_task", *keys).alias("_of"), F.last("_last", ignorenulls=True).over(earlier).alias("_before")).where("_before is not null")
    own = Window.partitionBy("_task", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = dealt.withColumn("_own", F.last(value, ignorenulls=True).over(own))
    joined = filled.join(lasts, F.struct("_task", *keys).eqNullSafe(F.col("_of")), "left")
    return joined.withColumn(out, F.coalesce("_own", "_before")).drop("_task", "_own", "_of", "_before")
