"""Ranking building blocks: arg-max per group, top-k per group and the global winning group.

All of them aggregate before they rank, so the data that reaches a sort or a window is one row
per group, not one row per trip. Map-side partial aggregation keeps a hot key (one location with
a third of all trips) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.sources.tables import sized_broadcast

# Above this many keys with a missing value, the winning-group search falls back to a full
# grouping instead of broadcasting those keys.
MAX_NULL_KEYS = 1_000_000


def ordered(value: Column, descending: bool = True, nulls: str = "first") -> Column:
    """Sort expression for ``value`` with an explicit NULL placement."""
    if descending:
        return value.desc_nulls_first() if nulls == "first" else value.desc_nulls_last()
    return value.asc_nulls_first() if nulls == "first" else value.asc_nulls_last()


def top_k_per_group(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every partition under ``order_cols``, numbered from 1.

    ``df`` should already be aggregated to one row per ranked item, so each window partition is
    bounded by the number of distinct items (locations, routes), not by trips.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def arg_best(
    df: DataFrame,
    group_cols: list[str],
    keys: list[Column],
    payload: dict[str, Column],
) -> DataFrame:
    """Per group, the payload of the row with the greatest ``keys`` tuple.

    Implemented as ``max(struct(keys..., payload...))``: a single hash aggregate with map-side
    combine, no sort and no window. Callers encode direction and tie-breaks in ``keys`` (negate a
    key to prefer small values; put ``isNull`` first to let NULL win).
    """
    fields = [k.alias(f"_k{i}") for i, k in enumerate(keys)] + [c.alias(n) for n, c in payload.items()]
    best = df.groupBy(*group_cols).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*group_cols, *[F.col(f"_best.{n}").alias(n) for n in payload])
