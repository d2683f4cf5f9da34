"""Comparing the members of groups in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tripspark.session import materialize

TILE_KEYS = ("tile_row", "tile_column")
Compare = Callable[[pd.DataFrame, np.ndarray], tuple[np.ndarray, np.ndarray]]


def in_tiles(df: DataFrame, id_col: str, size: int) -> DataFrame:
    """Adds ``part``, ``tile_row`` and ``tile_column``; group by the keys and ``TILE_KEYS`` to compare members.

    Column ``n`` of ``df`` has the number of rows in the row's group and is dropped.
    A group of up to ``size`` rows is one tile. A larger one is dealt into parts by ``id_col``, and
    every two parts meet in one tile (of about ``2 * size`` rows at most), as does each part with
    itself. So no task holds a whole large group and every pair of rows meets in exactly one tile.
    """
    dealt = df.withColumn("parts", parts_of("n", size)).withColumn("part", F.pmod(F.xxhash64(id_col), F.col("parts")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.withColumns({"tile_row": F.least("part", "other"), "tile_column": F.greatest("part", "other")}).drop("n", "parts", "other")


def parts_of(n: str, size: int) -> Column:
    """How many parts a group of ``n`` rows is dealt into, which is also the number of tiles each of its rows is in."""
    return F.ceil(F.col(n) / size)


def tile_batches(tiled: DataFrame, keys: list[str], rows: int, per_batch: int) -> GroupedData:
    """Groups whole tiles into batches of about ``per_batch`` rows, for tables of many small groups.

    ``rows`` is the number of rows to expect. Batches have a number in column ``batch``; use
    ``tile_numbers`` to tell a batch's tiles apart.
    """
    batches = max(1, -(-rows // per_batch))
    return tiled.withColumn("batch", F.pmod(F.xxhash64(*keys, *TILE_KEYS), F.lit(batches))).groupBy("batch")


def tile_numbers(batch: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """A number per tile, for each row of a batch."""
    return batch.groupby([*keys, *TILE_KEYS], sort=False).ngroup().to_numpy()


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the first node reachable over the links ``a`` to ``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def forest_links(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links ``(a, b)`` between ids that join the same items as the given ones, at most one per item."""
    root = forest(len(ids), a, b)
    return pd.DataFrame({"a": ids[root], "b": ids})[root != np.arange(len(ids))]


def links_within(members: DataFrame, group: str, id_col: str, sizes: DataFrame, size: int, per_batch: int, compare: Compare, work: str) -> DataFrame:
    """Links ``(a, b)`` that join the same members of each group as all their similar pairs would.

    ``members`` has one row per group and id, ``sizes`` is a stored table ``(group, n)``. ``compare``
    gets rows sorted by tile and id and the tile of each, and returns the similar pairs inside tiles.

    A group of up to ``size`` rows is one tile. A larger one is dealt into such tiles, each of which
    also gets the group's first member. Members joined to it need no more comparisons with one another;
    only the others meet the whole group. So the work for a group of near copies grows with its size
    and not with its square, and no link is lost.
    """
    kind = dict(members.dtypes)[id_col]

    def linked(batch: pd.DataFrame) -> pd.DataFrame:
        rows = batch.assign(tile=tile_numbers(batch, [group])).sort_values(["tile", id_col], ignore_index=True)
        return forest_links(rows[id_col].to_numpy(), *compare(rows, rows["tile"].to_numpy()))

    def links(tiled: DataFrame, rows: int) -> DataFrame:
        return tile_batches(tiled, [group], rows, per_batch).applyInPandas(linked, f"a {kind}, b {kind}")

    def part(parts: Column) -> Column:
        return F.pmod(F.xxhash64(id_col), parts)

    def every(parts: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))

    rows = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    large = sizes.where(F.col("n") > size).select(group, parts_of("n", size).alias("parts"))
    if large.isEmpty():
        return links(members.withColumns(dict.fromkeys(TILE_KEYS, F.lit(0))), rows)

    firsts = members.join(large, group).groupBy(group, "parts").agg(F.min(id_col).alias("first"))
    firsts = materialize(firsts, f"{work}/first-members")
    tiles = F.when(F.col("first").isNull(), F.array(F.lit(0).cast("long")))
    tiles = tiles.when(F.col("first") == F.col(id_col), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(part(F.col("parts"))))
    dealt = members.join(firsts, group, "left").withColumns({"tile_row": F.explode(tiles), "tile_column": F.lit(0)}).drop("first", "parts")
    found = materialize(links(dealt, rows), f"{work}/first-links")

    hot = members.join(firsts, group)
    others = hot.where(F.col("first") != F.col(id_col)).select(group, id_col, F.col("first").alias("a"), F.col(id_col).alias("b"))
    others = materialize(others.join(found, ["a", "b"], "left_anti").select(group, id_col), f"{work}/other-members")
    left = materialize(others.groupBy(group).agg(F.count("*").alias("others")).withColumn("other_parts", parts_of("others", size)), f"{work}/others")
    if left.isEmpty():
        return found
    again = hot.join(left, group)
    whole = again.withColumns({"tile_row": part(F.col("parts")), "tile_column": every(F.col("other_parts"))})
    late = again.join(others, [group, id_col], "left_semi").withColumns({"tile_row": every(F.col("parts")), "tile_column": part(F.col("other_parts"))})
    meeting = whole.unionByName(late).drop("first", "parts", "others", "other_parts")
    met = sizes.join(left, group).agg(F.sum(F.col("n") * F.col("other_parts") + F.col("others") * parts_of("n", size))).first()[0]
    return found.unionByName(links(meeting, met))
