"""Near duplicates among vectors by cosine, found by a pigeonhole join over blocks of coordinates.

Unit vectors with a cosine of at least ``c`` are at a squared distance of at most ``2 - 2c``. Split
into ``m`` blocks, they must be within a share of ``1/m`` of that budget in at least one block, so a
range join per block finds every pair. A fixed random rotation first spreads the information evenly
over the blocks. The vectors of a label are dealt into tiles of bounded size in which every two of
them meet once, and a tile joins all its blocks. So vectors are not copied for each block, and a pair
is verified by its exact cosine once, however many blocks find it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.components import components
from tripspark.llm.tiles import TILE_KEYS, forest, in_tiles
from tripspark.session import materialize, scratch_path

COSINE = 0.93
# Large blocks tell vectors apart well, and each block costs a pass over all pairs of a tile.
BLOCKS = 2
TILE = 3000
ROWS_AT_ONCE = 256
ROTATION_SEED = 7
# Room for rounding in the range join, which is in single precision. The exact check takes it back.
SLACK = 1e-4


@cache
def rotation(dimension: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((dimension, dimension)))[0]


def within_a_block(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(row of left, row of right)`` of rotated unit vectors that are within range in at least one block."""
    blocks = np.array_split(np.arange(left.shape[1]), min(BLOCKS, left.shape[1]))
    budget = (2 - 2 * cosine) / len(blocks) + SLACK
    found = np.zeros((len(left), len(right)), bool)
    for block in blocks:
        a, b = left[:, block], right[:, block]
        # The squared distance is a² + b² - 2ab.
        found |= a @ b.T >= ((a**2).sum(1)[:, None] - budget) / 2 + (b**2).sum(1) / 2
    return np.nonzero(found)


def _linked(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Per vector of a tile: how many vectors it is linked to here, and the first one reachable."""
    group = group.sort_values("rep", ignore_index=True)
    vectors = np.stack(group["vector"]).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = (unit @ rotation(unit.shape[1])).astype(np.float32)
    row, column = group["tile_row"].iat[0], group["tile_column"].iat[0]
    rows, columns = (np.flatnonzero(group["part"] == part) for part in (row, column))
    left, right = [], []
    for first in range(0, len(rows), ROWS_AT_ONCE):
        some = rows[first : first + ROWS_AT_ONCE]
        # Within one part, only later vectors are new.
        others = columns if row != column else columns[first:]
        a, b = within_a_block(turned[some], turned[others], cosine)
        a, b = some[a], others[b]
        if row == column:
            a, b = a[a < b], b[a < b]
        exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
        left.append(a[exact])
        right.append(b[exact])
    a, b = (np.concatenate([np.empty(0, int), *side]) for side in (left, right))
    copies = group["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(group)) + np.bincount(b, copies[a], len(group))
    reps = group["rep"].to_numpy()
    return pd.DataFrame({"rep": reps, "n": links.astype(np.int64), "root": reps[forest(len(group), a, b)]})[links > 0]


def near_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Two vectors are linked when their labels are equal and not null and their cosine, in double
    precision, is at least ``cosine``. Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing, nor do rows with a null id or vectors of different lengths. Equal
    vectors are compared once and counted as often as they occur. ``component_id`` is the smallest id
    reachable over links. Other columns are not read. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    work = scratch_path(spark, "near-vectors")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    sound = F.expr(
        "vec_id is not null and label is not null and size(vector) > 0 and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    # Scaled by the largest component, no square can overflow or vanish; adding zero makes -0.0 equal to 0.0.
    largest = "greatest(array_max(vector), -array_min(vector))"
    scaled = F.expr(f"zip_with(vector, array_repeat({largest}, size(vector)), (x, most) -> x / most + 0.0D)")
    sane = rows.where(F.coalesce(sound, F.lit(False))).withColumn("vector", scaled)
    keyed = materialize(sane.withColumn("same", F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256)), f"{work}/vectors")
    groups = keyed.groupBy("label", "same").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    firsts = keyed.join(groups.withColumnRenamed("rep", "vec_id"), ["label", "same", "vec_id"]).dropDuplicates(["label", "same"])
    firsts = firsts.select(F.col("vec_id").alias("rep"), "label", "copies", "vector", F.size("vector").alias("dimension"))
    firsts = materialize(firsts, f"{work}/firsts")

    kind = dict(firsts.dtypes)["rep"]
    keys = ["label", "dimension"]
    # Only labels of more than one tile are looked up, so that vectors need not shuffle for it.
    large = firsts.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > TILE)
    sized = firsts.join(large, keys, "left").withColumn("n", F.coalesce("n", F.lit(1)))
    found = in_tiles(sized, "rep", TILE).groupBy(*keys, *TILE_KEYS).applyInPandas(lambda group: _linked(group, cosine), f"rep {kind}, n long, root {kind}")
    found = materialize(found, f"{work}/links")
    counts = found.groupBy("rep").agg(F.sum("n").alias("n"))
    reached = components(found.select(F.col("root").alias("a"), F.col("rep").alias("b"))).withColumnRenamed("node", "rep")
    summary = groups.join(counts, "rep", "left").join(reached, "rep", "left")
    summary = summary.select("label", "same", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "rep").alias("component"))
    known = keyed.select("vec_id", "label", "same").join(summary, ["label", "same"]).select("vec_id", "n", "component")
    known = known.groupBy("vec_id").agg(F.max("n").alias("n"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(known, "vec_id", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
    )
