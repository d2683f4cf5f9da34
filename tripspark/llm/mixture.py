"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is due the same expected number of copies, the source's target over its
size. The whole part is granted at once; the fraction is rounded by the pivotal method: two
documents with fractional copies meet, and words move at random from one to the other until one of
them has a whole number of copies. The source's expected words never change while documents meet,
so only the last document of a source, rounded on its own, can miss the target.

Documents meet in groups of bounded size. Each group leaves at most one document with a fraction,
and these meet again in the next level of a reduction tree, until one is left per source. A source
holding most documents is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.bloom import with_number
from tripspark.llm.columns import unused
from tripspark.session import materialize, scratch_path

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MOST_COPIES = 2.0
GROUP = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line ends; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (one row per source, with ``source_size``) and the words each source shall give, ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share ``budget`` times all
    sizes. No target exceeds ``most`` times its source's size; what is over goes to the others by
    weight until none is above. That is the water level at which the capped shares fill the budget:
    with sources ordered by the level at which each one is full, a running sum finds it at once.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = sizes.withColumn("weight", turn).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    by_level = Window.orderBy("full_at")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) * budget - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    levels = full.withColumn("level", level)
    # Of the sources that are not full at their level, the first one has the true level, which is the highest.
    water = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    cap = most * F.col("source_size")
    return levels.select(*sizes.columns, F.least(cap, F.coalesce(F.col("weight") * water, cap)).alias("target"))


def round_group(size: np.ndarray, copies: np.ndarray, chance: np.ndarray, last: bool) -> np.ndarray:
    """Rounds copies of documents of ``size`` words, one after the other; all but at most one come out whole.

    The document still open meets the next one. Both keep their expected copies, because each
    outcome is as likely as the other outcome's move is long.
    """
    out = copies.copy()
    low = np.floor(copies)
    held = -1
    for i in np.flatnonzero(copies > low).tolist():
        if held < 0:
            held = i
            continue
        a, b = held, i
        # Words that can move from b to a, and from a to b, before one of the two is whole.
        to_a = min((low[a] + 1 - out[a]) * size[a], (out[b] - low[b]) * size[b])
        to_b = min((out[a] - low[a]) * size[a], (low[b] + 1 - out[b]) * size[b])
        moved = to_a if chance[i] * (to_a + to_b) < to_b else -to_b
        out[a] += moved / size[a]
        out[b] -= moved / size[b]
        for x in (a, b):
            if abs(out[x] - round(out[x])) < 1e-9:
                out[x] = round(out[x])
        held = next((x for x in (a, b) if out[x] != round(out[x])), -1)
    if last and held >= 0:
        out[held] = low[held] + (chance[held] < out[held] - low[held])
    return out


def mix_sources(
    docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", weights: Sequence[float] = WEIGHTS, seed: int = 0
) -> DataFrame:
    """How often each document enters the mix: ``(doc_id, source, size, source_size, target, copies)``.

    Documents without words are never taken. The draw depends on ids, sizes and ``seed`` alone, so
    reruns agree. Repeated rows are documents of their own; a null source is one source; an empty
    table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")), scratch_path(spark, "sizes"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("members"))
    totals = totals.withColumn("groups", F.ceil(F.col("members") / GROUP)).drop("members")
    targets = source_targets(totals, weights).withColumnRenamed("source", "of")
    due = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
        .select(
            "doc_id", "source", "size", "source_size", "target", "groups",
            F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("copies"),
        )
        .withColumn("chance", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40))
    )

    def rounded(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        # From long to short: documents of like size meet, and the last one open is seldom a long one.
        group = group.sort_values(["size", "chance", "doc_id"], ascending=[False, True, True], ignore_index=True)
        # The order of meeting and the outcome must not come from the same number.
        draw = (group["chance"].to_numpy() * 1e6) % 1.0
        last = group["groups"].iat[0] <= 1
        group["copies"] = round_group(group["size"].to_numpy(float), group["copies"].to_numpy(), draw, last)
        return group

    done = None
    work = scratch_path(spark, "mixture")
    level = 0
    while True:
        spread = due.withColumn("part", F.floor(F.col("chance") * F.col("groups")))
        met = materialize(spread.groupBy("source", "part").applyInPandas(rounded, spread.schema).drop("part"), f"{work}/{level}")
        whole = F.col("copies") == F.floor("copies")
        done = met.where(whole) if done is None else done.unionByName(met.where(whole))
        due = met.where(~whole).withColumn("groups", F.ceil(F.col("groups") / GROUP))
        if due.isEmpty():
            return done.select("doc_id", "source", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"))
        level += 1


def mixed(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as ``copies`` says; its columns are unchanged.

    ``copies`` has every id of ``docs``. Rows that share an id share the largest number of copies drawn
    for it. Only the few rows whose number a filter cannot tell are shuffled, not the texts of all.
    """
    number, of, again = unused(docs, "copies"), unused(docs, "of"), unused(docs, "again")
    times = copies.groupBy(F.col("doc_id").cast(docs.schema[id_col].dataType).alias(id_col)).agg(F.max("copies").cast("int").alias(number))
    times = materialize(times, scratch_path(docs.sparkSession, "copies"))
    told = with_number(docs, id_col, times, number)
    others = told.where(F.col(number).isNull()).drop(number).join(times.toDF(of, number), F.col(id_col).eqNullSafe(F.col(of))).drop(of)
    rows = told.where(F.col(number).isNotNull()).unionByName(others)
    return rows.withColumn(again, F.explode(F.array_repeat(F.lit(True), F.col(number)))).select(*docs.columns)
