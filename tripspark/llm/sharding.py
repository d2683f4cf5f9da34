"""Dealing records into shards of near equal size, by sampled splitters.

Records are ordered by a key, such as a checksum of their text, so that equal texts stand together.

1. A sample of keys is drawn, each record with a chance in proportion to its size, and the sample's
   quantiles cut the keys into many ranges of about equal size.
2. Every record is counted in its range. A range that holds more than its share, as that of a text
   with many copies does, is subdivided.
3. The pieces go to the shards in order, by their exact sizes.

What depends on the sample is only where the cuts lie: sizes and slots are counted over all records.
A shard is off its share by half a piece at each end at most, so by one range or one long record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.session import materialize, scratch_path

RANGES_PER_SHARD = 128
# Keys drawn for each range, on average. Together they bound the sample.
SAMPLES_PER_RANGE = 32
# Keys are 32-bit numbers; the first bits name a cell, which leads to the few cuts around a key.
KEY_BITS, CELL_BITS = 32, 12
# A piece has about so many records at most, so that numbering them fits a task.
MOST_RECORDS = 1_000_000


def _cuts(sized: DataFrame, total: int, ranges: int) -> DataFrame:
    """The keys, at most ``ranges``, at which a new range begins."""
    chance = F.least(F.lit(1.0), F.col("size") * (ranges * SAMPLES_PER_RANGE / total))
    drawn = sized.select("key", "size", chance.alias("chance")).where(F.rand(0) < F.col("chance"))
    weighed = drawn.groupBy("key").agg(F.sum(F.col("size") / F.col("chance")).alias("weight"))
    # The sample is bounded, so one task may order it.
    in_order = Window.orderBy("key")
    before = F.sum("weight").over(in_order) - F.col("weight")
    quantile = F.floor(before / F.sum("weight").over(Window.partitionBy()) * ranges)
    quantiles = weighed.select("key", quantile.alias("quantile"))
    return quantiles.withColumn("last", F.lag("quantile").over(in_order)).where("quantile > last").select("key")


def _cells(cuts: DataFrame) -> DataFrame:
    """For each cell of keys, the cuts inside it and how many lie below it."""
    inside = cuts.groupBy(F.shiftright("key", KEY_BITS - CELL_BITS).alias("cell")).agg(F.collect_list("key").alias("inside"))
    every = cuts.sparkSession.range(1 << CELL_BITS).withColumnRenamed("id", "cell").join(inside, "cell", "left")
    every = every.withColumn("inside", F.coalesce("inside", F.array().cast("array<long>")))
    below = F.sum(F.size("inside")).over(Window.orderBy("cell")) - F.size("inside")
    return every.withColumn("below", below)


def assign_shards(records: DataFrame, key: Column, size: Column, shards: int = 16) -> DataFrame:
    """``records`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, from 0 without gaps in each shard.

    ``key`` is a number from 0 to 2**32 - 1 spread evenly over different records, and ``size`` a
    positive number. Records with equal keys share a shard unless their range is overfull or cut by
    the end of a shard's share. Repeated records count each time; a record with a null key or size
    counts as key 0 or size 1. Columns named ``shard`` or ``slot`` are replaced. An empty table gives
    an empty result. ``records`` is read three times, so store it if it is costly to compute.
    """
    spark = records.sparkSession
    work = scratch_path(spark, "shards")
    kept = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    sized = records.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("record"),
        F.coalesce(key, F.lit(0)).cast("long").alias("key"),
        F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long").alias("size"),
    )
    total = sized.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    cells = materialize(_cells(_cuts(sized, total, ranges)), f"{work}/cells")

    in_cell = sized.withColumn("cell", F.shiftright("key", KEY_BITS - CELL_BITS)).join(F.broadcast(cells), "cell")
    number = F.col("below") + F.expr("size(filter(inside, cut -> cut <= key))")
    ranged = in_cell.select("record", "key", "size", number.alias("range"))
    share = total / ranges
    full = ranged.groupBy("range").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    pieces = F.greatest(F.when(F.col("held") > 2 * share, F.ceil(F.col("held") / share)).otherwise(1), F.ceil(F.col("n") / MOST_RECORDS))
    full = materialize(full.select("range", pieces.alias("pieces")), f"{work}/ranges")
    # At most one row for each range, so always small.
    cut = ranged.join(F.broadcast(full), "range").withColumn("piece", F.floor(F.rand(1) * F.col("pieces"))).drop("pieces")
    cut = materialize(cut, f"{work}/pieces")

    # A few thousand pieces, and one more for each million records.
    held = cut.groupBy("range", "piece").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    in_order = Window.orderBy("range", "piece")
    middle = F.sum("held").over(in_order) - F.col("held") / 2
    dealt = held.withColumn("shard", F.floor(middle * shards / total).cast("int"))
    ahead = F.sum("n").over(Window.partitionBy("shard").orderBy("range", "piece")) - F.col("n")
    dealt = dealt.select("range", "piece", "shard", ahead.alias("ahead"))
    place = F.row_number().over(Window.partitionBy("range", "piece").orderBy("key")) - 1
    return cut.join(dealt, ["range", "piece"]).select("record.*", "shard", (F.col("ahead") + place).alias("slot"))
