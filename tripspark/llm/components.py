"""Connected components of a link table, by alternating stars.

Each round hangs every node's larger neighbours, then its smaller ones, below the smallest node
around it. Trees flatten to stars in a logarithmic number of rounds, and the table never holds more
rows than there were links. Every round is stored in the shared folder, so a lost executor costs one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripspark.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of ``links (a, b)``; a component is named by its smallest node.

    Links to itself and repeated links are allowed; links with a null end are ignored.
    """
    spark = links.sparkSession
    work = scratch_path(spark, "components")
    step = 0

    def stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        nonlocal step
        seen = Observation(f"links_{step}")
        path = f"{work}/{step}"
        pairs.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("all")).write.parquet(path)
        step += 1
        return spark.read.schema(pairs.schema).parquet(path), (seen.get["n"], seen.get["all"])

    ends = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    now, state = stored(ends)
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = now.withColumnRenamed("root", "via").join(least.withColumnRenamed("node", "via"), "via").select("node", F.col("m").alias("root"))
        smallest = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(smallest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("m").alias("root")).where("node != root").distinct()
        now, new = stored(small)
        if new == state:
            break
        state = new
    nodes = now.unionByName(now.select(F.col("root").alias("node"), "root").distinct())
    return nodes.select("node", F.col("root").alias("component"))
