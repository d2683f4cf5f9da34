"""Exact duplicates: texts that are equal once white space is deleted, keeping one row of each.

Two passes over short fingerprints, with a Bloom filter between them. The first pass counts how
many rows set each bit and keeps the bits that several rows set. The second pass tests every row
against those bits: only rows whose bits are all shared may have a copy, so only they are shuffled
and grouped by the full digest. All others pass straight through as groups of one. The filter has
no false negatives, so the result is exact whatever the filter's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.llm.bloom import bits_of, word_of, words_for
from tripspark.session import materialize, scratch_path


def squeezed(text: Column) -> Column:
    """The text without blanks, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    Of equal texts the row with the most code points in the original text stays, then the smallest
    id; a null id loses ties. Null and blank texts equal the empty text. Rows that repeat an id are
    rows of their own, and all rows that carry the id which stays are marked kept. Other columns of
    ``docs`` are not read, so their names cannot clash. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    prints = docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(squeezed(F.col(text_col)), 256).alias("text_sha256"),
        F.char_length(F.coalesce(text_col, F.lit(""))).alias("length"),
    )
    prints = materialize(prints, scratch_path(spark, "fingerprints"))
    words = words_for(prints.count())

    # Each row sets two bits of one 64-bit word.
    h = F.xxhash64("text_sha256")
    hashed = prints.withColumns({"word": word_of(h, words), "bits": F.array(*bits_of(h))})
    one = F.expr("shiftleft(1L, bit)")
    shared = (
        hashed.select("word", F.explode(F.array_distinct("bits")).alias("bit"))
        .groupBy("word", "bit")
        .count()
        .where("count > 1")
        .groupBy("word")
        .agg(F.bit_or(one).alias("shared"))
    )
    tested = hashed.join(F.broadcast(shared), "word", "left").withColumn(
        "maybe", F.expr("coalesce(getbit(shared, bits[0]) = 1 and getbit(shared, bits[1]) = 1, false)")
    )

    alone = tested.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    suspects = tested.where("maybe").select("doc_id", "text_sha256", "length")
    groups = suspects.groupBy("text_sha256").agg(
        F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))["id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    grouped = suspects.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(grouped)
