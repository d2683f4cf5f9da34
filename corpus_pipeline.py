"""A text corpus made ready for training, in five stages over the stored ``documents`` table.

Toxic documents go; lines that repeat across documents go; one document of each group of near copies
stays; sources are mixed to target weights; and the texts become tokens. Each stage takes
``(spark, docs, folder)``, works on all rows that the stage before it kept and returns the columns
of ``documents``, except for the last one, which returns tokens. Rows with a null text or id pass the
filters; rows that repeat an id share its fate; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm import byte_pairs, mixture, near_copies, near_lines, queries, toxicity
from tripspark.llm.columns import unused
from tripspark.session import materialize, scratch_path
from tripspark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = queries.toxicity_model(spark, docs, folder)
    return docs.where(toxicity.toxicity(model, F.col("text")) < queries.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated lines; those that had no other lines go. ``n_chars`` follows the text."""
    repeats = materialize(near_lines.repeated_lines(docs), scratch_path(spark, "repeated-lines"))
    drop = unused(docs, "drop")
    joined = near_lines.with_drops(docs, repeats, drop)
    text = F.when(F.col(drop).isNull(), F.col("text")).otherwise(near_lines.without(F.col("text"), F.col(drop)))
    cut = joined.withColumn("text", text).where(F.col(drop).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    gone = near_copies.near_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(materialize(gone, scratch_path(spark, "near-copies-gone")), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of all sources takes them."""
    return mixture.mixed(docs, mixture.mix_sources(docs, mixture.word_count(F.col("text"))))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, source, token_ids, n_tokens, lossless)``: tokens, and whether they decode to the text."""
    coded = docs.select("doc_id", "source", "text", byte_pairs.round_trip(F.col("text")).alias("coded"))
    lossless = F.col("coded.bytes") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", F.col("coded.ids").alias("token_ids"), F.size("coded.ids").alias("n_tokens"), lossless.alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mixture", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    work = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{work}/{number}")
    return docs
