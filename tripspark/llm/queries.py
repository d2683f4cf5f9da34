"""Every operator of this package applied to a whole stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm import byte_pairs, exact_copies, languages, mixture, near_copies, near_lines, near_vectors, personal_data, sharding, toxicity, web_archives
from tripspark.session import materialize, scratch_path
from tripspark.sources.tables import read_table


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives and lists the records read back from them."""
    archives = scratch_path(spark, "archives")
    return web_archives.read_archives(web_archives.write_archives(read_table(spark, folder, "pages"), archives), archives)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of all sources at target weights."""
    docs = read_table(spark, folder, "documents")
    drawn = mixture.mix_sources(docs, mixture.word_count(F.col("text")))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of equal texts it belongs to and the one that stays."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document into tokens and decodes them; returns counts and digests of both."""
    docs = read_table(spark, folder, "documents")
    coded = docs.select("doc_id", byte_pairs.round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.bytes", 256).alias("decoded_sha256"),
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near copies and whether it is the one that stays."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def near_vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector, how many others of its label are near it and the component they form."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it or another document already has."""
    return near_lines.without_repeated_lines(read_table(spark, folder, "documents"))


def held_out() -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    field = languages.train(docs.where(~held_out()))
    named = docs.select("doc_id", held_out().alias("held_out"), languages.language(field, F.col("text")).alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


TOXIC_FROM = 0.3


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Model:
    """A toxicity model learned from the labelled documents that are not held out."""
    return toxicity.train(docs.where(~held_out()), read_table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(toxicity_model(spark, docs, folder), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data; the counts are of what the strict patterns find."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.expr(f"size(filter(strict, s -> s.kind = {i}))").cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)),
        F.sha2(written(F.col("strict")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("strict", "added"))).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place in it; shards hold nearly equal numbers of bytes."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sized = materialize(sized, scratch_path(spark, "document-sizes"))
    dealt = sharding.assign_shards(sized, F.col("text_crc32"), F.col("size"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
