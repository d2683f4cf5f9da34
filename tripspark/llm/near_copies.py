"""Near duplicates of documents by weighted MinHash with hashed darts (DartMinHash).

A document is a weighted set of five-word shingles, each as heavy as it is frequent. Every shingle
owns a region one unit wide per occurrence, and darts fall on each unit in an order of arrival that
depends on the unit alone. A dart also names one of the signature's coordinates; a coordinate keeps
the dart that arrives first. Two documents agree in a coordinate with the probability of their
weighted Jaccard similarity, and a document needs only as many darts as fill its signature, however
long it is.

1. Texts with the same shingles collapse into one representative.
2. Signatures are cut into bands; representatives that share a band are compared by their whole
   signatures, which joins those that may be similar enough into small clusters.
3. Inside a cluster, texts are compared exactly, in tiles of bounded size.
4. Links found to be similar enough form the final classes.

No step emits the pairs of a group: each tile returns a spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.bands import likely_clusters, packed
from tripspark.llm.bloom import maybe_in
from tripspark.llm.components import components
from tripspark.llm.shingles import GOLDEN, mixed_bits, shingles, similar_in_tiles
from tripspark.llm.tiles import links_within
from tripspark.session import materialize, scratch_path

# A pair at 0.8 shares none of 30 bands of 6 coordinates once in 9,000 cases.
BANDS, ROWS = 30, 6
COORDINATES = BANDS * ROWS
# Signatures of a pair at 0.8 agree in at least this share of packed coordinates, but for one case in 2,900.
LIKELY = 0.71
TEXTS_AT_ONCE = 500
TILE = 1500


def signatures(owner: np.ndarray, unit: np.ndarray, n: int) -> np.ndarray:
    """The first dart per coordinate for ``n`` owners of unit regions, as 32-bit numbers; 0 for owners without any."""
    k = COORDINATES
    units = np.bincount(owner, minlength=n)
    first = np.full(n * k, np.iinfo(np.uint64).max, np.uint64)
    # So many darts leave a coordinate empty once in twenty documents; those get a longer throw.
    until = np.where(units > 0, k * (np.log(k) + 3) / np.maximum(units, 1), 0.0)
    while len(owner):
        time, at, who, throw = np.zeros(len(unit)), unit, owner, 0
        while len(at):
            throw += 1
            dart = mixed_bits(at ^ mixed_bits(np.array([throw], np.uint64)))
            time = time - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
            hit = time < until[who]
            time, at, who, dart = time[hit], at[hit], who[hit], dart[hit]
            number = mixed_bits(dart ^ GOLDEN)
            arrival = (time / until[who] * ((1 << 32) - 1)).astype(np.uint64) << np.uint64(32)
            np.minimum.at(first, who * k + (number % np.uint64(k)).astype(np.int64), arrival | (number >> np.uint64(32)))
        short = (first.reshape(n, k) == np.iinfo(np.uint64).max).any(1)
        again = short[owner]
        owner, unit = owner[again], unit[again]
        first.reshape(n, k)[short] = np.iinfo(np.uint64).max
        until = until * 2
    first = first.reshape(n, k)
    return np.where((units > 0)[:, None], first & np.uint64(0xFFFFFFFF), np.uint64(0)).astype(np.uint32)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text_hash, same, bands, code)``: a digest of the shingles, the hashed bands and the packed coordinates.

    Texts without words have no sketch.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                owner, unit = shingles(part.column("text").to_pylist())
                darts = signatures(owner, unit, part.num_rows)
                used = np.bincount(owner, minlength=part.num_rows) > 0
                same = np.zeros(part.num_rows, np.uint64)
                np.add.at(same, owner, mixed_bits(unit ^ GOLDEN))
                bands = np.zeros((part.num_rows, BANDS), np.uint64)
                for r in range(ROWS):
                    bands = mixed_bits(bands + darts[:, r::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").filter(pa.array(used)),
                        part.column("text_hash").filter(pa.array(used)),
                        pa.array(same[used].view(np.int64)),
                        pa.array(list(bands[used].view(np.int64)), pa.list_(pa.int64())),
                        pa.array(packed(darts[used]), pa.binary()),
                    ],
                    ["doc_id", "text_hash", "same", "bands", "code"],
                )

    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")).where("doc_id is not null")
    return read.mapInArrow(sketch, f"doc_id {dict(read.dtypes)['doc_id']}, text_hash long, same long, bands array<long>, code binary")


def similar_texts(rows: pd.DataFrame, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of texts, inside each tile, with a weighted Jaccard similarity of 0.8 or more."""
    return similar_in_tiles(*shingles(rows["text"].tolist()), tile)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, class_id, kept)`` for each row of ``docs``.

    Documents reachable from one another over links of weighted Jaccard similarity 0.8 or more form
    a class, named by its smallest id, which is the one kept. Null and blank texts, and rows with a
    null id, are classes of their own. Rows that repeat an id share its class. Other columns are not
    read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = scratch_path(spark, "near-copies")
    sketched = materialize(sketches(docs, id_col, text_col), f"{work}/sketches")
    same = sketched.groupBy("same").agg(F.min("doc_id").alias("first_id"))
    firsts = sketched.join(same.withColumnRenamed("first_id", "doc_id"), ["doc_id", "same"]).dropDuplicates(["same"])
    firsts = materialize(firsts.withColumnRenamed("same", "id"), f"{work}/firsts")
    clusters = likely_clusters(firsts, LIKELY, work)

    # Rows may share an id, so a text is found by its id and its hash.
    wanted = materialize(clusters.join(firsts.select(F.col("id").alias("node"), "doc_id", "text_hash"), "node"), f"{work}/wanted")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    texts = maybe_in(texts, "text_hash", wanted).join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["node"]).select("component", "node", "text")
    texts = materialize(texts, f"{work}/texts")
    sizes = materialize(clusters.groupBy("component").agg(F.count("*").alias("n")), f"{work}/sizes")
    similar = links_within(texts, "component", "node", sizes, TILE, TEXTS_AT_ONCE, similar_texts, f"{work}/similar")

    # Different texts under one id belong together.
    shared = sketched.groupBy("doc_id").agg(F.min("same").alias("a"), F.max("same").alias("b")).where("a != b").select("doc_id", "a")
    shared = materialize(shared, f"{work}/shared-ids")
    tied = maybe_in(sketched.select("doc_id", F.col("same").alias("b")), "doc_id", shared).join(shared, "doc_id").select("a", "b")
    joined = components(similar.unionByName(tied)).withColumnRenamed("node", "same")
    names = joined.join(same, "same").groupBy("component").agg(F.min("first_id").alias("name"))
    classes = materialize(joined.join(names, "component").select("same", "name"), f"{work}/classes")

    known = sketched.select("doc_id", "same").join(same, "same").join(classes, "same", "left")
    known = known.select("doc_id", F.coalesce("name", "first_id").alias("class_id")).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    every = docs.select(F.col(id_col).alias("doc_id")).join(known, "doc_id", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return every.select("doc_id", class_id.alias("class_id"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))
