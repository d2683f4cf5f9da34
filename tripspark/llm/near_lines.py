"""Removing repeated lines across documents, fuzzy repeats included, by MinHash over characters.

Equal lines are one item. An item is the set of its character shingles; one hash per shingle
fills a whole signature, each coordinate taking the smallest hash dealt to it. Items whose
signatures may stand for a similarity of 0.8 form small clusters (see ``bands``), inside which the
exact Jaccard similarity decides. Of every connected component the first occurrence stays.

Shingles have three characters in short lines, where an edit touches a large share of longer ones,
and five in others, which would have many shorter ones in common by chance. Lines in between are
compared both ways, as two items, so that every two similar lines meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.llm.bands import TILE, band_numbers, likely_clusters, packed
from tripspark.llm.bloom import maybe_in, parted
from tripspark.llm.columns import unused
from tripspark.llm.components import components
from tripspark.llm.shingles import GOLDEN, distinct, mixed_bits, similar_in_tiles
from tripspark.llm.tiles import links_within
from tripspark.session import materialize, scratch_path

SHORT, LONG = 3, 5
# Lines with at most MOST different short shingles are compared by these, lines with at least LEAST by
# long ones. A pair at 0.8 has numbers within this ratio, so it never falls between the two.
LEAST, MOST = 80, 100
COORDINATES = 48
# The coordinates of each band. With long shingles a pair at 0.8 shares none of 12 bands of 4 once in
# 550 cases. Short ones meet more often by chance and get 24 overlapping bands of 6, which miss one in 115.
BANDS = {
    SHORT: np.concatenate([np.arange(COORDINATES) * step % COORDINATES for step in (1, 5, 7)]).reshape(-1, 6),
    LONG: np.arange(COORDINATES).reshape(-1, 4),
}
# Signatures of a pair at 0.8 agree in at least this share of packed coordinates, but for one case in 1,500.
LIKELY = 0.62
LINES_AT_ONCE = 2000
# So few lines are sketched at once that their hashes stay in a core's cache.
SKETCHED_AT_ONCE = 200
# Stored band numbers are long enough for so many items.
MOST_ITEMS = 1 << 30
OPEN = np.iinfo(np.uint32).max
FACTOR = {np.uint32: np.uint32(0x9E3779B1), np.uint64: np.uint64(0x100000001B3)}
# Lists of repeated lines that take at most so many bytes in memory are sent to the texts; otherwise the texts that lose lines are shuffled.
SENT_BYTES, ROW_BYTES = 64_000_000, 80


def _runs(lines: list[str], size: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """``(index of the line, number)`` of each run of ``size`` characters; a shorter line is one run."""
    # Padded, so that short lines have a run.
    code = np.frombuffer("".join(x.ljust(size, "\0") for x in lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(kind)
    width = np.maximum([len(x) for x in lines], size)
    run = code
    for k in range(1, size):
        run = run[:-1] * FACTOR[kind] + code[k:]
    inside = np.ones(len(code), bool)  # not reaching into the next line
    inside[np.cumsum(width)[:, None] - np.arange(1, size)] = False
    return np.repeat(np.arange(len(lines)), width - size + 1), run[inside[: len(run)]]


def character_shingles(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(index of the line, hash)`` of each run of ``size`` characters; a shorter line is one run."""
    owner, run = _runs(lines, size, np.uint64)
    return owner, mixed_bits(run)


def varieties(lines: list[str]) -> np.ndarray:
    """Each line's number of different short shingles, or a number above ``MOST`` if there are more."""
    head = 2 * MOST
    code = np.frombuffer("".join(x[:head].ljust(head, "\0") for x in lines).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(lines), head)
    factor = FACTOR[np.uint32]
    run = mixed_half((code[:, :-2] * factor + code[:, 1:-1]) * factor + code[:, 2:])
    length = np.array([len(x) for x in lines])
    run[np.arange(head - 2) >= length[:, None] - 2] = OPEN
    run.sort(1)
    found = (run[:, 0] != OPEN) + ((run[:, 1:] != run[:, :-1]) & (run[:, 1:] != OPEN)).sum(1)
    for i in np.flatnonzero((found <= MOST) & (length > head)).tolist():  # monotonous long lines
        found[i] = len(set(zip(lines[i], lines[i][1:], lines[i][2:], strict=False)))
    return found


def mixed_half(x: np.ndarray) -> np.ndarray:
    """A finaliser for 32-bit hashes (murmur3), several times faster than that for 64 bits."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signatures(lines: list[str], size: int) -> np.ndarray:
    """The smallest shingle hash in each coordinate, all coordinates fed by one hash per shingle.

    Coordinates that get no shingle are filled from another round of hashes. As later rounds rank behind
    earlier ones, each coordinate still agrees with the probability of the Jaccard similarity.
    """
    k = COORDINATES
    owner, item = _runs(lines, size, np.uint32)
    item = mixed_half(item)
    found = np.full(len(lines) * k, OPEN, np.uint32)
    while len(item):
        now = np.full(len(found), OPEN, np.uint32)
        np.minimum.at(now, owner * k + ((item & np.uint32(0xFFFF)) * np.uint32(k) >> np.uint32(16)), item)
        found = np.where(found == OPEN, now, found)
        open_rows = (found.reshape(-1, k) == OPEN).any(1)[owner]
        owner, item = owner[open_rows], mixed_half(item[open_rows] + FACTOR[np.uint32])
    return found.reshape(-1, k)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with the signatures of their items; of a line's items, one is ``main``."""
    for batch in batches:
        for at in range(0, batch.num_rows, LINES_AT_ONCE):
            part = batch.slice(at, LINES_AT_ONCE)
            lines = part.column("line").to_pylist()
            found = np.concatenate([varieties(lines[i : i + SKETCHED_AT_ONCE]) for i in range(0, len(lines), SKETCHED_AT_ONCE)])
            for size, used in ((SHORT, found <= MOST), (LONG, found >= LEAST)):
                if used.any():
                    yield _sketched(part.filter(pa.array(used)), size, (size == LONG) | (found[used] < LEAST))


def _sketched(part: pa.RecordBatch, size: int, main: np.ndarray) -> pa.RecordBatch:
    lines = part.column("line").to_pylist()
    values = np.concatenate([signatures(lines[i : i + SKETCHED_AT_ONCE], size) for i in range(0, len(lines), SKETCHED_AT_ONCE)]).astype(np.uint64)
    chosen = BANDS[size]
    bands = np.zeros((part.num_rows, len(chosen)), np.uint64) + np.arange(len(chosen), dtype=np.uint64)
    for coordinates in chosen.T:
        bands = mixed_bits(bands + values[:, coordinates])
    bands &= np.uint64(band_numbers(MOST_ITEMS))
    offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * len(chosen))
    ids = part.column("id").to_numpy() + (size == SHORT)
    sketch = {
        "id": pa.array(ids),
        "main": pa.array(main),
        "bands": pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())),
        "code": pa.array(packed(mixed_bits(values) >> np.uint64(40)), pa.binary()),
    }
    kept = {c: part.column(c) for c in ("doc_id", "line_no", "proof")}
    return pa.RecordBatch.from_pydict(kept | sketch)


def _item_shingles(ids: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of items, each of the size that its id stands for."""
    owners, items = [], []
    for size in (SHORT, LONG):
        rows = np.flatnonzero((ids & 1) == (size == SHORT))
        if len(rows):
            owner, item = character_shingles(lines[rows].tolist(), size)
            owners.append(rows[owner])
            items.append(item)
    return distinct(np.concatenate(owners), np.concatenate(items))


def _similar(rows: pd.DataFrame, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of lines, inside each tile, with an exact Jaccard similarity of 0.8 or more."""
    return similar_in_tiles(*_item_shingles(rows["id"].to_numpy(), rows["line"].to_numpy(object)), tile)


def line_of(item: str) -> Column:
    """The id of an item's line. Ids of lines are even; an item compared by short shingles has the next odd number."""
    return F.col(item).bitwiseAND(F.lit(-2).cast("long"))


def line_hash(line: str) -> Column:
    """The hash from which a line gets its id."""
    return F.xxhash64(line)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, line_no, line, id, proof)`` for each line that is not blank.

    ``id`` is an even hash of the trimmed line. Among very many lines, different ones may have the same;
    ``proof``, a hash with another seed, tells them apart.
    """
    # Most texts have no other blanks than spaces, and finding that out costs far less than replacing them.
    blanks = F.when(reduce(or_, (F.contains(text_col, F.lit(b)) for b in "\t\v\f\r")), F.regexp_replace(text_col, r"[\x09\x0B-\x0D]", " "))
    blanks = blanks.otherwise(F.col(text_col))
    split = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(blanks, "\n")).alias("line_no", "line"))
    trimmed = split.withColumn("line", F.trim("line"))
    return trimmed.where("line != ''").withColumns({"id": line_hash("line"), "proof": F.xxhash64(F.lit(1), "line")}).withColumn("id", line_of("id"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, drop)``: for each document that repeats lines, the 0-based numbers of those lines.

    The first occurrence of a component, by document id and line number, is not in the list. Blank
    lines never count, null texts have no lines, and rows with a null id are left alone. Rows that
    repeat an id are one document, which keeps a line number if any of its rows has a first occurrence there.
    """
    spark = docs.sparkSession
    work = scratch_path(spark, "lines")
    lines = _lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    kind = f"doc_id {dict(lines.dtypes)['doc_id']}, line_no int, proof long, id long, main boolean, bands array<long>, code binary"
    # A line is one item or two.
    sketched = materialize(lines.mapInArrow(_sketch, kind), f"{work}/sketches")
    places = sketched.where("main").select("doc_id", "line_no", line_of("id").alias("id"), "proof")
    # Most lines occur once; only sketches of others have to meet to leave one of each.
    several = materialize(places.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select(F.explode(F.array("id", F.col("id") + 1)).alias("id")), f"{work}/several")
    again, once = parted(sketched.select("id", "bands", "code"), "id", several)
    items = once.unionByName(materialize(again.dropDuplicates(["id"]), f"{work}/one-of-several"))
    clusters = likely_clusters(items, LIKELY, work)

    # Of different lines with one id, that with the smallest proof is compared; the others count as unlike any.
    texts = maybe_in(lines.select(F.col("id").alias("of"), "line", "proof"), "of", clusters.select(line_of("node").alias("of")))
    texts = texts.groupBy("of").agg(F.min_by("line", "proof").alias("line"))
    members = texts.join(clusters.withColumn("of", line_of("node")), "of").select("component", F.col("node").alias("id"), "line")
    members = materialize(members, f"{work}/members")
    sizes = materialize(clusters.groupBy("component").agg(F.count("*").alias("n")), f"{work}/sizes")
    exact = links_within(members, "component", "id", sizes, TILE, LINES_AT_ONCE, _similar, f"{work}/similar")
    fuzzy = materialize(components(exact.select(line_of("a").alias("a"), line_of("b").alias("b"))), f"{work}/fuzzy").withColumnRenamed("node", "id")

    # Only lines that occur again or resemble others can be repeats.
    meeting = materialize(maybe_in(places, "id", several.select("id").unionByName(fuzzy.select("id"))), f"{work}/meeting")
    compared = maybe_in(meeting, "id", fuzzy).groupBy("id").agg(F.min("proof").alias("proof"))
    named = meeting.join(fuzzy.join(compared, "id"), ["id", "proof"], "left")
    named = named.select("doc_id", "line_no", F.coalesce("component", "id").alias("component"), F.when(F.col("component").isNull(), F.col("proof")).alias("proof"))
    first = named.groupBy("component", "proof").agg(F.min(F.struct("doc_id", "line_no")).alias("first")).select("first.*", F.lit(True).alias("first"))
    # Repeats are what a document has besides first occurrences; found by document, a very common line needs no task of its own.
    marked = named.select("doc_id", "line_no", F.lit(False).alias("first")).unionByName(first)
    numbers = [F.collect_set(F.when(F.col("first") == is_first, F.col("line_no"))) for is_first in (False, True)]
    return marked.groupBy("doc_id").agg(F.array_except(*numbers).alias("drop")).where(F.size("drop") > 0)


def without(text: Column, drop: Column) -> Column:
    """``text`` without the lines whose numbers are in ``drop``."""
    lines = F.split(text, "\n")
    return F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(drop, i)), "\n")


def with_drops(docs: DataFrame, drops: DataFrame, drop: str, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the numbers of its repeated lines, or null, in a new column ``drop``.

    ``drops`` is the stored result of ``repeated_lines``. Only documents with repeated lines are ever
    shuffled, and they only if ``drops`` is too large to be sent to all tasks.
    """
    of = unused(docs, "of")
    drops = drops.toDF(of, drop)
    same = F.col(f"`{id_col}`") == F.col(of)
    rows, numbers = drops.agg(F.count("*"), F.coalesce(F.sum(F.size(drop)), F.lit(0))).first()
    if rows * ROW_BYTES + numbers * 4 <= SENT_BYTES:
        return docs.join(F.broadcast(drops), same, "left").drop(of)
    some, none = parted(docs, id_col, drops.withColumnRenamed(of, id_col))
    return some.join(drops, same, "left").drop(of).unionByName(none, allowMissingColumns=True)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, removed)`` for every row: its text without repeated lines, and how many went.

    A text of repeated lines only becomes empty; null stays null. An empty table gives an empty result.
    """
    drops = materialize(repeated_lines(docs, id_col, text_col), scratch_path(docs.sparkSession, "repeated-lines"))
    rows = with_drops(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), drops, "drop")
    return rows.select("doc_id", F.when(F.col("drop").isNull(), F.col("text")).otherwise(without(F.col("text"), F.col("drop"))).alias("text"), F.coalesce(F.array_size("drop"), F.lit(0)).alias("removed"))
