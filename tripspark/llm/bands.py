"""Clusters of items whose MinHash signatures agree in most coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.bloom import maybe_in
from tripspark.llm.components import components
from tripspark.llm.tiles import links_within
from tripspark.session import materialize

TILE = 1500
ROWS_AT_ONCE = 30_000
# Band numbers are as short as keeps unrelated bands apart in all but a few cases of a hundred.
NUMBERS_PER_ITEM = 512
# Band numbers with the same higher bits are counted together: a few million, however many items there are.
LOW_BITS = 27


def packed(values: np.ndarray) -> list[bytes]:
    """Per row, four bits of each coordinate; the number of coordinates is even."""
    low = (values & 15).astype(np.uint8)
    return [row.tobytes() for row in low[:, ::2] << 4 | low[:, 1::2]]


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many coordinates the packed rows of ``a`` and ``b`` agree, one in sixteen by chance."""
    differ = a ^ b
    return np.count_nonzero(differ & 15 == 0, 1) + np.count_nonzero(differ >> 4 == 0, 1)


def band_numbers(items: int) -> int:
    """The largest band number for so many items; all its bits are set."""
    return (1 << min(62, (items * NUMBERS_PER_ITEM).bit_length())) - 1


def _dealt(batches: Iterator[pa.RecordBatch], numbers: int) -> Iterator[pa.RecordBatch]:
    """The band numbers of each batch by their higher bits: the lower bits, and how often each occurs."""
    for batch in batches:
        band, n = np.unique(batch.column("bands").flatten().to_numpy() & numbers, return_counts=True)
        part, start = np.unique(band >> LOW_BITS, return_index=True)
        offsets = pa.array(np.append(start, len(band)).astype(np.int32))
        low, n = pa.array((band & ((1 << LOW_BITS) - 1)).astype(np.int32)), pa.array(n.astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.ListArray.from_arrays(offsets, low), pa.ListArray.from_arrays(offsets, n)], ["part", "low", "n"])


def _repeated(rows: pa.Table) -> pa.Table:
    """The band numbers of one part that occur more than once."""
    low, n = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("low", "n"))
    order = np.argsort(low)
    low, start = np.unique(low[order], return_index=True)
    n = np.add.reduceat(n[order], start, dtype=np.int64)
    band = low[n > 1].astype(np.int64) + (rows.column("part")[0].as_py() << LOW_BITS)
    return pa.table({"band": band, "n": n[n > 1]})


def shared_bands(items: DataFrame, numbers: int) -> DataFrame:
    """``(band, n)`` of the bands that several items have.

    Almost all bands occur once, so a row for each would cost far more than the few that count.
    """
    dealt = items.select("bands").mapInArrow(lambda batches: _dealt(batches, numbers), "part long, low array<int>, n array<int>")
    return dealt.groupBy("part").applyInArrow(_repeated, "band long, n long")


def likely_clusters(items: DataFrame, likely: float, work: str) -> DataFrame:
    """``(node, component)`` of the items that may have a similar partner.

    ``items`` is a stored table ``(id, bands, code)`` with one row per id: hashed bands and the
    ``packed`` coordinates. Items that share a band are compared by all coordinates, in tiles of bounded
    size, and joined if they agree in a share of at least ``likely``. Bands that occur once, which
    are most, are counted but never joined.
    """
    numbers = band_numbers(items.count())
    shared = materialize(shared_bands(items, numbers), f"{work}/bands")
    banded = items.select("id", "code", F.explode("bands").alias("band")).withColumn("band", F.col("band").bitwiseAND(F.lit(numbers)))
    passed = maybe_in(banded, "band", shared)

    def agreeing(rows: pd.DataFrame, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
        found = [(np.empty(0, np.int64),) * 2]
        # All pairs of a tile, by their distance in the sorted rows.
        first, apart = np.arange(len(tile)), 1
        while len(first := first[first < len(tile) - apart]) and len(first := first[tile[first] == tile[first + apart]]):
            for at in range(0, len(first), ROWS_AT_ONCE):
                a = first[at : at + ROWS_AT_ONCE]
                near = agreement(code[a], code[a + apart]) >= likely * 2 * code.shape[1]
                found.append((a[near], a[near] + apart))
            apart += 1
        a, b = map(np.concatenate, zip(*found, strict=True))
        return a, b

    links = links_within(passed, "band", "id", shared, TILE, ROWS_AT_ONCE, agreeing, f"{work}/agreeing")
    return materialize(components(links), f"{work}/clusters")
