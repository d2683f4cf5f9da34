"""Shards of near equal size. All records are made up for the test."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tripspark.llm.sharding import assign_shards


def dealt(spark, texts, shards=16):
    """``{shard: [(slot, text, size)]}``."""
    rows = [(i % 7 if i % 3 else None, t, "x", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, shard string, range int")
    text = F.coalesce("text", F.lit(""))
    found = assign_shards(df, F.crc32(text), F.octet_length(text) + 1, shards)
    assert found.columns == ["id", "text", "range", "shard", "slot"]
    held = defaultdict(list)
    for r in found.collect():
        held[r.shard].append((r.slot, r.text, len((r.text or "").encode()) + 1))
    assert sorted((t or "") for rows in held.values() for _, t, _ in rows) == sorted(t or "" for t in texts)
    for rows in held.values():
        assert sorted(slot for slot, _, _ in rows) == list(range(len(rows)))
    return held


def test_shards_are_near_equal_with_a_text_that_a_third_of_rows_share(spark):
    draw = random.Random(1)
    texts = ["é" * draw.randint(0, 400) + str(i) for i in range(6000)] + ["same text " * 20] * 3000 + [None] * 50
    held = dealt(spark, texts)
    sizes = [sum(n for _, _, n in rows) for rows in held.values()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) < 0.03 * sum(sizes) / 16
    # Other equal texts stay together.
    assert sum(any(t is None for _, t, _ in rows) for rows in held.values()) == 1


def test_a_long_text_and_few_texts(spark):
    held = dealt(spark, ["word " * 100_000, "b", "c", "", None])
    assert all(0 <= shard < 16 for shard in held)
    assert dealt(spark, []) == {}


def test_order_follows_the_key(spark):
    held = dealt(spark, [str(i) for i in range(500)], shards=4)
    keys = [[zlib.crc32(t.encode()) for _, t, _ in held[shard]] for shard in range(4)]
    assert all(max(a) < min(b) for a, b in zip(keys, keys[1:]))
