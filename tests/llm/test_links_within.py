"""Links inside groups against all pairs, where groups need one tile or several."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripspark.llm import near_copies
from tripspark.llm.components import components
from tripspark.llm.tiles import links_within
from tripspark.session import materialize, scratch_path


@pytest.mark.parametrize("size", [4, 30, 1000])
def test_links_join_what_all_pairs_join(spark, size):
    def close(rows, tile):
        value = rows["value"].to_numpy()
        return np.nonzero(np.triu((tile[:, None] == tile) & (np.abs(value[:, None] - value) <= 1), 1))

    # Groups whose members are all alike, form several clusters, or hardly meet.
    draw = random.Random(1)
    shapes = [(1, 1), (2, 1), (90, 1), (90, 12), (150, 400)]
    members = [(g, 1000 * g + i, draw.randrange(spread)) for g, (n, spread) in enumerate(shapes) for i in range(n)]
    work = scratch_path(spark, "links-test")
    table = materialize(spark.createDataFrame(members, "grp int, id long, value int"), f"{work}/members")
    sizes = materialize(table.groupBy("grp").agg(F.count("*").alias("n")), f"{work}/sizes")
    got = {r.node: r.component for r in components(links_within(table, "grp", "id", sizes, size, 50, close, work)).collect()}

    name = {i: i for _, i, _ in members}
    changed = True
    while changed:
        changed = False
        for g, i, v in members:
            least = min(name[j] for h, j, w in members if h == g and abs(v - w) <= 1)
            changed |= least < name[i]
            name[i] = min(name[i], least)
    assert {i: got.get(i, i) for i in name} == name


def test_large_group_of_near_copies_is_one_class(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 10)
    monkeypatch.setattr("tripspark.llm.bands.TILE", 10)
    base = [f"word{i}" for i in range(300)]
    texts = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(0, 300, 4)] + ["something else that is short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert got == {i: 0 for i in range(75)} | {75: 75}


def test_texts_that_share_an_id_keep_their_links(spark):
    a, b = ([f"{x}{i}" for i in range(200)] for x in "ab")
    rows = [(3, " ".join(a)), (5, " ".join(a[:-1])), (5, " ".join(b)), (9, " ".join(b[:-1])), (10, "none of these words")]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.kept) for r in got) == [(3, 3, True), (5, 3, False), (5, 3, False), (9, 3, False), (10, 10, True)]
