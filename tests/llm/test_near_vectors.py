"""Near vectors against all pairs compared in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tripspark.llm import near_vectors as module
from tripspark.llm.near_vectors import near_vectors
from tripspark.llm.tiles import in_tiles


@pytest.mark.parametrize("tile", [module.TILE, 70])
def test_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(module, "TILE", tile)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 24))
    rows = [(int(i), (centres[i % 12] + draw.standard_normal(24) * draw.choice([0.0, 0.2, 0.35])).tolist(), int(i % 12 // 6)) for i in range(500)]
    odd = [(500, None, 0), (501, [0.0] * 24, 0), (502, [float("nan")] * 24, 0), (503, [None] * 24, 0), (504, rows[0][1], None), (505, [], 0), (506, rows[0][1][:5], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in ((i, np.array(v), l) for i, v, l in rows)])
    label = np.array([l for _, _, l in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(500)
    while (new := np.where(linked, root, 500).min(1)).tolist() != root.tolist():
        root = new
    assert [got[i].n_links for i in range(500)] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(500)] == root.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(500, 507))
    assert near_vectors(table.limit(0)).count() == 0


def test_vectors_of_a_small_label_are_compared_in_one_place(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(module, "in_tiles", lambda *args: dealt.append(in_tiles(*args)) or dealt[-1])
    draw = np.random.default_rng(4)
    rows = [(i, draw.standard_normal(64).tolist(), i % 3) for i in range(200)]
    # A doubled vector and a vector that comes twice are copies of it; so are zeros of either sign.
    rows += [(200, [2 * x for x in rows[0][1]], 0), (1, rows[1][1], 1), (201, [0.0, -2.0], 0), (202, [-0.0, -1.0], 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert dealt[0].count() == 201
    linked = {0: (1, 0), 200: (1, 0), 1: (1, 1), 201: (1, 201), 202: (1, 201)}
    assert found == {i: linked.get(i, (0, i)) for i in range(203)}


def test_rows_that_share_an_id_join_their_links(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [1.0, 0.1], 0), (3, [0.1, 1.0], 0), (None, [1.0, 0.0], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1, True), (2, 1, 1, False), (3, 2, 1, False), (3, 2, 1, False), (None, 0, None, True)]


@pytest.mark.parametrize("dimension", [1, 3, 64, 301])
def test_every_near_pair_is_within_a_block(dimension):
    draw = np.random.default_rng(dimension)
    vectors = np.repeat(draw.standard_normal((40, dimension)), 5, 0) + 0.25 * draw.standard_normal((200, dimension))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = (unit @ module.rotation(dimension)).astype(np.float32)
    near = set(zip(*np.nonzero(unit @ unit.T >= 0.93)))
    assert near <= set(zip(*module.within_a_block(turned, turned, 0.93)))
