"""Graph queries against a dense power iteration and a recursive SQL statement."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tripspark.plans import zone_graph
from sql_check import assert_same_rows


def numpy_pagerank(edges: pd.DataFrame, d=0.85):
    nodes = sorted(set(edges.src) | set(edges.dst))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in edges.itertuples():
        w[idx[r.src], idx[r.dst]] += r.weight
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = (1 - d) / n + d * rank @ p
        if np.abs(nxt - rank).max() < 1e-16:
            rank = nxt
            break
        rank = nxt
    return dict(zip(nodes, rank))


def test_pagerank_matches_dense_iteration(spark, folder):
    y = pd.read_parquet(f"{folder}/yellow_trips.parquet")
    edges = y.groupby(["PULocationID", "DOLocationID"]).size().reset_index(name="weight")
    edges.columns = ["src", "dst", "weight"]
    want = numpy_pagerank(edges)
    got = {r.LocationID: r["rank"] for r in zone_graph.zone_flow_pagerank_query(spark, folder).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_pagerank_handles_dangling_and_self_loops(spark):
    # Node 3 has no out-edges; node 1 has a self-loop.
    rows = [(1, 1), (1, 2), (2, 3), (2, 1), (2, 1)]
    trips = spark.createDataFrame(rows, "PULocationID bigint, DOLocationID bigint")
    got = {r.LocationID: r["rank"] for r in zone_graph.zone_flow_pagerank(trips).collect()}
    edges = pd.DataFrame(rows, columns=["src", "dst"]).groupby(["src", "dst"]).size().reset_index(name="weight")
    want = numpy_pagerank(edges)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


@pytest.mark.parametrize("scale", ["folder", "odd_folder"])
def test_components_match_sql(spark, request, scale):
    f = request.getfixturevalue(scale)
    assert_same_rows(zone_graph.zone_connected_components_query(spark, f), f, zone_graph.ZONE_CONNECTED_COMPONENTS_SQL)
