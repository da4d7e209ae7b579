"""Leading eigenvectors against a dense eigendecomposition, on made-up graphs."""

import numpy as np
import pytest

from sociolab.operators.centrality import leading_vectors
from sociolab.plans.networks import eigenvector_centrality


def exact(names, edges):
    """The ones vector's projection on the leading eigenspace, scaled to a maximum of 1."""
    index = {v: i for i, v in enumerate(names)}
    a = np.zeros((len(names), len(names)))
    for u, v in edges:
        a[index[u], index[v]] = a[index[v], index[u]] = u != v
    values, vectors = np.linalg.eigh(a)
    top = vectors[:, values > values[-1] - 1e-9]
    x = top @ top.sum(axis=0)
    return dict(zip(names, x / x.max(), strict=True))


def random_graph(n, links, seed):
    rng = np.random.default_rng(seed)
    ring = [(i, (i + 1) % n) for i in range(n)]
    return ring + [(int(a), int(b)) for a, b in rng.integers(0, n, (links, 2))]


GRAPHS = {
    "pendant": (range(7), [(1, 2), (2, 3), (1, 3), (3, 4), (5, 6)]),
    "tied parts": (range(9), [(0, 1), (1, 2), (0, 2), (3, 4), (4, 5), (3, 5), (6, 7)]),
    "tied, of different shape": (range(8), [(0, 1), (0, 2), (0, 3), (0, 4), (5, 6), (6, 7), (5, 7)]),
    "star": (range(6), [(0, i) for i in range(1, 6)]),
    "path": (range(12), [(i, i + 1) for i in range(11)]),
    "no edges": (range(3), []),
    "one pair": (range(2), [(0, 1), (1, 0), (0, 1), (1, 1)]),
    "small": (range(40), random_graph(40, 90, 1)),
    "large": (range(2600), random_graph(2600, 9000, 2)),
}


def test_equals_dense_solution_at_every_size(spark):
    edges = spark.createDataFrame([(g, a, b) for g, (_, e) in GRAPHS.items() for a, b in e], "graph string, a int, b int")
    vertices = spark.createDataFrame([(g, v) for g, (names, _) in GRAPHS.items() for v in names], "graph string, v int")
    got = {(r.graph, r.v): r.centrality for r in leading_vectors(edges, vertices).collect()}
    assert len(got) == sum(len(names) for names, _ in GRAPHS.values())
    for graph, (names, links) in GRAPHS.items():
        for v, want in exact(names, links).items():
            assert got[graph, v] == pytest.approx(want, abs=1e-7), (graph, v)
    assert got["pendant", 0] == 0.0 and got["no edges", 1] == 1.0


def test_sessions_as_one_graph(spark):
    edges = spark.createDataFrame([("s", "1", "2"), ("t", "1", "2"), ("t", "2", "3"), ("t", "1", "3")], "session string, a string, b string")
    verts = spark.createDataFrame([("s", "1"), ("s", "2"), ("t", "1"), ("t", "2"), ("t", "3")], "session string, pid string")
    apart = {(r.session, r.pid): round(r.centrality, 9) for r in eigenvector_centrality(edges, verts).collect()}
    joint = {(r.session, r.pid): round(r.centrality, 9) for r in eigenvector_centrality(edges, verts, "global").collect()}
    assert set(apart.values()) == {1.0}
    assert joint == {("s", "1"): 0.0, ("s", "2"): 0.0, ("t", "1"): 1.0, ("t", "2"): 1.0, ("t", "3"): 1.0}
    with pytest.raises(ValueError):
        eigenvector_centrality(edges, verts, "team")


def test_no_graphs(spark):
    assert leading_vectors(spark.createDataFrame([], "graph string, a int, b int"), spark.createDataFrame([], "graph string, v int")).count() == 0
