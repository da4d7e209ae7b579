"""Diameters against breadth-first search from every vertex."""

import random
from collections import defaultdict, deque

from sociolab.operators.distances import diameters


def brute(edges):
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    longest = 0
    for start in near:
        hops, queue = {start: 0}, deque([start])
        while queue:
            v = queue.popleft()
            for w in near[v] - hops.keys():
                hops[w] = hops[v] + 1
                queue.append(w)
        longest = max(longest, *hops.values())
    return longest


def test_paths_trees_and_random_graphs(spark):
    rng = random.Random(6)
    graphs = {
        "path": [(i, i + 1) for i in range(15)],
        "ring": [(i, (i + 1) % 16) for i in range(16)],
        "star": [(0, i) for i in range(1, 200)],
        "tree": [(i, rng.randrange(max(0, i - 40), i)) for i in range(1, 200)],
        "random": [(rng.randrange(150), rng.randrange(150)) for _ in range(230)],  # several parts, loops and repeats
        "pairs": [(2 * i, 2 * i + 1) for i in range(100)] + [(1000, 1001), (1001, 1002)],
        "complete": [(i, j) for i in range(12) for j in range(i)],
    }
    rows = [(name, str(a), str(b)) for name, edges in graphs.items() for a, b in edges]
    got = dict(map(tuple, diameters(spark.createDataFrame(rows, "graph string, a string, b string")).collect()))
    assert got == {name: brute(edges) for name, edges in graphs.items()}


def test_no_edges(spark):
    assert diameters(spark.createDataFrame([("g", "1", "1")], "graph string, a string, b string")).count() == 0
