from collections import defaultdict, deque

import numpy as np
import pytest

from sociolab.plans import networks as nw
from sociolab.plans import networks_sql as q
from sociolab.sources.logs import read_log
from tests.helpers import event_rows, log_frame
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [(nw.run_final_edges, q.FINAL_EDGES_SQL), (nw.run_network_degree, q.NETWORK_DEGREE_SQL),
                                     (nw.run_network_summary, q.NETWORK_SUMMARY_SQL)])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), duck(sf001), sql) > 0


def _graphs(spark, data_dir):
    log = read_log(spark, data_dir)
    edges = nw.final_edges(log)
    verts = nw.vertices(log, edges)
    adj = defaultdict(lambda: defaultdict(set))
    for r in verts.collect():
        adj[r.session][r.pid]
    for r in edges.collect():
        adj[r.session][r.a].add(r.b)
        adj[r.session][r.b].add(r.a)
    return adj


def _brute_summary(g):
    n = len(g)
    m = sum(len(v) for v in g.values()) // 2
    tri = sum(1 for u in g for v in g[u] for w in g[v] if u < v < w and u in g[w])
    triples = sum(len(v) * (len(v) - 1) / 2 for v in g.values())
    diam = 0
    for s in g:
        dist = {s: 0}
        dq = deque([s])
        while dq:
            u = dq.popleft()
            for v in g[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    dq.append(v)
        diam = max(diam, max(dist.values()))
    xs, ys = [], []
    for u in g:
        for v in g[u]:
            xs.append(len(g[u]))
            ys.append(len(g[v]))
    assort = None
    if xs and np.std(xs) > 0:
        assort = float(np.corrcoef(xs, ys)[0, 1])
    return dict(n=n, m=m, density=(2 * m / (n * (n - 1)) if n >= 2 else None),
                transitivity=(3 * tri / triples if triples else None), diameter=diam if m else 0,
                assortativity=assort)


def test_summary_matches_brute_force(spark, sf001):
    graphs = _graphs(spark, sf001)
    got = {r.session: r for r in nw.run_network_summary(spark, sf001).collect()}
    checked = 0
    for session, g in graphs.items():
        want = _brute_summary(g)
        row = got[session]
        assert row.n == want["n"] and row.m == want["m"] and row.diameter == want["diameter"]
        for key in ("density", "transitivity", "assortativity"):
            if want[key] is None:
                assert getattr(row, key) is None
            else:
                assert getattr(row, key) == pytest.approx(want[key], abs=1e-9)
        checked += 1
    assert checked > 0


def test_centrality_matches_numpy(spark, sf001):
    graphs = _graphs(spark, sf001)
    got = {(r.session, r.pid): r.centrality for r in nw.run_eigenvector_centrality(spark, sf001).collect()}
    for session, g in graphs.items():
        names = sorted(g)
        index = {p: i for i, p in enumerate(names)}
        a = np.eye(len(names))
        for u in g:
            for v in g[u]:
                a[index[u], index[v]] = 1.0
        x = np.ones(len(names))
        for _ in range(5000):
            x = a @ x
            x = x / x.max()
        for p in names:
            assert got[(session, p)] == pytest.approx(x[index[p]], abs=1e-6)


def test_triangle_with_pendant(spark):
    f = "Experiment2/e2_2017-07-01_000001.csv"
    events = [(1, "clientLogIn", {"clientId": c}) for c in ["1", "2", "3", "4"]]
    events = [(i + 1, e, a) for i, (_, e, a) in enumerate(events)]
    events += [(10, "Connected", {"playerId1": "1", "playerId2": "2"}),
               (11, "Connected", {"playerId1": "2", "playerId2": "3"}),
               (12, "Connected", {"playerId1": "3", "playerId2": "1"}),
               (13, "Connected", {"playerId1": "3", "playerId2": "4"}),
               (14, "Connected", {"playerId1": "4", "playerId2": "2"}),
               (15, "Disconnected", {"playerId1": "2", "playerId2": "4"})]
    log = log_frame(spark, event_rows(f, events))
    row = nw.network_summary(log).first()
    assert row.n == 4 and row.m == 4
    assert row.density == pytest.approx(2 / 3)
    assert row.transitivity == pytest.approx(0.6)
    assert row.diameter == 2
