import itertools
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from cooccur.operators import graph as g
from cooccur.operators import similarity as sim
from cooccur.operators import sketches as sk
from cooccur.plans import sketches as skp
from cooccur.plans import window
from tests.conftest import tables


def test_approx_readers_within_bounds(spark):
    d = tables("sf0.01")
    est = {r.item_id: r.n_users_est for r in skp.approx_item_readers(spark, d).collect()}
    exact = {r.item_id: r.n_users for r in window.item_user_sets(spark, d).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[i] - n) for i, n in exact.items()]
    assert all(e <= max(5, 0.10 * exact[i]) for e, i in zip(errs, exact))
    ok = sum(abs(est[i] - n) <= max(2, 0.05 * n) for i, n in exact.items())
    assert ok >= 0.95 * len(exact)


def test_approx_daily_readers_within_bounds(spark):
    d = tables("sf0.01")
    from cooccur.operators.interactions import valid_interactions
    from cooccur.plans.common import read_log

    inter = valid_interactions(read_log(spark, d))
    exact = {r.ds: (r.n, r.reads) for r in inter.groupBy("ds").agg(F.count_distinct("user_id").alias("n"), F.count("*").alias("reads")).collect()}
    got = {r.ds: (r.n_users_est, r.n_reads) for r in skp.approx_daily_readers(spark, d).collect()}
    assert set(got) == set(exact)
    for ds, (n, reads) in exact.items():
        assert got[ds][1] == reads
        assert abs(got[ds][0] - n) <= 0.03 * n


def test_bottom_k_estimates(spark):
    # Made-up readers: pairs of books with chosen overlaps, some larger
    # than the sketch so the estimate is sampled, not exact.
    rng = random.Random(7)
    rows = []
    for b in range(12):
        n = rng.choice([15, 40, 300, 900])
        shared = int(n * rng.choice([0.3, 0.6, 0.9]))
        for u in range(n):
            rows.append((f"a{b}-{u}", f"i_a{b}"))
        for u in range(n):
            rows.append((f"a{b}-{u}" if u < shared else f"b{b}-{u}", f"i_b{b}"))
    df = spark.createDataFrame(rows, "user_id string, item_id string")
    exact = {(r.item_a, r.item_b): r.jaccard for r in sim.item_jaccard(df, 10, self_pairs=False).collect()}
    est = {(r.item_a, r.item_b): r.jaccard_est for r in sk.approx_item_jaccard(df, 10, k=128).collect()}
    high = [p for p, j in exact.items() if j >= 0.5]
    assert sum(p in est for p in high) >= 0.99 * len(high)
    assert all(0.0 <= v <= 1.0 for v in est.values())
    good = sum(abs(v - exact.get(p, 0.0)) <= 0.1 for p, v in est.items())
    assert good >= 0.99 * len(est)
    assert all(a != b for a, b in est)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in nodes:
        comps[find(n)].append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{k:03d}" for k in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(nodes[k], nodes[k + 1]) for k in range(100, 119)]  # a long chain
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in g.connected_components(v, e).collect()}
    assert got == _union_find(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    nodes = [f"n{k}" for k in range(30)]
    w = {}
    for a, b in itertools.combinations(nodes[:25], 2):
        if rng.random() < 0.15:
            s = rng.random()
            w[(a, b)] = s
            w[(b, a)] = s
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame([(a, b, s) for (a, b), s in w.items()], "src string, dst string, weight double")
    got = {r.id: r.rank for r in g.pagerank(v, e).collect()}
    n = len(nodes)
    idx = {x: i for i, x in enumerate(nodes)}
    m = np.zeros((n, n))
    for (a, b), s in w.items():
        m[idx[a], idx[b]] = s
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0, None] * (m[out > 0] / out[out > 0, None])).sum(axis=0)
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) <= 1e-4 * r[idx[x]]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_label_propagation_separates_cliques(spark):
    a = [f"a{k}" for k in range(5)]
    b = [f"b{k}" for k in range(5)]
    edges = [(x, y, 1.0) for grp in (a, b) for x, y in itertools.combinations(grp, 2)] + [("a0", "b0", 0.1)]
    v = spark.createDataFrame([(n,) for n in a + b + ["lone"]], "id string")
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.id: r.label for r in g.label_propagation(v, e).collect()}
    assert len({got[x] for x in a}) == 1 and len({got[x] for x in b}) == 1
    assert got["a1"] != got["b1"] and got["lone"] == "lone"


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(400)]
    hub = [("h", f"s{i:03d}") for i in range(300)]
    e = spark.createDataFrame(chain + hub, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in sorted({x for p in chain + hub for x in p} | {"lone"})], "id string")
    got = {r.id: r.component for r in g.connected_components(v, e).collect()}
    assert all(got[x] == {"c": "c0000", "h": "h", "s": "h", "l": "lone"}[x[0]] for x in got)


def test_communities_cover_the_graph_in_several_groups(spark):
    from cooccur.plans import graph_reports as gr

    got = {r.item_id: r for r in gr.item_communities(spark, tables("sf0.01")).collect()}
    sizes = {}
    for r in got.values():
        sizes[r.community] = sizes.get(r.community, 0) + 1
    assert all(r.community_size == sizes[r.community] for r in got.values())
    assert 1 < len(sizes) < len(got)


def test_graph_reports_on_window(spark):
    from cooccur.plans import graph_reports as gr

    d = tables("sf0.01")
    sims = [r for r in window.item_jaccard(spark, d).collect()]
    nodes = sorted({r.item_a for r in sims})
    links = [(r.item_a, r.item_b) for r in sims if r.item_a < r.item_b and r.jaccard >= 0.2]
    want = _union_find(nodes, links)
    got = {r.item_id: (r.component, r.component_size) for r in gr.item_graph_components(spark, d).collect()}
    sizes = defaultdict(int)
    for c in want.values():
        sizes[c] += 1
    assert got == {n: (c, sizes[c]) for n, c in want.items()}

    ranks = {r.item_id: r.rank for r in gr.item_similarity_rank(spark, d).collect()}
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in sims:
        if r.item_a != r.item_b:
            m[idx[r.item_a], idx[r.item_b]] = r.jaccard
    out = m.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(3000):
        dangling = p[out == 0].sum()
        contrib = (p[out > 0, None] * (m[out > 0] / out[out > 0, None])).sum(axis=0)
        p = 0.15 / n + 0.85 * (contrib + dangling / n)
    assert set(ranks) == set(nodes)
    for x in nodes:
        assert abs(ranks[x] - p[idx[x]]) <= 1e-4 * p[idx[x]]
