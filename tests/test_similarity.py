import itertools
from collections import defaultdict

from pyspark.sql import functions as F
from cooccur.operators import neighbors as nb
from cooccur.operators import recommend as rec
from cooccur.operators import similarity as sim
from cooccur.sources import exports as ex

# A small reading history (item, reader), with a repeated read of i_A by u1
# and a book (i_E) read twice by one reader.
GOLDEN = [
    ("i_A", "u1"), ("i_A", "u2"), ("i_A", "u3"), ("i_A", "u1"),
    ("i_B", "u2"), ("i_B", "u3"), ("i_B", "u4"),
    ("i_C", "u1"), ("i_C", "u2"), ("i_C", "u3"),
    ("i_D", "u5"), ("i_D", "u6"),
    ("i_E", "u1"), ("i_E", "u1"),
    ("i_F", "u4"), ("i_F", "u7"),
]


def golden(spark):
    return spark.createDataFrame([(u, i) for i, u in GOLDEN], "user_id string, item_id string")


def brute_jaccard(rows, min_users):
    sets = defaultdict(set)
    for u, i in rows:
        sets[i].add(u)
    elig = {i: s for i, s in sets.items() if len(s) >= min_users}
    out = {}
    for a, b in itertools.product(elig, elig):
        both = len(elig[a] & elig[b])
        if both:
            union = len(elig[a] | elig[b])
            out[(a, b)] = (both, union, both / union)
    return out


def test_golden_similarity(spark):
    got = {(r.item_a, r.item_b): (r.n_both, r.n_union, r.jaccard) for r in sim.item_jaccard(golden(spark), 2).collect()}
    assert len(got) == 13
    assert got[("i_A", "i_B")] == (2, 4, 0.5) and got[("i_B", "i_A")] == (2, 4, 0.5)
    assert got[("i_A", "i_C")] == (3, 3, 1.0)
    assert got[("i_B", "i_F")] == (1, 4, 0.25)
    assert got[("i_D", "i_D")] == (2, 2, 1.0)
    assert ("i_E", "i_E") not in got
    assert got == brute_jaccard([(u, i) for i, u in GOLDEN], 2)


def test_heavy_reader_buckets_are_exact(spark):
    # One reader of 60 books and a few ordinary ones; a tiny chunk forces
    # the heavy reader's books into many bucket pairs.
    rows = [("heavy", f"i_{k:02d}") for k in range(60)]
    rows += [(f"u{k}", f"i_{k % 7:02d}") for k in range(40)]
    rows += [(f"v{k}", f"i_{(k * 3) % 11:02d}") for k in range(40)]
    df = spark.createDataFrame(rows, "user_id string, item_id string")
    small = {tuple(r[:2]): tuple(r[2:]) for r in sim.item_jaccard(df, 1, chunk=4).collect()}
    big = {tuple(r[:2]): tuple(r[2:]) for r in sim.item_jaccard(df, 1, chunk=10_000).collect()}
    assert small == big
    assert {k: v for k, v in small.items()} == brute_jaccard(rows, 1)


def test_plan_has_no_product_join(spark):
    plan = sim.item_jaccard(golden(spark), 2)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_golden_lists(spark):
    scored = sim.item_jaccard(golden(spark), 2)
    lines = sorted(r.value for r in ex.neighbor_list_lines(nb.neighbor_lists(scored, symmetric=True)).collect())
    assert lines == [
        "(i_A,i_A|0.5{]i_A|1.0{]i_B|0.5{]i_C|1.0)",
        "(i_B,i_A|0.5{]i_B|0.25{]i_B|0.5{]i_B|1.0{]i_C|0.5{]i_F|0.25)",
        "(i_C,i_A|1.0{]i_B|0.5{]i_C|0.5{]i_C|1.0)",
        "(i_D,i_D|1.0)",
        "(i_F,i_B|0.25{]i_F|0.25{]i_F|1.0)",
    ]
    general = sorted(r.value for r in ex.neighbor_list_lines(nb.neighbor_lists(scored)).collect())
    assert general == lines
    no_self = {r.item_id: [e.item_id for e in r.neighbors] for r in nb.neighbor_lists(scored, exclude_self=True).collect()}
    assert "i_D" not in no_self and no_self["i_B"] == ["i_A", "i_C", "i_F"]


def test_sets_threshold_and_count(spark):
    sets = {r.item_id: (r.users, r.n_users) for r in sim.item_user_sets(golden(spark)).collect()}
    assert sets["i_A"] == (["u1", "u2", "u3"], 3) and sets["i_E"] == (["u1"], 1)
    assert sim.filter_min_users(sim.item_user_sets(golden(spark)), 2).count() == 5
    assert sim.eligible_item_count(golden(spark), 2).first().n_items == 5
    assert sim.eligible_item_count(golden(spark), 99).first().n_items == 0


def test_golden_recommendations(spark):
    scored = sim.item_jaccard(golden(spark), 2, self_pairs=False)
    shelves = sim.distinct_edges(golden(spark)).where(F.col("item_id") != "i_E")
    got = [(r.user_id, r.item_id, r.score, r.rank) for r in rec.recommend_from_pairs(shelves, rec.count_weights(scored)).collect()]
    got.sort()
    assert got == [
        ("u1", "i_B", 1_000_000_000, 1),
        ("u2", "i_F", 250_000_000, 1),
        ("u3", "i_F", 250_000_000, 1),
        ("u4", "i_A", 500_000_000, 1),
        ("u4", "i_C", 500_000_000, 2),
        ("u7", "i_B", 250_000_000, 1),
    ]


def test_set_jaccard_and_score_pairs(spark):
    a = spark.createDataFrame([("u1", "x"), ("u1", "y"), ("u2", "x")], "user_id string, item_id string")
    b = spark.createDataFrame([("u1", "y"), ("u1", "z"), ("u3", "x")], "user_id string, item_id string")
    got = {r.user_id: (r.n_both, r.n_union, r.jaccard) for r in sim.set_jaccard(a, b).collect()}
    assert got == {"u1": (1, 3, 1 / 3), "u2": (0, 1, 0.0), "u3": (0, 1, 0.0)}
    edges = sim.distinct_edges(golden(spark))
    pairs = spark.createDataFrame(
        [("i_A", "i_B", 0.1), ("i_A", "i_B", 0.1), ("i_Z", "i_Y", 0.2), ("i_A", "i_Z", 0.3), ("i_F", "i_F", 1.0)],
        "item_a string, item_b string, old_jaccard double",
    )
    rows = sorted(tuple(r) for r in sim.score_pairs(pairs, edges).collect())
    assert rows == sorted([
        ("i_A", "i_B", 0.1, 2, 4, 0.5), ("i_A", "i_B", 0.1, 2, 4, 0.5),
        ("i_Z", "i_Y", 0.2, 0, 0, 0.0), ("i_A", "i_Z", 0.3, 0, 3, 0.0), ("i_F", "i_F", 1.0, 2, 2, 1.0),
    ])
    assert sim.filter_positive_similarity(sim.score_pairs(pairs, edges)).count() == 3


def test_score_against_all(spark):
    edges = sim.distinct_edges(golden(spark))
    got = {(r.probe_id, r.item_id): (r.n_both, r.n_union) for r in sim.score_against_all(["i_A"], edges).collect()}
    assert got[("i_A", "i_A")] == (3, 3) and got[("i_A", "i_D")] == (0, 5) and len(got) == 6
    unread = [tuple(r)[2:] for r in sim.score_against_all(["i_Z"], edges).where("item_id = 'i_A'").collect()]
    assert unread == [(0, 3, 0.0)]
    assert sim.score_against_all([], edges).count() == 0


def test_score_reader_sets_from_outside_the_log(spark):
    edges = sim.distinct_edges(golden(spark))
    # Made-up probes: one shares two readers with the log, one shares none,
    # one has no readers, and one is not asked for.
    sets = spark.createDataFrame(
        [("new", "u1"), ("new", "u2"), ("new", "u2"), ("new", "x1"), ("new", None), ("apart", "x2"), ("other", "u1")],
        "probe_id string, user_id string",
    )
    rows = sim.score_sets_against_all(["new", "apart", "empty"], sets, edges).collect()
    got = {(r.probe_id, r.item_id): (r.n_both, r.n_union, r.jaccard) for r in rows}
    assert len(rows) == len(got) == 18
    assert got[("new", "i_A")] == (2, 4, 0.5) and got[("new", "i_D")] == (0, 5, 0.0)
    assert got[("apart", "i_A")] == (0, 4, 0.0) and got[("empty", "i_A")] == (0, 3, 0.0)


def test_top_k(spark):
    scored = sim.item_jaccard(golden(spark), 2)
    got = [(r.item_id, r.neighbor_id, r.rank) for r in nb.top_k_neighbors(scored, 1).orderBy("item_id").collect()]
    assert got == [("i_A", "i_C", 1), ("i_B", "i_A", 1), ("i_C", "i_A", 1), ("i_F", "i_B", 1)]


def test_skewed_reader_and_hot_book(spark):
    # Made-up skew: one reader (a shared device) reads 1,300 books, above
    # the default bucketing threshold, and one book is read by a third of
    # all readers.
    rows = [("shared-device", f"i_{k:05d}") for k in range(1300)]
    rows += [(f"u{k}", "i_hot") for k in range(700)]
    rows += [(f"u{k}", f"i_{k % 50:05d}") for k in range(1400)]
    df = spark.createDataFrame(rows, "user_id string, item_id string")
    bucketed = sim.item_jaccard(df, 2)
    plain = sim.item_jaccard(df, 2, chunk=10**9)
    assert bucketed.count() == plain.count()
    assert bucketed.exceptAll(plain).count() == 0
    hot = {r.item_b: r.n_both for r in bucketed.where(F.col("item_a") == "i_hot").collect()}
    assert hot["i_hot"] == 700 and hot["i_00000"] == 14
