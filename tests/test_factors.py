import random
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from cooccur.operators import factors


def test_unseen_recommendations_match_brute_force(spark):
    # Made-up reads: 40 readers over 30 books, one reader who has read
    # almost everything, so several seen-count groups are used.
    rng = random.Random(11)
    rows = [(f"u{u}", f"i_{b}") for u in range(40) for b in range(30) if rng.random() < 0.2]
    rows += [("heavy", f"i_{b}") for b in range(27)]
    inter = spark.createDataFrame(rows, "user_id string, item_id string")
    model, users, items, counts = factors.fit_implicit_factors(inter, rank=4, max_iter=5)
    seen = counts.select("user_idx", "item_idx")
    recs = factors.recommend_unseen(model, seen, n=5, growth=2).collect()

    uf = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    seen_by = {}
    for r in seen.collect():
        seen_by.setdefault(r.user_idx, set()).add(r.item_idx)
    got = {}
    for r in recs:
        got.setdefault(r.user_idx, []).append((r.rank, r.item_idx, r.score))
    for u, vec in uf.items():
        scores = sorted(((float(vec @ f), i) for i, f in itf.items() if i not in seen_by.get(u, set())), reverse=True)
        mine = sorted(got.get(u, []))
        assert len(mine) == min(5, len(scores))
        assert [r for r, _, _ in mine] == list(range(1, len(mine) + 1))
        assert not any(i in seen_by.get(u, set()) for _, i, _ in mine)
        if scores:
            kth = scores[len(mine) - 1][0]
            assert min(s for _, _, s in mine) >= kth - 1e-4
    heavy = users.where(F.col("key") == "heavy").first().idx
    assert len(got[heavy]) == 3


def test_lists_end_before_all_books_are_scored(spark, monkeypatch):
    # Made-up factors: a few books have long vectors, as popular ones do.
    rng = np.random.default_rng(5)
    books = (rng.random((400, 4)) * np.r_[np.ones(40), np.full(360, 0.01)][:, None]).astype(np.float32)
    books[50] = books[51]
    readers = np.vstack([rng.random((59, 4)), [[0.5, -0.5, 0.5, -0.5]]]).astype(np.float32)
    table = "id int, features array<float>"
    model = SimpleNamespace(
        userFactors=spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(readers)], table),
        itemFactors=spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(books)], table),
    )
    # Reader 0 has seen all popular books, so only the others are left.
    known = [(0, i) for i in range(40)] + [(u, (7 * u) % 40) for u in range(1, 60)]
    seen = spark.createDataFrame(known + known[:5], "user_idx int, item_idx int")
    rounds, scored = [], factors._scored
    monkeypatch.setattr(factors, "_scored", lambda r, *rest: rounds.append(r.count()) or scored(r, *rest))
    monkeypatch.setattr(factors, "BOOKS", 50)
    monkeypatch.setattr(factors, "READERS", 25)
    got = {}
    for r in factors.recommend_unseen(model, seen, n=5, growth=3, first=30).orderBy("user_idx", "rank").collect():
        got.setdefault(r.user_idx, []).append(r.item_idx)
    scores = (readers.astype(float) @ books.astype(float).T).astype(np.float32)
    for u, i in known:
        scores[u, i] = -np.inf
    assert got == {u: np.lexsort((np.arange(400), -scores[u]))[:5].tolist() for u in range(60)}
    assert rounds[0] == 60 and len(rounds) > 1 and rounds[1] < 10
