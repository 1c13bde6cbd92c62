"""Recommendations from book pairs against a plain version."""

import random

import pytest
from pyspark.sql import functions as F

from cooccur.operators import recommend as rec


def plain(shelves, pairs, n):
    want = set()
    for user, own in shelves.items():
        scores = {}
        for (a, b), weight in pairs.items():
            if a in own and b not in own:
                scores[b] = scores.get(b, 0) + weight
        best = sorted(scores, key=lambda b: (-scores[b], b))[:n]
        want |= {(user, b, scores[b], rank) for rank, b in enumerate(best, 1)}
    return want


@pytest.mark.parametrize("lowest", [1, 0, -3])
def test_best_books_are_exact_for_any_weights(spark, lowest):
    rng = random.Random(lowest)
    books = [f"i{k}" for k in range(60)]
    # Few different weights make many ties; i0 is paired with every book.
    pairs = {(a, b): rng.choice([lowest, 1, 2, 3, 40, 500]) for a in books for b in books if a != b and ("i0" in (a, b) or rng.random() < 0.3)}
    shelves = {f"u{k}": {"i0", *rng.sample(books, rng.randrange(12))} for k in range(80)} | {"u_all": set(books[:55]), "u_new": {"unknown"}}
    owned = spark.createDataFrame([(u, b) for u, own in shelves.items() for b in own], "user_id string, item_id string")
    weighted = spark.createDataFrame([(a, b, w) for (a, b), w in pairs.items()], "item_a string, item_b string, weight bigint")
    got = {tuple(r) for r in rec.recommend_from_pairs(owned, weighted, 4).collect()}
    assert got == plain(shelves, pairs, 4)


def test_weak_pairs_of_a_popular_book_are_not_read(spark):
    pairs = spark.range(1, 1001).select(F.lit("hot").alias("item_a"), F.format_string("i%04d", "id").alias("item_b"), F.col("id").alias("weight"))
    shelf = spark.createDataFrame([("u", "hot", 1000, True)], "user_id string, item_a string, best bigint, plain boolean")
    limits = rec.reading_limits(shelf.select("user_id", F.col("item_a").alias("item_id")), shelf, pairs, 10).collect()
    assert [(r.user_id, r.cut, r.need) for r in limits] == [("u", 991, 0)]
