"""Per-reader recommendations from bookshelves and item similarities.

A candidate is a book paired with some shelf book and not itself on the
shelf; its score sums integer weights over the shelf books it pairs with.
Weights are integers (similarity times 10^9) so that sums, and therefore
rankings and ties, do not depend on the order of floating-point additions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lineage import materialize

SCALE = 1_000_000_000


def rank_top_n(scores: DataFrame, n: int = 10, key: str = "user_id", item: str = "item_id", score: str = "score") -> DataFrame:
    """Keep each key's ``n`` highest scores, ties by item ascending, with
    ``rank`` 1..n.  ``row_number() <= n`` is cut per task before the
    shuffle."""
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(item).asc())
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(key, item, score, F.col("rank").cast("int").alias("rank"))


def _open_scores(shelves: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(user_id, item_id, score)``: summed weights of the
    ``candidates(user_id, item_id, weight)`` that are not on the shelf.  The
    shelf takes part in the sum with weight 0 and marks the books a reader
    owns, so one shuffle of partial sums removes them."""
    cand = candidates.select("user_id", "item_id", "weight", F.lit(0).alias("owned"))
    own = shelves.select("user_id", "item_id", F.lit(0).cast("bigint").alias("weight"), F.lit(1).alias("owned"))
    scores = cand.unionByName(own).groupBy("user_id", "item_id").agg(
        F.sum("weight").cast("bigint").alias("score"), F.max("owned").alias("owned")
    )
    return scores.where("owned = 0").drop("owned")


def _weight_class(weight) -> Column:
    # The number of binary digits; weights below one share the lowest class.
    return F.length(F.bin(F.greatest(weight, F.lit(0))))


def reading_limits(shelves: DataFrame, listed: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """``(user_id, cut, need)``: which pairs of a reader's shelf books can
    matter for the reader's ``n`` best books.

    The strongest pairs of every shelf book alone give ``n`` books a score of
    at least ``floor``.  A book whose weights all lie below ``cut`` stays under
    it, because ``cut`` is chosen so that the shelf books' weights, each taken
    as ``cut`` or as the book's ``best`` one if that is less, add up to
    ``floor`` at most.  ``need`` is ``floor`` without that sum.  Readers with
    fewer than ``n`` such books, or with weights that are null or negative,
    have the cut 0 and no ``need``: all their pairs count.

    ``listed(user_id, item_a, best, plain)`` holds the shelf books with pairs."""
    strongest = Window.partitionBy("item_a").orderBy(F.col("weight").desc())
    heads = pairs.withColumn("_at", F.row_number().over(strongest)).where(F.col("_at") <= 2 * n)
    first = _open_scores(shelves, listed.join(heads, "item_a").select("user_id", F.col("item_b").alias("item_id"), "weight"))
    floors = rank_top_n(first, n).where(F.col("rank") == n).select("user_id", F.col("score").alias("floor"))
    weakest = Window.partitionBy("user_id").orderBy("best", "item_a")
    books = (
        listed.join(floors, "user_id", "left")
        .withColumn("_left", F.count(F.lit(1)).over(Window.partitionBy("user_id")) - F.row_number().over(weakest) + 1)
        .withColumn("_before", F.sum("best").over(weakest.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("best"))
    )
    limits = books.groupBy("user_id").agg(
        F.max(F.expr("(floor - _before) div _left")).alias("_even"), F.count(F.lit(1)).alias("_books"), F.bool_and("plain").alias("_plain"),
        F.max("floor").alias("floor"), F.collect_list("best").alias("_best"),
    )
    # Reading below the even share, the more so the more books there are,
    # leaves fewer books whose score is in doubt.
    cut = F.when(F.col("_plain"), F.expr("_even * (_books + 1) div (2 * _books)"))
    limits = limits.withColumn("cut", F.coalesce(cut, F.lit(0)))
    rest = F.aggregate("_best", F.lit(0).cast("bigint"), lambda total, best: total + F.least(best, F.col("cut")))
    return limits.select("user_id", "cut", F.when(F.col("cut") > 0, F.col("floor") - rest).alias("need"))


def recommend_from_pairs(shelves: DataFrame, weighted_pairs: DataFrame, n: int = 10) -> DataFrame:
    """``(user_id, item_id, score, rank)``.

    ``shelves`` holds distinct ``(user_id, item_id)``; ``weighted_pairs``
    holds ``(item_a, item_b, weight)`` with one row per pair and no self
    pairs.

    Popular books stand on many shelves and have many partners, so joining
    every shelf book to all its partners grows with the square of the data.
    :func:`reading_limits` tells for each reader which pairs are too weak to
    bring a book among the ``n`` best.  The others are joined by class of
    weight, and the books that can still get there are scored over the whole
    shelf, so the result is exact."""
    pairs = materialize(weighted_pairs.select("item_a", "item_b", "weight"))
    shelves = materialize(shelves.select("user_id", "item_id"))
    books = pairs.groupBy("item_a").agg(
        F.greatest(F.max("weight"), F.lit(0)).alias("best"), (F.min(F.coalesce("weight", F.lit(-1))) >= 0).alias("plain")
    )
    listed = materialize(shelves.withColumnRenamed("item_id", "item_a").join(books, "item_a"))
    limited = listed.join(reading_limits(shelves, listed, pairs, n), "user_id").where(F.col("best") >= F.col("cut"))
    classes = F.explode(F.sequence(_weight_class(F.col("cut")), _weight_class(F.col("best"))))
    strong = (
        limited.withColumn("_class", classes).join(pairs.withColumn("_class", _weight_class(F.col("weight"))), ["item_a", "_class"])
        .where((F.col("cut") == 0) | (F.col("weight") >= F.col("cut")))
    )
    # A book's weights below the cut add at most what was set aside for them.
    gains = strong.groupBy("user_id", "item_b").agg(
        F.sum(F.col("weight") - F.least("best", "cut")).alias("_gain"), F.max("need").alias("need")
    )
    possible = gains.where(F.col("need").isNull() | (F.col("_gain") >= F.col("need"))).select("user_id", "item_b")
    whole = possible.join(listed.select("user_id", "item_a"), "user_id").join(pairs, ["item_a", "item_b"])
    return rank_top_n(_open_scores(shelves, whole.withColumnRenamed("item_b", "item_id")), n)


def export_weights(similarities: DataFrame) -> DataFrame:
    """``(item_a, item_b, weight)`` from exported scores: self pairs
    dropped, a repeated pair counted once with its largest score, weight
    ``round(jaccard * 10^9)``."""
    pairs = similarities.where(F.col("item_a") != F.col("item_b")).groupBy("item_a", "item_b").agg(
        F.max("jaccard").alias("jaccard")
    )
    return pairs.select("item_a", "item_b", F.round(F.col("jaccard") * F.lit(float(SCALE))).cast("bigint").alias("weight"))


def count_weights(scored: DataFrame) -> DataFrame:
    """``(item_a, item_b, weight)`` from computed pairs: self pairs dropped,
    weight ``floor(n_both * 10^9 / n_union)`` in exact integer arithmetic."""
    others = scored.where(F.col("item_a") != F.col("item_b"))
    weight = F.expr(f"n_both * {SCALE} div n_union").cast("bigint")
    return others.select("item_a", "item_b", weight.alias("weight"))
