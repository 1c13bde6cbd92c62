"""Finding all pairs of similar sets without comparing all that overlap.

Two sets of Jaccard similarity ``t`` or more share so many members that they
also share one among the rarest of each: of ``n`` members it is enough to look
at all but the ``ceil(t * n) - 1`` most common ones (prefix filter).  Members
that everybody has are among the common ones, so they bring no pairs together.
What a pair can still share behind its first meeting bounds its similarity as
well (positional filter), and sets of too different sizes never meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lineage import materialize
from .similarity import item_sizes, score_pairs


def rare_members(edges: DataFrame, numerator: int, denominator: int, least: int) -> DataFrame:
    """``(item_id, user_id, n, place)``: the rarest books of every reader
    with ``n >= least`` books, as many as two similar readers need to meet;
    ``place`` counts a reader's books from the rarest one."""
    sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    # Equally common books follow each other by the first byte of a hash, then
    # by ID.  Ranking within and across these slots keeps a reader of very
    # many books from being sorted in one task.
    slot = F.struct("_spread", F.shiftrightunsigned(F.xxhash64("item_id"), 56).alias("_byte"))
    spread = edges.join(item_sizes(edges, out="_spread"), "item_id").join(sizes, "user_id").withColumn("_slot", slot)
    earlier = Window.partitionBy("user_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = spread.groupBy("user_id", "_slot").agg(F.count(F.lit(1)).alias("_held")).select(
        "user_id", "_slot", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("user_id", "_slot").orderBy("item_id"))
    ranked = spread.withColumn("_within", within).join(slots, ["user_id", "_slot"]).withColumn("place", F.col("_before") + F.col("_within"))
    needed = F.ceil(F.col("n") * numerator / F.lit(denominator))
    return ranked.where(F.col("place") <= F.col("n") - needed + 1).select("item_id", "user_id", "n", "place")


def candidate_readers(rare: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """``(item_a, item_b)``: pairs of readers that can be similar enough.
    Sizes are put in classes that only reach their neighbours, which keeps
    readers of few and of many books apart before they are joined."""
    size_class = F.floor(F.ln("n") / F.ln(F.lit(denominator / numerator)) + 1e-9)
    rows = rare.withColumn("_class", size_class)
    a = rows.select("item_id", "_class", F.struct("user_id", "n", "place").alias("a"))
    near = F.explode(F.array(F.col("_class") - 1, F.col("_class"), F.col("_class") + 1))
    b = rows.select("item_id", near.alias("_class"), F.struct("user_id", "n", "place").alias("b"))
    most = 1 + F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    # Behind the rarest book they share, a pair has at most this in common.
    possible = (numerator + denominator) * most >= numerator * (F.col("a.n") + F.col("b.n"))
    met = a.join(b, ["item_id", "_class"]).where((F.col("a.user_id") < F.col("b.user_id")) & possible)
    return met.select(F.col("a.user_id").alias("item_a"), F.col("b.user_id").alias("item_b")).distinct()


def similar_readers(edges: DataFrame, numerator: int = 3, denominator: int = 10, least: int = 5) -> DataFrame:
    """``(user_a, user_b, n_both, n_union, jaccard)`` for every two readers
    with at least ``least`` books each and a similarity of at least
    ``numerator / denominator``, judged on the exact counts.  ``edges`` are
    distinct ``(user_id, item_id)`` pairs."""
    kept = materialize(edges)
    pairs = materialize(candidate_readers(materialize(rare_members(kept, numerator, denominator, least)), numerator, denominator))
    scored = score_pairs(pairs, kept, user="item_id", item="user_id")
    return scored.where(denominator * F.col("n_both") >= numerator * F.col("n_union")).withColumnsRenamed({"item_a": "user_a", "item_b": "user_b"})
