"""Approximate counting and similarity with bounded-size sketches.

* Distinct readers use Spark's HyperLogLog++ (``approx_count_distinct``):
  fixed-size registers per group, merged map-side, so a hot book costs the
  same as any other.
* Similar pairs use bottom-k (KMV) sketches: each book keeps the ``k``
  smallest 64-bit hashes of its readers.  For two books the ``k`` smallest
  hashes of the union of their sketches are a uniform sample of the union
  of their reader sets, and the share of that sample present in both
  sketches estimates the Jaccard similarity (standard error about
  ``sqrt(J(1-J)/k)``).  Books with at most ``k`` readers keep their whole
  set, so their scores are exact.  Candidate pairs are books whose
  sketches share a hash, found with the same bucketed self-join as the
  exact similarity but over at most ``k`` entries per book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lineage import materialize
from .similarity import co_occurrence_upper, distinct_edges, item_sizes

# Sketch size per book; 256 keeps the standard error under 0.032.
DEFAULT_K = 256
# Seed of the reader hash used by the sketches.
HASH_SEED = 42


def approx_distinct_readers(interactions: DataFrame, by: list[str], rsd: float = 0.02, user: str = "user_id") -> DataFrame:
    """``(*by, n_users_est, n_reads)``: HyperLogLog++ estimate of distinct
    readers per group with relative standard deviation ``rsd``, plus the
    exact row count."""
    return interactions.groupBy(*by).agg(
        F.approx_count_distinct(user, rsd).cast("bigint").alias("n_users_est"),
        F.count(F.lit(1)).alias("n_reads"),
    )


def bottom_k_sketches(edges: DataFrame, k: int = DEFAULT_K, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """``(item_id, h)`` rows: the ``k`` smallest reader hashes of each item.
    ``row_number() <= k`` is cut per task before the shuffle, so a hot item
    ships at most ``k`` rows per map task."""
    hashed = edges.select(F.col(item).alias("item_id"), F.xxhash64(F.col(user), F.lit(HASH_SEED)).alias("h"))
    w = Window.partitionBy("item_id").orderBy("h")
    return hashed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def approx_item_jaccard(
    interactions: DataFrame, min_users: int = 10, k: int = DEFAULT_K, min_estimate: float = 0.3
) -> DataFrame:
    """``(item_a, item_b, jaccard_est)`` for ordered pairs of distinct
    eligible items whose estimate is at least ``min_estimate``.

    Pairs scoring 0.5 or more are missed only when the estimate errs by
    more than 0.2, over six standard errors at the default ``k``."""
    edges = materialize(distinct_edges(interactions))
    eligible = item_sizes(edges).where(F.col("n_users") >= min_users).select("item_id")
    entries = materialize(bottom_k_sketches(edges.join(eligible, "item_id"), k))
    sketches = entries.groupBy("item_id").agg(F.array_sort(F.collect_list("h")).alias("s"))
    cand = co_occurrence_upper(entries.select(F.col("h").alias("_h"), "item_id"), user="_h", item="item_id")
    sa = sketches.select(F.col("item_id").alias("item_a"), F.col("s").alias("sa"))
    sb = sketches.select(F.col("item_id").alias("item_b"), F.col("s").alias("sb"))
    # The estimate is at most the shared hashes over the larger sketch, so
    # most pairs are dropped before any sketch is joined to them.
    sizes = materialize(entries.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")))
    n_a, n_b = (sizes.select(F.col("item_id").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    likely = cand.join(n_a, "item_a").join(n_b, "item_b").where(
        F.col("n_both") >= min_estimate * F.greatest("n_a", "n_b")
    )
    joined = likely.select("item_a", "item_b").join(sa, "item_a").join(sb, "item_b")
    union_k = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, k)
    both = F.array_intersect("sa", "sb")
    est = F.size(F.array_intersect(union_k, both)) / F.size(union_k)
    upper = joined.select("item_a", "item_b", est.alias("jaccard_est")).where(F.col("jaccard_est") >= min_estimate)
    lower = upper.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "jaccard_est")
    return upper.unionByName(lower)
