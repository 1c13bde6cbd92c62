"""Per-item neighbour lists and rankings built from scored pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fan_out_pairs(scored: DataFrame) -> DataFrame:
    """Each ``(item_a, item_b, jaccard)`` row yields four list entries
    ``(item_id, member, jaccard)``: both items filed under both items.
    Duplicates are kept; the output has exactly four times the rows."""
    a, b, s = F.col("item_a"), F.col("item_b"), F.col("jaccard")
    entries = F.array(
        F.struct(a.alias("item_id"), a.alias("member"), s.alias("jaccard")),
        F.struct(a.alias("item_id"), b.alias("member"), s.alias("jaccard")),
        F.struct(b.alias("item_id"), a.alias("member"), s.alias("jaccard")),
        F.struct(b.alias("item_id"), b.alias("member"), s.alias("jaccard")),
    )
    return scored.select(F.inline(entries))


def _symmetric_entries(scored: DataFrame) -> DataFrame:
    # For a table that holds both directions of every pair, the four-way
    # fan-out reduces to (a, b, s) and (a, a, s) filed under a.
    a, b, s = F.col("item_a"), F.col("item_b"), F.col("jaccard")
    entries = F.array(
        F.struct(a.alias("item_id"), b.alias("member"), s.alias("jaccard")),
        F.struct(a.alias("item_id"), a.alias("member"), s.alias("jaccard")),
    )
    return scored.select(F.inline(entries))


def neighbor_lists(scored: DataFrame, exclude_self: bool = False, symmetric: bool = False) -> DataFrame:
    """``(item_id, neighbors)``: the distinct ``(item_id, jaccard)`` entries
    filed under each item, sorted by item then score, with no ranking or
    length limit.  An item lists itself once per distinct score among its
    pairs unless ``exclude_self``.

    ``symmetric=True`` is a shortcut for inputs that already contain both
    directions of every pair (such as :func:`item_jaccard` output); the
    result is the same.  Entries are deduplicated on their own key before
    the per-item aggregation."""
    entries = _symmetric_entries(scored) if symmetric else fan_out_pairs(scored)
    if exclude_self:
        entries = entries.where(F.col("item_id") != F.col("member"))
    distinct = entries.distinct()
    return distinct.groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("member").alias("item_id"), F.col("jaccard").alias("jaccard")))).alias(
            "neighbors"
        )
    )


def top_k_neighbors(scored: DataFrame, k: int = 20) -> DataFrame:
    """For each item, its ``k`` best other items by jaccard, then n_both,
    then item key: ``(item_id, neighbor_id, jaccard, n_both, rank)``.

    ``row_number() <= k`` lets Spark cut each item's rows to ``k`` inside
    every map task before the shuffle, so a hot item ships at most ``k``
    rows per task."""
    others = scored.where(F.col("item_a") != F.col("item_b"))
    w = Window.partitionBy("item_a").orderBy(F.col("jaccard").desc(), F.col("n_both").desc(), F.col("item_b").asc())
    ranked = others.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"),
        "jaccard", "n_both", F.col("rank").cast("int").alias("rank"),
    )


def attach_titles(top: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``item_name`` and ``neighbor_name`` from ``titles(item_id,
    name)``; rows without a title keep a null name."""
    t_item = titles.select(F.col("item_id"), F.col("name").alias("item_name"))
    t_nb = titles.select(F.col("item_id").alias("neighbor_id"), F.col("name").alias("neighbor_name"))
    out = top.join(t_item, "item_id", "left").join(t_nb, "neighbor_id", "left")
    return out.select("item_id", "item_name", "neighbor_id", "neighbor_name", "jaccard", "rank")
