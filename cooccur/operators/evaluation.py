"""Judging recommendations and similarity runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def relevant_books(read: DataFrame, shelves: DataFrame) -> DataFrame:
    """Distinct ``(user_id, item_id)`` of ``read`` that are not on the reader's
    shelf, for readers who have a shelf."""
    owners = shelves.select("user_id").distinct()
    return read.select("user_id", "item_id").distinct().join(owners, "user_id", "left_semi").join(shelves, ["user_id", "item_id"], "left_anti")


def recommendation_hits(recommended: DataFrame, read: DataFrame, shelves: DataFrame, n: int = 10) -> DataFrame:
    """``(k, n_readers, n_relevant, n_recommended, n_hits, precision,
    recall)`` for the cut-offs 1 to ``n``.

    A reader's relevant books are those of ``read(user_id, item_id)`` not on
    the reader's shelf in ``shelves(user_id, item_id)``.  Readers with a shelf
    and a relevant book are evaluated, whether or not
    ``recommended(user_id, item_id, rank)`` has anything for them.  A ratio
    without a divisor is null."""
    relevant = relevant_books(read, shelves)
    # One row per reader and book: which rank it had, and whether it was read.
    merged = relevant.withColumn("relevant", F.lit(1)).join(recommended.where(F.col("rank") <= n), ["user_id", "item_id"], "full")
    judged = merged.join(relevant.select("user_id").distinct(), "user_id", "left_semi")
    by_rank = judged.groupBy("rank").agg(F.count(F.lit(1)).alias("books"), F.count("relevant").alias("hits"))
    totals = relevant.agg(F.count_distinct("user_id").alias("n_readers"), F.count(F.lit(1)).alias("n_relevant"))
    cutoffs = totals.select(F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k"), "n_readers", "n_relevant")
    up_to = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = cutoffs.join(by_rank.where(F.col("rank").isNotNull()), F.col("k") == F.col("rank"), "left").select(
        "k", "n_readers", "n_relevant",
        F.coalesce(F.sum("books").over(up_to), F.lit(0)).alias("n_recommended"), F.coalesce(F.sum("hits").over(up_to), F.lit(0)).alias("n_hits"),
    )
    return counted.withColumn("precision", F.try_divide("n_hits", "n_recommended")).withColumn("recall", F.try_divide("n_hits", "n_relevant"))


def run_drift(runs: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """``(as_of, n_items, n_pairs, n_added, n_dropped, n_changed,
    mean_change)`` for every run date but the first, each compared with the
    one before it in ``run_dates``.

    ``runs(as_of, item_a, item_b, jaccard)`` holds every run's scored pairs
    with self pairs, which stand for the eligible books.  A pair's scores of
    all runs meet in one row."""
    others = runs.where(F.col("item_a") != F.col("item_b"))
    scores = [F.max(F.when(F.col("as_of") == F.lit(d), F.col("jaccard"))).alias(f"_{i}") for i, d in enumerate(run_dates)]
    steps = F.array(*[
        F.struct(F.lit(d).alias("as_of"), F.col(f"_{i}").alias("now"), F.col(f"_{i - 1}").alias("before")) for i, d in enumerate(run_dates) if i
    ])
    pairs = others.groupBy("item_a", "item_b").agg(*scores).select(F.inline(steps)).where(F.coalesce("now", "before").isNotNull())
    change = F.abs(F.col("now") - F.col("before"))
    counts = pairs.groupBy("as_of").agg(
        F.count("now").alias("n_pairs"), F.count_if(F.col("before").isNull()).alias("n_added"),
        F.count_if(F.col("now").isNull()).alias("n_dropped"), F.count_if(change > 0).alias("n_changed"), F.avg(change).alias("mean_change"),
    )
    items = runs.where(F.col("item_a") == F.col("item_b")).groupBy("as_of").agg(F.count(F.lit(1)).alias("n_items"))
    dates = runs.sparkSession.createDataFrame([(d,) for d in run_dates[1:]], "as_of date")
    return dates.join(items, "as_of", "left").join(counts, "as_of", "left").select(
        "as_of", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_items", "n_pairs", "n_added", "n_dropped", "n_changed")], "mean_change"
    )
