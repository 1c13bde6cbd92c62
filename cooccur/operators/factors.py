"""Implicit-feedback matrix factorisation with Spark ML's ALS.

Readers and books get latent factors from read counts (implicit
preference with confidence ``1 + alpha * reads``).  Recommendations are the
highest-scoring books a reader has not seen.

A score is at most the product of the lengths of both vectors, and few books
have long ones.  Readers are therefore scored against the books with the
longest vectors first and leave as soon as no shorter vector can reach their
list any more.  The lists are the same as after scoring every book.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .dictionary import number_keys
from .lineage import checkpoint_dir, materialize

#: Readers and books that meet in one group, and scores held at a time.
READERS, BOOKS, SCORES = 20_000, 16_384, 1 << 21


def fit_implicit_factors(
    interactions: DataFrame,
    rank: int = 16,
    max_iter: int = 10,
    reg: float = 0.1,
    alpha: float = 10.0,
    seed: int = 7,
):
    """Fit ALS on ``(user_id, item_id)`` interaction rows.

    Returns ``(model, users, items, counts)``: the fitted model, the reader
    and book dictionaries ``(key, idx)`` and the per-edge read counts
    ``(user_idx, item_idx, reads)``."""
    checkpoint_dir(interactions.sparkSession)
    counts = interactions.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("float").alias("reads"))
    counts = materialize(counts)
    users = materialize(number_keys(counts.select(F.col("user_id").alias("key"))))
    items = materialize(number_keys(counts.select(F.col("item_id").alias("key"))))
    encoded = (
        counts.join(users.select(F.col("key").alias("user_id"), F.col("idx").cast("int").alias("user_idx")), "user_id")
        .join(items.select(F.col("key").alias("item_id"), F.col("idx").cast("int").alias("item_idx")), "item_id")
        .select("user_idx", "item_idx", "reads")
    )
    encoded = materialize(encoded)
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True,
        userCol="user_idx", itemCol="item_idx", ratingCol="reads", seed=seed,
        coldStartStrategy="drop", nonnegative=False, checkpointInterval=5,
    )
    return als.fit(encoded), users, items, encoded


def _vectors(table: pa.Table) -> np.ndarray:
    values = table.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(table), -1)


def _best_books(readers: pa.Table, books: pa.Table, n: int) -> Iterator[pa.Table]:
    """The ``n`` best unseen books of each reader among ``books``, without
    those below the reader's ``least`` score."""
    books = books.sort_by("item_idx")
    ids, book_vectors = books.column("item_idx").to_numpy(), _vectors(books).T
    step = max(1, SCORES // len(ids))
    for at in range(0, len(readers), step):
        some = readers.slice(at, step)
        # Rounded, so that equal vectors have equal scores.
        scores = (_vectors(some) @ book_vectors).astype(np.float32)
        seen = some.column("seen").combine_chunks()
        rows = np.repeat(np.arange(len(some)), seen.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        scores[rows, np.searchsorted(ids, seen.flatten().to_numpy(zero_copy_only=False))] = -np.inf
        least = some.column("least").to_numpy()
        if len(ids) > n:
            least = np.maximum(least, np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n])
        row, col = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        found = scores[row, col]
        order = np.lexsort((col, -found, row))
        row, col, found = row[order], col[order], found[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < n
        users = some.column("user_idx").to_numpy()
        yield pa.table({"user_idx": users[row[kept]], "item_idx": ids[col[kept]], "score": found[kept]})


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _scored(readers: DataFrame, books: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """``(user_idx, item_idx, score)``: at least the ``n`` best unseen
    ``books`` of each reader that reach the reader's ``least`` score.  Readers
    and books are dealt into groups of bounded size that meet pair by pair."""
    shares = -(-readers.count() // READERS) or 1
    parts = -(-books.count() // BOOKS) or 1
    part = F.pmod(F.xxhash64("item_idx"), F.lit(parts)).cast("int")
    known = (
        seen.join(books.select("item_idx"), "item_idx", "left_semi")
        .groupBy("user_idx", part.alias("_part")).agg(F.collect_set("item_idx").alias("seen"))
    )
    left = (
        readers.select("user_idx", "features", "least", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
        .join(known, ["user_idx", "_part"], "left")
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<int>")))
        .withColumn("_share", F.pmod(F.xxhash64("user_idx"), F.lit(shares)).cast("int"))
    )
    right = books.select("item_idx", "features", part.alias("_part"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("_share"))

    def best(some: pa.Table, others: pa.Table) -> pa.Table:
        empty = pa.table({"user_idx": pa.array([], pa.int32()), "item_idx": pa.array([], pa.int32()), "score": pa.array([], pa.float32())})
        return pa.concat_tables([empty, *_best_books(some, others, n)]) if len(some) and len(others) else empty

    return left.groupBy("_share", "_part").cogroup(right.groupBy("_share", "_part")).applyInArrow(best, "user_idx int, item_idx int, score float")


def recommend_unseen(model: ALSModel, seen: DataFrame, n: int = 10, growth: int = 4, first: int = 4096) -> DataFrame:
    """``(user_idx, item_idx, score, rank)``: each reader's ``n`` best books
    not in ``seen`` ``(user_idx, item_idx)``, ties by item index.

    About ``first`` books with the longest vectors are scored first, then
    ``growth`` times as many in all, and so on, each time only for readers
    whose list could still change."""
    seen = seen.select("user_idx", "item_idx")
    books = materialize(model.itemFactors.select(F.col("id").alias("item_idx"), "features", _length("features").alias("length")))
    total, ranks = books.count(), []
    while (rank := first * growth ** len(ranks)) < total:
        ranks.append(1 - rank / total)
    ends = books.agg(F.percentile_approx("length", ranks)).first()[0] if ranks else []
    readers = materialize(
        model.userFactors.select(F.col("id").alias("user_idx"), "features", _length("features").alias("length"), F.lit(float("-inf")).alias("least"))
    )
    w = Window.partitionBy("user_idx").orderBy(F.col("score").desc(), F.col("item_idx").asc())
    lists, held, above = [], None, float("inf")
    for end in [*ends, -1.0]:
        found = _scored(readers, books.where((F.col("length") > end) & (F.col("length") <= above)), seen, n)
        found = found if held is None else found.unionByName(held)
        best = materialize(found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n))
        above = end
        if end < 0:
            lists.append(best)
            break
        # The margin covers the rounding of scores.
        last = best.where(F.col("rank") == n).select("user_idx", F.col("score").cast("double").alias("_last"))
        reach = F.col("length") * F.lit(end * (1 + 1e-6))
        readers = materialize(
            readers.join(last, "user_idx", "left").where(F.col("_last").isNull() | (reach >= F.col("_last")))
            .select("user_idx", "features", "length", F.coalesce("_last", "least").alias("least"))
        )
        lists.append(best.join(readers, "user_idx", "left_anti"))
        if readers.isEmpty():
            break
        held = best.drop("rank").join(readers, "user_idx", "left_semi")
    out = lists[0]
    for more in lists[1:]:
        out = out.unionByName(more)
    return out.select("user_idx", "item_idx", F.col("score").cast("double").alias("score"), F.col("rank").cast("int"))
