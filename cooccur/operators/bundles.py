"""Lists and sets of books to offer together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lineage import materialize
from .similarity import books_read_together, eligible_edges


def frequent_sets(edges: DataFrame, min_users: int = 10) -> DataFrame:
    """``(items, n_readers)`` for every set of two or more books that at least
    ``min_users`` readers have all read, from distinct ``(user_id, item_id)``
    edges; ``items`` are sorted.

    Sets grow by one book at a time.  Each reader's sets are rows of their
    first books and the last one; two that differ only in the last book make
    the next larger set.  Only sets with enough readers are kept and grow on,
    so the rows are bounded by what is found, and no task holds more than its
    share of them."""
    read = materialize(eligible_edges(edges, min_users).select("user_id", "item_id"))
    held = books_read_together(read).select(F.col("_u").alias("user_id"), F.array("item_a").alias("first"), F.col("item_b").alias("last"))
    found = []
    while not found or not found[-1].isEmpty():
        counts = held.groupBy("first", "last").agg(F.count(F.lit(1)).alias("n_readers"))
        found.append(materialize(counts.where(F.col("n_readers") >= min_users)))
        kept = materialize(held.join(found[-1], ["first", "last"], "left_semi"))
        pairs = kept.join(kept.withColumnRenamed("last", "_next"), ["user_id", "first"]).where(F.col("last") < F.col("_next"))
        held = pairs.select("user_id", F.array_append("first", F.col("last")).alias("first"), F.col("_next").alias("last"))
    sets = reduce(DataFrame.unionByName, found)
    return sets.select(F.array_append("first", F.col("last")).alias("items"), "n_readers")


def completed_lists(books: DataFrame, similar: DataFrame, genres: DataFrame, sizes: DataFrame, length: int = 20) -> DataFrame:
    """``(item_id, neighbor_id, source, rank)``: up to ``length`` other books
    for each of ``books(item_id)``: its ``similar(item_id, neighbor_id,
    rank)`` ones, then books of its genre, then any; the last two by readers
    in ``sizes(item_id, n_users)``.

    A list takes at most ``2 * length + 1`` books of a source before it is
    full, whatever else it holds, so only so many are kept of each genre and
    overall, and lists are put together without pairing books."""
    enough = 2 * length + 1
    most_read = [F.col("n_users").desc(), F.col("item_id")]

    def in_order(rows: DataFrame, key: str, item: str, place: str, out: str) -> DataFrame:
        entries = F.array_sort(F.collect_list(F.struct(place, item)))
        return rows.groupBy(key).agg(F.transform(entries, lambda e: e[item]).alias(out))

    per_genre = sizes.join(genres, "item_id").withColumn("_place", F.row_number().over(Window.partitionBy("genre").orderBy(*most_read)))
    by_genre = in_order(per_genre.where(F.col("_place") <= enough), "genre", "item_id", "_place", "_genre")
    top = sizes.orderBy(*most_read).limit(enough).withColumn("_all", F.lit(0)).withColumn("_place", F.struct(-F.col("n_users"), "item_id"))
    overall = in_order(top, "_all", "item_id", "_place", "_popular")
    own = in_order(similar.where(F.col("rank") <= length), "item_id", "neighbor_id", "rank", "_similar")
    none = F.array().cast("array<string>")
    sources = (
        books.select("item_id").distinct().withColumn("_all", F.lit(0))
        .join(own, "item_id", "left").join(genres, "item_id", "left").join(by_genre, "genre", "left").join(F.broadcast(overall), "_all", "left")
        .select("item_id", *[F.coalesce(c, none).alias(c) for c in ("_similar", "_genre", "_popular")])
    )
    merged = F.filter(F.array_distinct(F.concat("_similar", "_genre", "_popular")), lambda x: x != F.col("item_id"))
    listed = sources.select("item_id", "_similar", "_genre", F.posexplode(F.slice(merged, 1, length)).alias("_at", "neighbor_id"))
    source = (
        F.when(F.array_contains("_similar", F.col("neighbor_id")), "similar")
        .when(F.array_contains("_genre", F.col("neighbor_id")), "genre").otherwise("popular")
    )
    return listed.select("item_id", "neighbor_id", source.alias("source"), (F.col("_at") + 1).cast("int").alias("rank"))
