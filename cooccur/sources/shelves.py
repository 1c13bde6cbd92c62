"""Readers' bookshelves: ``(uid, appudid, gid, added_at)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import item_key, reader_id


def shelf_edges(shelf_entries: DataFrame) -> DataFrame:
    """Distinct ``(user_id, item_id)`` shelf pairs under the log's identity
    rules; rows lacking a reader or a book are dropped and ``added_at``
    plays no part."""
    ided = shelf_entries.select(
        reader_id("uid", "appudid").alias("user_id"),
        item_key("gid").alias("item_id"),
    )
    return ided.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).distinct()


def user_shelves(shelf_entries: DataFrame) -> DataFrame:
    """``(user_id, items, n_items)``: each reader's distinct shelf books,
    sorted in binary order."""
    return shelf_edges(shelf_entries).groupBy("user_id").agg(
        F.array_sort(F.collect_list("item_id")).alias("items"),
        F.count(F.lit(1)).alias("n_items"),
    )
