"""Readers and reads by region tier and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def region_tiers(reads: DataFrame, area_tiers: DataFrame) -> DataFrame:
    """``reads`` with the ``tier`` of their ``userarea``, 0 for a code that is
    not listed.  A code listed twice has its smallest tier."""
    tiers = area_tiers.groupBy("userarea").agg(F.min("tier").alias("tier"))
    return reads.join(tiers, "userarea", "left").withColumn("tier", F.coalesce("tier", F.lit(0)))


def tier_genre_report(reads: DataFrame, genres: DataFrame) -> DataFrame:
    """``(level, tier, genre, n_reads, n_users, n_items)`` of
    ``reads(tier, user_id, item_id)``: a row for every tier and genre, every
    tier, every genre, and the total, which is there even without reads.
    ``genres(item_id, genre)`` has one row per book; others have genre ``''``.

    Reads are first counted per tier, reader and book.  All four levels come
    from that table in one aggregation; readers and books are counted exactly."""
    counted = reads.groupBy("tier", "user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    rows = counted.join(genres, "item_id", "left").select("tier", F.coalesce("genre", F.lit("")).alias("genre"), "user_id", "item_id", "n")
    # A row that counts nothing brings out the total of an empty table.
    names = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != "n"]
    nothing = rows.sparkSession.range(1).select(*names, F.lit(0).cast("bigint").alias("n"))
    levels = rows.unionByName(nothing).groupingSets([["tier", "genre"], ["tier"], ["genre"], []], "tier", "genre").agg(
        F.grouping_id().alias("_set"), F.sum("n").cast("bigint").alias("n_reads"),
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("item_id").alias("n_items"),
    )
    # One bit for each column that a level leaves out, the tier's first.
    level = F.element_at(F.array(*map(F.lit, ("tier_genre", "tier", "genre", "total"))), (F.col("_set") + 1).cast("int"))
    real = (F.col("_set") == 3) | F.col("tier").isNotNull() | F.col("genre").isNotNull()
    return levels.where(real).select(level.alias("level"), "tier", "genre", "n_reads", "n_users", "n_items")
