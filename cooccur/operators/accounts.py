"""Devices and the registered readers who own them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import item_key, reader_id, usable


def sightings(fields: DataFrame) -> DataFrame:
    """``(uid, appudid, item_id, n)``: lines per combination of IDs, unusable
    ones as null, from ``fields(uid, appudid, gid)``.  Lines without a book
    stay, since they too tell whose device it is."""
    ids = fields.select(
        F.when(usable("uid"), F.col("uid")).alias("uid"), F.when(usable("appudid"), F.col("appudid")).alias("appudid"), item_key("gid").alias("item_id")
    )
    return ids.groupBy("uid", "appudid", "item_id").agg(F.count(F.lit(1)).alias("n"))


def device_owners(seen: DataFrame) -> DataFrame:
    """``(appudid, owner)`` for every device on which exactly one registered
    reader was ever seen."""
    both = seen.where(F.col("appudid").isNotNull() & F.col("uid").isNotNull())
    per_device = both.groupBy("appudid").agg(F.min("uid").alias("owner"), F.max("uid").alias("_other"))
    return per_device.where(F.col("owner") == F.col("_other")).drop("_other")


def linked_reads(seen: DataFrame, owners: DataFrame) -> DataFrame:
    """``(user_id, item_id, n_reads, n_guest_reads)`` with guest reads
    credited to the owner of the device, and to the device itself where it
    has none.  Reads are counted per device and book before they meet the
    owners, so a busy device is a few rows."""
    read = seen.where(F.col("item_id").isNotNull())
    own = read.where(F.col("uid").isNotNull()).select(F.col("uid").alias("user_id"), "item_id", "n", F.lit(0).cast("bigint").alias("guest"))
    guests = read.where(F.col("uid").isNull() & F.col("appudid").isNotNull()).join(owners, "appudid", "left")
    guests = guests.select(reader_id("owner", "appudid").alias("user_id"), "item_id", "n", F.col("n").alias("guest"))
    return own.unionByName(guests).groupBy("user_id", "item_id").agg(
        F.sum("n").cast("bigint").alias("n_reads"), F.sum("guest").cast("bigint").alias("n_guest_reads")
    )
