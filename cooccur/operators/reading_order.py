"""The order in which readers take up books, and how reads relate to the
moments at which books were put on the shelf."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of the server time up to the hour, ``yyyy-MM-dd HH``.
HOUR = 13


def first_reads(reads: DataFrame) -> DataFrame:
    """``(user_id, item_id, ds, server_time)``: the earliest read of every
    book by every reader, by arrival day and then server time as text."""
    earliest = F.min(F.struct("ds", "server_time"))
    return reads.groupBy("user_id", "item_id").agg(earliest.alias("_first")).select("user_id", "item_id", "_first.ds", "_first.server_time")


def next_items(firsts: DataFrame) -> DataFrame:
    """``(item_id, next_item_id)``: one row for each book a reader took up
    and the one directly after it; books of the same moment follow each other
    by ID.

    A reader's books are ordered hour by hour, and the last book of an hour is
    then followed by the first one of the next.  A shared account with a
    million books is thus spread over its hours instead of sorted in one
    task; text sorts the same by its first characters."""
    hours = firsts.withColumn("_hour", F.substring("server_time", 1, HOUR))
    slot = ["user_id", "ds", "_hour"]
    within = hours.select(
        "item_id", F.lead("item_id").over(Window.partitionBy(*slot).orderBy("server_time", "item_id")).alias("next_item_id")
    )
    moment = F.struct("server_time", "item_id")
    ends = hours.groupBy(*slot).agg(F.min(moment)["item_id"].alias("first"), F.max(moment)["item_id"].alias("last"))
    between = ends.select(
        F.col("last").alias("item_id"), F.lead("first").over(Window.partitionBy("user_id").orderBy("ds", "_hour")).alias("next_item_id")
    )
    return within.unionByName(between).where(F.col("next_item_id").isNotNull())


def next_item_transitions(reads: DataFrame) -> DataFrame:
    """``(item_id, next_item_id, n_readers, share)``: how many readers took up
    a book directly after another, of ``reads(ds, user_id, item_id,
    server_time)``, and their share among all who went on from that book."""
    steps = next_items(first_reads(reads)).groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("n_readers"))
    onward = F.sum("n_readers").over(Window.partitionBy("item_id"))
    return steps.select("item_id", "next_item_id", "n_readers", (F.col("n_readers") / onward).alias("share"))


def exact_time(text: Column | str) -> Column:
    """A real date and time written ``yyyy-MM-dd HH:mm:ss``, without a time
    zone; null for any other text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), text.try_cast("timestamp_ntz"))


def reads_from_shelf(reads: DataFrame, adds: DataFrame) -> DataFrame:
    """Per book of ``reads(user_id, item_id, server_time)``, how its reads
    relate to the times at which the same reader added the book to the shelf,
    from ``adds(user_id, item_id, added_at)``: ``(item_id, n_reads, n_never,
    n_shelved, n_undated, n_later, mean_days)``.

    A read counts in the first group that fits: never added, added at or
    before the read, added or read at an unknown time, added later only.
    ``mean_days`` is the mean time since the latest add before a read.

    Reads and adds of one reader and book are put in one order of time, so
    each read finds the latest add before it in a single pass; the reads of
    one moment are counted before that."""
    counted = reads.groupBy("user_id", "item_id", "server_time").agg(F.count(F.lit(1)).alias("n"))
    known = reads.select("user_id", "item_id").distinct()
    no_time = F.lit(None).cast("timestamp_ntz")
    events = counted.select(
        "user_id", "item_id", exact_time("server_time").alias("at"), F.lit(1).alias("is_read"), "n", no_time.alias("added_at")
    ).unionByName(
        adds.select("user_id", "item_id", F.col("added_at").cast("timestamp_ntz").alias("added_at")).distinct()
        .join(known, ["user_id", "item_id"], "left_semi")
        .select("user_id", "item_id", F.col("added_at").alias("at"), F.lit(0).alias("is_read"), F.lit(0).cast("bigint").alias("n"), "added_at")
    )
    pair = Window.partitionBy("user_id", "item_id")
    # Adds come before the reads of the same moment.
    so_far = pair.orderBy("at", "is_read").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.select(
        "item_id", "is_read", "n", "at",
        F.last("added_at", ignorenulls=True).over(so_far).alias("latest"),
        F.min("is_read").over(pair).alias("_least"),
        F.max(F.when((F.col("is_read") == 0) & F.col("added_at").isNull(), 1).otherwise(0)).over(pair).alias("_undated"),
    ).where("is_read = 1")
    group = (
        F.when(F.col("_least") == 1, "never")
        .when(F.col("at").isNotNull() & F.col("latest").isNotNull(), "shelved")
        .when(F.col("at").isNull() | (F.col("_undated") == 1), "undated")
        .otherwise("later")
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("latest"), F.col("at")) / F.lit(1e6)
    grouped = placed.select("item_id", "n", group.alias("_group"), (seconds / 86400 * F.col("n")).alias("_days"))

    def reads_in(name: str) -> Column:
        return F.sum(F.when(F.col("_group") == name, F.col("n")).otherwise(0)).cast("bigint").alias(f"n_{name}")

    return grouped.groupBy("item_id").agg(
        F.sum("n").cast("bigint").alias("n_reads"), *map(reads_in, ("never", "shelved", "undated", "later")),
        F.sum(F.when(F.col("_group") == "shelved", F.col("_days"))).alias("_days"),
    ).withColumn("mean_days", F.try_divide("_days", "n_shelved")).drop("_days")


def reading_sessions(reads: DataFrame, minutes: int = 30) -> DataFrame:
    """``(user_id, session_start, session_end, n_reads, n_items)`` from
    ``reads(user_id, at, item_id, n)``: reads of one reader at most
    ``minutes`` apart, directly or through others, belong together.

    Times are compared within each day of a reader first; what a day needs to
    know of earlier ones is the time of their last read and the start of their
    last session.  A device that many people share is thus spread over its
    days instead of sorted in one task."""
    day = ["user_id", "_day"]
    times = reads.select("user_id", F.to_date("at").alias("_day"), "at").distinct()
    before = Window.partitionBy("user_id").orderBy("_day")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    ends = times.groupBy(*day).agg(F.max("at").alias("_last")).select(*day, F.lag("_last").over(before).alias("_before"))
    within = Window.partitionBy(*day).orderBy("at")
    previous = F.coalesce(F.lag("at").over(within), "_before")
    far = previous.isNull() | (F.timestamp_diff("SECOND", previous, F.col("at")) > 60 * minutes)
    starts = times.join(ends, day).select(*day, "at", F.when(far, F.col("at")).alias("_start"))
    carried = starts.groupBy(*day).agg(F.max("_start").alias("_latest")).select(*day, F.last("_latest", ignorenulls=True).over(earlier).alias("_carried"))
    own = F.last("_start", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = starts.withColumn("_own", own).join(carried, day).select("user_id", "at", F.coalesce("_own", "_carried").alias("session_start"))
    return reads.join(placed, ["user_id", "at"]).groupBy("user_id", "session_start").agg(
        F.max("at").alias("session_end"), F.sum("n").cast("bigint").alias("n_reads"), F.count_distinct("item_id").alias("n_items")
    )
