"""The read log as a stream.

Sources are the log's Parquet files; new files are picked up as they land.
Stateless jobs write through Spark's file sink, whose commit log makes each
source row land exactly once across stops and restarts.  Whether a
reader-book edge was seen before is Spark's own streaming state
(``dropDuplicates``, kept in the state store with the query checkpoint).
Counts are written in ``foreachBatch`` as what each batch adds, under its
batch ID, and summed when they are read, so a batch writes no more than its
own keys, and one that is replayed after a failure rewrites its own addition
instead of counting twice.  Now and then a batch also writes the total so far,
which later reads start from.  State is kept per key in distributed tables (edges,
pairs), never as one collection per book.

At scale, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider before a query first starts, so the seen edges live on
executor disk rather than in executor memory.

Every job takes ``run_dir`` (default: a fresh folder under the session's
checkpoint folder) to hold its checkpoint, outputs and state; calling a job
again with the same ``run_dir`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import similarity as sim
from ..operators.interactions import classify_lines, detailed_interactions, keep_rows, valid_interactions
from ..operators.reading_order import exact_time, reading_sessions
from ..plans import fs
from ..plans.common import work_dir
from ..plans.window import ALL_DAYS_INTERACTIONS_SQL, EDGES_SQL
from ..sources.read_log import parse_event_log
from ..sources.tables import table_path

LOG_TABLE = "read_log"


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``(value, ds)`` rows from the log's Parquet files.  ``path`` is
    a folder of log files or one file (its folder is watched for that name)."""
    schema = spark.read.parquet(path).select("value", "ds").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not fs.is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder).select("value", "ds")
    return reader.parquet(path).select("value", "ds")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, out: str, chk: str, partition_by=None):
    w = df.writeStream.format("parquet").option("checkpointLocation", chk).trigger(availableNow=True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(out)


def stream_parse_read_log(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Ingest the log into a parsed event table partitioned by ``ds``,
    exactly once; returns the table after all available files are processed."""
    root = work_dir(spark, "stream-events", run_dir)
    events = parse_event_log(log_stream(spark, table_path(tables_dir, LOG_TABLE)))
    _run(_file_sink(events, root + "/events", root + "/_checkpoint", ["ds"]))
    return spark.read.schema(events.schema).parquet(root + "/events").select(*events.columns)


def stream_valid_interactions(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Append interactions to a table partitioned by ``ds`` and rejected
    lines, with reasons, to a quarantine table; each source row ends in
    exactly one of them.  Returns the interaction table."""
    root = work_dir(spark, "stream-interactions", run_dir)
    classified = classify_lines(log_stream(spark, table_path(tables_dir, LOG_TABLE)))
    good = keep_rows(classified, F.col("reason").isNull(), ["ds", "user_id", "item_id"])
    bad = keep_rows(classified, F.col("reason").isNotNull(), ["ds", "value", "reason"])
    q1 = _file_sink(good, root + "/interactions", root + "/_checkpoint_interactions", ["ds"])
    q2 = _file_sink(bad, root + "/quarantine", root + "/_checkpoint_quarantine", ["ds"])
    _run(q1)
    _run(q2)
    return spark.read.schema(good.schema).parquet(root + "/interactions").select("ds", "user_id", "item_id")


class SummedState:
    """Tables of counts by key, kept as the additions of each batch under
    ``<root>/<name>/batch=<n>`` and, after every ``TOTAL_EVERY`` batches, their
    total under ``<root>/<name>_total/batch=<n>``.  A finished folder is marked
    complete."""

    TOTAL_EVERY = 50

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id:08d}"

    def finished(self, name: str) -> list[int]:
        names = [n for n in fs.list_names(self.spark, f"{self.root}/{name}") if n.startswith("batch=")]
        return [int(n.split("=")[1]) for n in names if fs.is_done(self.spark, f"{self.root}/{name}/{n}")]

    def write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        p = self.path(name, batch_id)
        df.write.mode("overwrite").parquet(p)
        fs.mark_done(self.spark, p)
        return self.spark.read.schema(df.schema).parquet(p)

    def read(self, name: str, schema: str, keys: list[str], upto: int | None = None) -> DataFrame:
        """Counts by key over all batches, or those up to ``upto``."""
        def wanted(n: int) -> bool:
            return upto is None or n <= upto

        start = max(filter(wanted, self.finished(name + "_total")), default=-1)
        paths = [self.path(name, n) for n in self.finished(name) if n > start and wanted(n)]
        if start >= 0:
            paths.append(self.path(name + "_total", start))
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in keys))

    def add(self, delta: DataFrame, name: str, batch_id: int, keys: list[str]) -> DataFrame:
        """Save what a batch adds; returns it as written."""
        written = self.write(delta, name, batch_id)
        if (batch_id + 1) % self.TOTAL_EVERY == 0:
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in delta.schema)
            # A replayed batch starts from the total before it, not its own.
            before = self.read(name, schema, keys, batch_id - 1)
            total = before.unionByName(written).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in delta.columns if c not in keys))
            self.write(total, name + "_total", batch_id)
        return written


def tagged_edges(interactions: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, user_id, read, first)`` from a stream of interactions: one
    row per interaction with ``read = 1``, plus one row with ``first = 1``
    the first time each ``(*keys, user_id)`` edge is seen.

    First sightings come from ``dropDuplicates``, whose seen edges live in
    Spark's streaming state store, partitioned by key and saved with the
    query's checkpoint; no batch rereads earlier batches."""
    edges = interactions.select(*keys, "user_id")
    reads = edges.select(*keys, "user_id", F.lit(1).alias("read"), F.lit(0).alias("first"))
    firsts = edges.dropDuplicates([*keys, "user_id"]).select(*keys, "user_id", F.lit(0).alias("read"), F.lit(1).alias("first"))
    return reads.unionByName(firsts)


def _start_batches(tagged: DataFrame, per_batch, checkpoint: str):
    return (
        tagged.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _counting_stream(spark, tables_dir, run_dir, name, keys, max_files_per_trigger=None):
    root = work_dir(spark, name, run_dir)
    state = SummedState(spark, root)
    key_schema = ", ".join(f"{k} {'date' if k == 'ds' else 'string'}" for k in keys)
    schema = f"{key_schema}, n_users bigint, n_reads bigint"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(*keys).agg(
            F.sum("first").cast("bigint").alias("n_users"), F.sum("read").cast("bigint").alias("n_reads")
        )
        delta = state.add(delta, "counts", batch_id, keys)
        if "ds" in keys:
            # A day is complete when a later one arrives.  A batch publishes the
            # days it completes, and once more those that it adds late lines to.
            opened = state.read("counts", schema, keys, batch_id - 1).agg(F.max("ds")).first()[0]
            newest = max(filter(None, [opened, delta.agg(F.max("ds")).first()[0]]), default=None)
            if newest is not None:
                done = state.read("counts", schema, keys, batch_id).where(F.col("ds") < F.lit(newest))
                changed = delta.select("ds").distinct()
                if opened is not None:
                    changed = changed.unionByName(spark.createDataFrame([(opened,)], "ds date"))
                state.write(done.join(changed.distinct(), "ds", "left_semi").select(*done.columns), "complete_days", batch_id)

    src = log_stream(spark, table_path(tables_dir, LOG_TABLE), max_files_per_trigger)
    _run(_start_batches(tagged_edges(valid_interactions(src), keys), per_batch, root + "/_checkpoint"))
    if "ds" in keys:
        # The end of the input completes the day that is still open.
        counts = state.read("counts", schema, keys)
        last = counts.agg(F.max("ds")).first()[0]
        if last is not None:
            counts.where(F.col("ds") == F.lit(last)).write.mode("overwrite").parquet(root + "/last_day")
    return state, schema


def completed_days(spark: SparkSession, run_dir: str) -> DataFrame:
    """The published days of ``stream_daily_item_readers``, each as it was
    published last."""
    schema = "ds date, item_id string, n_users bigint, n_reads bigint"
    state = SummedState(spark, run_dir)
    published = spark.createDataFrame([], schema + ", batch int")
    for batch in state.finished("complete_days"):
        published = published.unionByName(spark.read.schema(schema).parquet(state.path("complete_days", batch)).withColumn("batch", F.lit(batch)))
    last = spark.read.schema(schema).parquet(run_dir + "/last_day").withColumn("batch", F.lit(2**31 - 1))
    rows = published.unionByName(last)
    newest = rows.groupBy("ds").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["ds", "batch"], "left_semi").drop("batch")


STREAM_ITEM_READERS_SQL = ALL_DAYS_INTERACTIONS_SQL + """
SELECT item_id, count(DISTINCT user_id) AS n_users, count(*) AS n_reads
FROM interactions GROUP BY item_id"""

STREAM_DAILY_ITEM_READERS_SQL = ALL_DAYS_INTERACTIONS_SQL + """
SELECT ds, item_id, count(DISTINCT user_id) AS n_users, count(*) AS n_reads
FROM interactions GROUP BY ds, item_id"""

STREAM_ITEM_JACCARD_SQL = ALL_DAYS_INTERACTIONS_SQL + "," + EDGES_SQL + """
SELECT item_a, item_b, n_both, n_union, jaccard FROM jac"""


def stream_item_readers(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per book, distinct readers and reads over everything streamed so far;
    every batch adds its counts."""
    state, schema = _counting_stream(spark, tables_dir, run_dir, "stream-item-readers", ["item_id"], max_files_per_trigger)
    return state.read("counts", schema, ["item_id"]).select("item_id", "n_users", "n_reads")


def stream_daily_item_readers(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per arrival day and book, distinct readers and reads.  Lines count on
    their arrival day ``ds``, so none is dropped for lateness; a day's row
    is final once a later day has arrived or the stream is drained."""
    state, schema = _counting_stream(
        spark, tables_dir, run_dir, "stream-daily-item-readers", ["ds", "item_id"], max_files_per_trigger
    )
    return state.read("counts", schema, ["ds", "item_id"]).select("ds", "item_id", "n_users", "n_reads")


PAIR_SCHEMA = "item_a string, item_b string, n_both bigint"


def stream_item_jaccard(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    min_users: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Item similarity over everything streamed so far, kept current batch
    by batch.

    State: seen edges (first sightings from the streaming state store, also
    appended to a table per batch so a reader's earlier books can be
    found), per-book reader counts and shared-reader counts of book pairs
    (``item_a < item_b``).  A batch's new edges add, per reader,
    the pairs between its new books and all its books, and writes only
    what it adds to the pair and book counts.  The similarity is read off the state for books
    with at least ``min_users`` readers."""
    root = work_dir(spark, "stream-item-jaccard", run_dir)
    state = SummedState(spark, root)
    size_schema = "item_id string, n_users bigint"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # This batch's first sightings, appended to the seen edges (one
        # partition per batch) so later batches can find a reader's books.
        new = state.write(batch.where(F.col("first") == 1).select("user_id", "item_id"), "seen", batch_id)
        seen_root = f"{root}/seen"
        upto = [
            f"{seen_root}/{n}"
            for n in fs.list_names(spark, seen_root)
            if n.startswith("batch=") and int(n.split("=")[1]) <= batch_id and fs.is_done(spark, f"{seen_root}/{n}")
        ]
        # Earlier books of this batch's readers only: the semi-join on the
        # batch's readers keeps the rest of the history out of the shuffle.
        readers = new.select("user_id").distinct()
        all_edges = spark.read.parquet(*upto).select("user_id", "item_id").join(readers, "user_id", "left_semi")
        old = all_edges.join(new, ["user_id", "item_id"], "left_anti")
        # new x new pairs through the bucketed self-join, new x old by a join
        nn = sim.co_occurrence_upper(new).select("item_a", "item_b", "n_both")
        no = (
            new.select("user_id", F.col("item_id").alias("x"))
            .join(old.select("user_id", F.col("item_id").alias("y")), "user_id")
            .select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_both"))
        )
        added = nn.unionByName(no).groupBy("item_a", "item_b").agg(F.sum("n_both").cast("bigint").alias("n_both"))
        state.add(added, "pairs", batch_id, ["item_a", "item_b"])
        state.add(new.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users")), "sizes", batch_id, ["item_id"])

    src = log_stream(spark, table_path(tables_dir, LOG_TABLE), max_files_per_trigger)
    _run(_start_batches(tagged_edges(valid_interactions(src), ["item_id"]), per_batch, root + "/_checkpoint"))
    sizes = state.read("sizes", size_schema, ["item_id"]).where(F.col("n_users") >= min_users)
    pairs = state.read("pairs", PAIR_SCHEMA, ["item_a", "item_b"])
    sa = sizes.select(F.col("item_id").alias("item_a"), F.col("n_users").alias("n_a"))
    sb = sizes.select(F.col("item_id").alias("item_b"), F.col("n_users").alias("n_b"))
    up = pairs.join(sa, "item_a").join(sb, "item_b")
    n_union = F.col("n_a") + F.col("n_b") - F.col("n_both")
    up = up.select("item_a", "item_b", "n_both", n_union.alias("n_union"), (F.col("n_both") / n_union).alias("jaccard"))
    down = up.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "n_both", "n_union", "jaccard")
    diag = sizes.select(
        F.col("item_id").alias("item_a"), F.col("item_id").alias("item_b"),
        F.col("n_users").alias("n_both"), F.col("n_users").alias("n_union"), F.lit(1.0).alias("jaccard"),
    )
    return up.unionByName(down).unionByName(diag)


READ_SCHEMA = "user_id string, at timestamp_ntz, item_id string, n bigint"


def client_times(interactions: DataFrame, late_days: int = 7) -> DataFrame:
    """Interactions with ``at``, their client time, and the ``reason`` for
    which a read can't be placed in a session: ``unreadable`` for no real date
    and time, ``late`` for one more than ``late_days`` before the arrival day
    and ``future`` for one after it; else null."""
    at = exact_time("time")
    timed = interactions.select("ds", "user_id", "item_id", at.alias("at"))
    days = F.date_diff(F.col("ds"), F.to_date("at"))
    reason = F.when(F.col("at").isNull(), "unreadable").when(days > late_days, "late").when(days < 0, "future")
    return timed.withColumn("reason", reason)


def stream_reading_sessions(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, minutes: int = 30, late_days: int = 7, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sittings of every reader over everything streamed so far: ``(user_id,
    session_start, session_end, n_reads, n_items)``.

    Phones upload some reads days late, so a read can extend or join sessions
    of earlier batches.  Batches therefore add their reads, counted by reader,
    moment and book, to a table, and sessions are drawn from that table: the
    result is the same however the log is cut into batches, and a batch costs
    no more than its own lines.  ``left_out`` under ``run_dir`` counts the
    reads without a usable time by ``ds`` and reason; see
    :func:`reads_left_out`."""
    root = work_dir(spark, "stream-sessions", run_dir)
    state = SummedState(spark, root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("ds", "reason", "user_id", "at", "item_id").agg(F.count(F.lit(1)).alias("n"))
        rows = state.write(counted, "batches", batch_id)
        keys = ["user_id", "at", "item_id"]
        state.add(rows.where("reason is null").groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n")), "reads", batch_id, keys)
        left = rows.where("reason is not null").groupBy("ds", "reason").agg(F.sum("n").cast("bigint").alias("n_reads"))
        state.add(left, "left_out", batch_id, ["ds", "reason"])

    src = log_stream(spark, table_path(tables_dir, LOG_TABLE), max_files_per_trigger)
    timed = client_times(detailed_interactions(src, ["time"]), late_days)
    _run(_start_batches(timed, per_batch, root + "/_checkpoint"))
    return reading_sessions(state.read("reads", READ_SCHEMA, ["user_id", "at", "item_id"]), minutes)


def reads_left_out(spark: SparkSession, run_dir: str) -> DataFrame:
    """``(ds, reason, n_reads)``: the reads that ``stream_reading_sessions``
    could not place, over all batches."""
    return SummedState(spark, run_dir).read("left_out", "ds date, reason string, n_reads bigint", ["ds", "reason"])


STREAM_READING_SESSIONS_SQL = ALL_DAYS_INTERACTIONS_SQL + r""",
timed AS (
  SELECT ds, user_id, item_id,
    CASE WHEN regexp_full_match(client_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN TRY_CAST(client_time AS TIMESTAMP) END AS read_at
  FROM ided WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
usable AS (SELECT * FROM timed WHERE CAST(read_at AS DATE) BETWEEN ds - 7 AND ds),
breaks AS (
  SELECT *, coalesce(read_at - lag(read_at) OVER (PARTITION BY user_id ORDER BY read_at) > INTERVAL 30 MINUTE, TRUE) AS opens FROM usable
),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY read_at RANGE UNBOUNDED PRECEDING) AS session FROM breaks)
SELECT user_id, min(read_at) AS session_start, max(read_at) AS session_end, count(*) AS n_reads, count(DISTINCT item_id) AS n_items
FROM numbered GROUP BY user_id, session"""
