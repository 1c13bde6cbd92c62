"""The daily similarity chain and its backfill.

Stage 1 turns the trailing window of the read log into a reader
dictionary, an item dictionary and per-item reader sets (by index).
Stage 2 reads those exports and writes decoded pair scores.  Stage 3 reads
the scores and writes packed neighbour lists.  Stages talk only through
their written outputs, so each can be rerun or resumed on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dictionary as dic
from ..operators import neighbors as nb
from ..operators import similarity as sim
from ..operators.lineage import materialize
from ..operators.interactions import valid_interactions
from ..sources import exports as ex
from ..sources.read_log import scan_daily_window
from . import fs
from .common import log_run_date, read_log, run_date, work_dir


def _run_folder(spark: SparkSession, name: str, out_dir: str | None, day: dt.date) -> str:
    return f"{work_dir(spark, name, out_dir)}/{day.isoformat()}"


def write_user_sets(
    spark: SparkSession, interactions: DataFrame, folder: str, single_file: bool = True
) -> DataFrame:
    """Stage 1 outputs under ``folder`` (the run date's own folder, whose
    earlier contents for that date are replaced): ``user_dict`` and ``item_dict``
    (``key→idx`` text) and ``item_users`` (``idx→u{]u`` text).  Returns
    ``(item_id, item_idx, n_users, users)`` with reader IDs.

    The window's distinct edges are written once as a Parquet table in the
    run folder; every output reads from it instead of re-parsing the log."""
    edges_path = folder + "/edges"
    sim.distinct_edges(interactions).write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    users = dic.number_keys(edges.select(F.col("user_id").alias("key")))
    items = dic.number_keys(edges.select(F.col("item_id").alias("key")))
    users.write.mode("overwrite").parquet(folder + "/user_numbers")
    items.write.mode("overwrite").parquet(folder + "/item_numbers")
    users = spark.read.parquet(folder + "/user_numbers")
    items = spark.read.parquet(folder + "/item_numbers")
    ex.write_lines(ex.id_dictionary_lines(users), folder + "/user_dict", single_file, "overwrite")
    ex.write_lines(ex.id_dictionary_lines(items), folder + "/item_dict", single_file, "overwrite")
    encoded = (
        edges.join(users.select(F.col("key").alias("user_id"), F.col("idx").alias("user_idx")), "user_id")
        .join(items.select(F.col("key").alias("item_id"), F.col("idx").alias("item_idx")), "item_id")
    )
    sets = encoded.groupBy("item_idx").agg(F.array_sort(F.collect_list("user_idx")).alias("users"))
    ex.write_lines(ex.item_users_lines(sets), folder + "/item_users", single_file, "overwrite")
    by_item = edges.groupBy("item_id").agg(
        F.array_sort(F.collect_list("user_id")).alias("users"), F.count(F.lit(1)).alias("n_users")
    )
    return by_item.join(items.select(F.col("key").alias("item_id"), F.col("idx").alias("item_idx")), "item_id").select(
        "item_id", "item_idx", "n_users", "users"
    )


def read_log_to_user_sets(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, out_dir: str | None = None, single_file: bool = True
) -> DataFrame:
    """Daily job 1 for ``as_of``: reads only the window's partitions and
    writes the two dictionaries and the reader sets, each as one text file
    under the run date."""
    log = read_log(spark, tables_dir)
    day = log_run_date(spark, tables_dir, log, as_of)
    folder = _run_folder(spark, "user-sets", out_dir, day)
    return write_user_sets(spark, valid_interactions(scan_daily_window(log, day, days)), folder, single_file)


def similarity_from_exports(user_sets: DataFrame, item_dict: DataFrame, min_users: int = 10) -> DataFrame:
    """Stage 2 logic: reader sets by index plus the item dictionary to
    decoded ``(item_a, item_b, n_both, n_union, jaccard)``."""
    edges = materialize(user_sets.select("item_idx", F.explode("users").alias("user_idx")).distinct())
    pairs = sim.pair_scores_from_edges(edges, min_users, user="user_idx", item="item_idx")
    pairs = pairs.select(F.col("item_a").alias("a_idx"), F.col("item_b").alias("b_idx"), "n_both", "n_union", "jaccard")
    return dic.decode_item_pairs(pairs, item_dict, extra=("n_both", "n_union", "jaccard"))


def _stage1(spark, log, day, days, folder, single_file):
    write_user_sets(spark, valid_interactions(scan_daily_window(log, day, days)), folder, single_file)


def _stage2(spark, stage1, folder, min_users):
    sets = ex.read_item_users(spark.read.text(stage1 + "/item_users"))
    item_dict = ex.read_id_dictionary(spark.read.text(stage1 + "/item_dict"))
    ex.write_lines(
        ex.similarity_lines(similarity_from_exports(sets, item_dict, min_users)), folder + "/similarity", mode="overwrite"
    )


def _stage3(spark, stage2, folder):
    scores = ex.read_similarity(spark.read.text(stage2 + "/similarity"))
    lists = nb.neighbor_lists(scores)
    lists.write.mode("overwrite").parquet(folder + "/lists")
    ex.write_lines(ex.neighbor_list_lines(spark.read.parquet(folder + "/lists")), folder + "/lists_text", mode="overwrite")


def resumable_daily_chain(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    days: int = 30,
    min_users: int = 10,
    out_dir: str | None = None,
    max_launches: int = 3,
    single_file: bool = True,
) -> DataFrame:
    """Run stages 1-3 for one run date under ``<out_dir>/<date>/stageN``.

    Each finished stage leaves a ``_COMPLETE`` marker; on a new call,
    marked stages are skipped, and what an unfinished stage left in its
    folder is moved aside before it reruns, so the new output starts clean.  Each
    launch runs the first unfinished stage; at most ``max_launches``
    launches are made in one call.  Returns the final lists."""
    log = read_log(spark, tables_dir)
    day = log_run_date(spark, tables_dir, log, as_of)
    root = _run_folder(spark, "daily-chain", out_dir, day)
    folders = [f"{root}/stage{i}" for i in (1, 2, 3)]
    steps = [
        lambda: _stage1(spark, log, day, days, folders[0], single_file),
        lambda: _stage2(spark, folders[0], folders[1], min_users),
        lambda: _stage3(spark, folders[1], folders[2]),
    ]
    errors = []
    for _ in range(max_launches):
        pending = [i for i, f in enumerate(folders) if not fs.is_done(spark, f)]
        if not pending:
            break
        i = pending[0]
        try:
            fs.set_aside(spark, folders[i])
            steps[i]()
            fs.mark_done(spark, folders[i])
        except Exception as exc:  # the stage reruns on the next launch
            errors.append(exc)
    if not all(fs.is_done(spark, f) for f in folders):
        raise RuntimeError(f"daily chain for {day} unfinished after {max_launches} launches") from (
            errors[-1] if errors else None
        )
    return spark.read.parquet(folders[2] + "/lists")


def backfill_daily_similarity(
    spark: SparkSession,
    tables_dir: str,
    first=None,
    last=None,
    days: int = 30,
    min_users: int = 10,
    n_runs: int = 7,
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute the item similarity for each run date from ``first`` to
    ``last`` (default: the ``n_runs`` days ending on the newest day), each
    over its own trailing window, written to ``as_of=<date>`` folders.

    The interactions of the union of all windows are parsed once and
    written partitioned by ``ds``; each run then reads only its window's
    partitions of that table."""
    log = read_log(spark, tables_dir)
    end = log_run_date(spark, tables_dir, log, last)
    start = end - dt.timedelta(days=n_runs - 1) if first is None else run_date(log, first)
    root = work_dir(spark, "backfill", out_dir)
    span = (end - start).days + days
    staged = root + "/_interactions"
    interactions = valid_interactions(scan_daily_window(log, end, span))
    interactions.write.mode("overwrite").partitionBy("ds").parquet(staged)
    day = start
    while day <= end:
        window = spark.read.schema(interactions.schema).parquet(staged).where(
            F.col("ds").between(F.lit(day - dt.timedelta(days=days - 1)), F.lit(day))
        )
        scored = sim.item_jaccard(window, min_users)
        scored.write.mode("overwrite").parquet(f"{root}/runs/as_of={day.isoformat()}")
        day += dt.timedelta(days=1)
    out = spark.read.option("basePath", root + "/runs").parquet(root + "/runs")
    runs = out.select(F.col("as_of").cast("date").alias("as_of"), "item_a", "item_b", "n_both", "n_union", "jaccard")
    return runs.where(F.col("as_of").between(F.lit(start), F.lit(end)))
