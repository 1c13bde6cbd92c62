"""Reports on readers: what they read next, who they are, where they are,
what they would like, and how well recommendations serve them.

Every job reads its tables from ``tables_dir``; the run date ``as_of``
defaults to the newest day of the log.  The SQL constants state the same
results for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import ITEM_PREFIX, item_key, reader_id
from ..operators import accounts, bundles, erasure, evaluation, neighbors, reading_order, recommend, segments, set_join
from ..operators import interactions as inter
from ..operators import similarity as sim
from ..operators.lineage import materialize
from ..sources.catalog import item_genres, parse_item_catalog, select_item_attributes
from ..sources.read_log import scan_daily_window
from ..sources.shelves import shelf_edges
from ..sources.tables import read_table, to_date
from .common import log_run_date, read_log, window_interactions, window_lines, work_dir
from .window import ALL_DAYS_INTERACTIONS_SQL, EDGES_SQL, INTERACTIONS_SQL, SHELF_SQL

# --- next_book_transitions ---------------------------------------------------------

NEXT_BOOK_TRANSITIONS_SQL = INTERACTIONS_SQL + """,
firsts AS (
  SELECT user_id, item_id, min({'ds': ds, 'server_time': server_time}) AS first
  FROM ided WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
),
steps AS (
  SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY first.ds, first.server_time, item_id) AS next_item_id FROM firsts
),
counts AS (SELECT item_id, next_item_id, count(*) AS n_readers FROM steps WHERE next_item_id IS NOT NULL GROUP BY ALL)
SELECT item_id, next_item_id, n_readers, n_readers / sum(n_readers) OVER (PARTITION BY item_id) AS share FROM counts"""


def next_book_transitions(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Which book readers take up directly after each book, for read-next
    suggestions."""
    return reading_order.next_item_transitions(inter.detailed_interactions(window_lines(spark, tables_dir, as_of, days), ["server_time"]))


# --- link_guest_reads ---------------------------------------------------------------

LINK_GUEST_READS_SQL = ALL_DAYS_INTERACTIONS_SQL + """,
owners AS (
  SELECT appudid, min(uid) AS owner FROM ided
  WHERE appudid NOT IN ('', '0', '-1') AND uid NOT IN ('', '0', '-1') GROUP BY appudid HAVING count(DISTINCT uid) = 1
),
linked AS (
  SELECT CASE WHEN uid IN ('', '0', '-1') THEN coalesce(owner, user_id) ELSE user_id END AS user_id, item_id, uid IN ('', '0', '-1') AS guest
  FROM ided LEFT JOIN owners USING (appudid) WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT user_id, item_id, count(*) AS n_reads, count(*) FILTER (WHERE guest) AS n_guest_reads FROM linked GROUP BY user_id, item_id"""


def link_guest_reads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads per reader and book over all days, with guest reads credited to
    the registered reader who owns the device.  The owners are written to
    ``<out_dir>/device_owners`` for other jobs; the folder must be new."""
    out = work_dir(spark, "linked-reads", out_dir)
    seen = materialize(accounts.sightings(inter.event_fields(read_log(spark, tables_dir), ["uid", "appudid", "gid"])))
    owners = accounts.device_owners(seen)
    owners.write.parquet(out + "/device_owners")
    return accounts.linked_reads(seen, spark.read.schema(owners.schema).parquet(out + "/device_owners"))


# --- region_genre_report ------------------------------------------------------------

GENRES_SQL = r"""
genre_values AS (
  SELECT 'i_' || f[1] AS item_id, list_filter(list_transform(range(1, CAST((len(f) - 1) // 2 AS BIGINT) + 1),
    lambda i: {'k': regexp_replace(f[2 * i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'v': f[2 * i + 1]}), lambda e: e.k = 'category')[-1].v AS genre
  FROM (SELECT string_split(value, chr(9)) AS f FROM book_catalog)
),
genres AS (SELECT item_id, min(genre) AS genre FROM genre_values WHERE genre <> '' GROUP BY item_id)"""

REGION_GENRE_REPORT_SQL = INTERACTIONS_SQL + "," + GENRES_SQL + """,
placed AS (
  SELECT coalesce(t.tier, 0) AS tier, coalesce(g.genre, '') AS genre, i.user_id, i.item_id
  FROM ided i LEFT JOIN (SELECT userarea, min(tier) AS tier FROM area_tiers GROUP BY userarea) t USING (userarea) LEFT JOIN genres g USING (item_id)
  WHERE i.user_id IS NOT NULL AND i.item_id IS NOT NULL
)
SELECT CASE grouping(tier, genre) WHEN 0 THEN 'tier_genre' WHEN 1 THEN 'tier' WHEN 2 THEN 'genre' ELSE 'total' END AS level,
       tier, genre, count(*) AS n_reads, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM placed GROUP BY GROUPING SETS ((tier, genre), (tier), (genre), ())"""


def region_genre_report(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Readers, books and reads by region tier and genre with subtotals, to
    see whether regions read differently enough for similarities of their own."""
    reads = inter.detailed_interactions(window_lines(spark, tables_dir, as_of, days), params=["userarea"])
    tiered = segments.region_tiers(reads, read_table(spark, tables_dir, "area_tiers"))
    return segments.tier_genre_report(tiered, item_genres(parse_item_catalog(read_table(spark, tables_dir, "book_catalog"))))


# --- evaluate_recommendations -------------------------------------------------------


def evaluate_recommendations(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, ahead: int = 7, min_users: int = 10, n: int = 10
) -> DataFrame:
    """How many of the books that readers opened in the last ``ahead`` days
    stood on the lists they would have been given before.  Recommendations
    come from the window and the shelves as they were ``ahead`` days before
    ``as_of``, so nothing later leaks into them."""
    log = read_log(spark, tables_dir)
    end = log_run_date(spark, tables_dir, log, as_of)
    cut = end - dt.timedelta(days=ahead)
    entries = read_table(spark, tables_dir, "shelf_entries").where(F.col("added_at") < F.lit(cut + dt.timedelta(days=1)).cast("timestamp_ntz"))
    shelves = materialize(shelf_edges(entries))
    read = materialize(sim.distinct_edges(inter.window_interactions(log, end, ahead)))
    # Lists of readers who opened nothing new can't be judged.
    judged = shelves.join(evaluation.relevant_books(read, shelves).select("user_id").distinct(), "user_id", "left_semi")
    scored = sim.item_jaccard(inter.window_interactions(log, cut, days), min_users, self_pairs=False)
    recommended = materialize(recommend.recommend_from_pairs(judged, recommend.count_weights(scored), n))
    return evaluation.recommendation_hits(recommended, read, shelves, n)


EVALUATE_RECOMMENDATIONS_SQL = (
    INTERACTIONS_SQL.replace("- 29 AND (SELECT max(ds) FROM read_log)", "- 36 AND (SELECT max(ds) FROM read_log) - 7")
    + "," + EDGES_SQL + "," + SHELF_SQL.replace("FROM shelf_entries", "FROM shelf_entries WHERE added_at < (SELECT max(ds) FROM read_log) - 6") + """,
later AS (
"""
    + ALL_DAYS_INTERACTIONS_SQL.replace("FROM read_log", "FROM read_log WHERE ds > (SELECT max(ds) FROM read_log) - 7")
    + """ SELECT DISTINCT user_id, item_id FROM interactions),
relevant AS (SELECT * FROM later WHERE user_id IN (SELECT user_id FROM shelf) AND (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM shelf)),
p AS (SELECT item_a, item_b, CAST(n_both * 1000000000 // n_union AS BIGINT) AS w FROM jac WHERE item_a <> item_b),
c AS (
  SELECT sh.user_id, p.item_b AS item_id, sum(p.w) AS score FROM shelf sh JOIN p ON p.item_a = sh.item_id
  WHERE (sh.user_id, p.item_b) NOT IN (SELECT (user_id, item_id) FROM shelf) GROUP BY ALL
),
recs AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM c
  WHERE user_id IN (SELECT user_id FROM relevant) QUALIFY rank <= 10
),
judged AS (SELECT rank, r.user_id IS NOT NULL AS hit FROM recs LEFT JOIN relevant r USING (user_id, item_id)),
ks AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 11)),
counted AS (
  SELECT k, (SELECT count(DISTINCT user_id) FROM relevant) AS n_readers, (SELECT count(*) FROM relevant) AS n_relevant,
         count(rank) AS n_recommended, count(*) FILTER (WHERE hit) AS n_hits
  FROM ks LEFT JOIN judged ON rank <= k GROUP BY k
)
SELECT *, n_hits / nullif(n_recommended, 0) AS precision, n_hits / nullif(n_relevant, 0) AS recall FROM counted"""
)


# --- score_genre_audiences ----------------------------------------------------------

SCORE_GENRE_AUDIENCES_SQL = INTERACTIONS_SQL + "," + GENRES_SQL + "," + SHELF_SQL + """,
edges AS (SELECT DISTINCT user_id, item_id FROM interactions),
sizes AS (SELECT item_id, count(*) AS n FROM edges GROUP BY item_id),
probes AS (SELECT DISTINCT genre FROM genre_values WHERE genre <> ''),
members AS (SELECT DISTINCT genre, user_id FROM genre_values JOIN shelf USING (item_id) WHERE genre <> ''),
probe_sizes AS (SELECT genre, count(*) AS n FROM members GROUP BY genre),
shared AS (SELECT genre, item_id, count(*) AS n_both FROM members JOIN edges USING (user_id) GROUP BY ALL)
SELECT p.genre, s.item_id, coalesce(n_both, 0) AS n_both, coalesce(z.n, 0) + s.n - coalesce(n_both, 0) AS n_union,
       coalesce(n_both, 0) / (coalesce(z.n, 0) + s.n - coalesce(n_both, 0)) AS jaccard
FROM probes p CROSS JOIN sizes s LEFT JOIN probe_sizes z USING (genre) LEFT JOIN shared h ON h.genre = p.genre AND h.item_id = s.item_id"""


def score_genre_audiences(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Every genre's shelf owners compared with the readers of every book in
    the window, to find books to promote to them."""
    catalog = select_item_attributes(parse_item_catalog(read_table(spark, tables_dir, "book_catalog")), ["category"])
    listed = catalog.where(F.col("category") != "").select(F.concat(F.lit(ITEM_PREFIX), "item_id").alias("item_id"), F.col("category").alias("probe_id")).distinct()
    listed = materialize(listed)
    members = listed.join(shelf_edges(read_table(spark, tables_dir, "shelf_entries")), "item_id")
    edges = materialize(sim.distinct_edges(window_interactions(spark, tables_dir, as_of, days)))
    return sim.score_probe_table(listed, members, edges).withColumnRenamed("probe_id", "genre")


# --- reads_from_shelf ---------------------------------------------------------------

READS_FROM_SHELF_SQL = INTERACTIONS_SQL + r""",
adds AS (
  SELECT DISTINCT user_id, item_id, added_at FROM (
    SELECT CASE WHEN uid IS NOT NULL AND uid NOT IN ('', '0', '-1') THEN uid
                WHEN appudid IS NOT NULL AND appudid NOT IN ('', '0', '-1') THEN appudid END AS user_id,
           CASE WHEN gid IS NOT NULL AND gid NOT IN ('', '0', '-1') THEN 'i_' || gid END AS item_id, added_at
    FROM shelf_entries)
),
per_pair AS (SELECT user_id, item_id, list(added_at) FILTER (WHERE added_at IS NOT NULL) AS times, count(*) > count(added_at) AS undated FROM adds GROUP BY ALL),
reads AS (
  SELECT user_id, item_id, CASE WHEN regexp_full_match(server_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN TRY_CAST(server_time AS TIMESTAMP) END AS read_at
  FROM ided WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
placed AS (
  SELECT r.item_id, r.read_at, list_max(list_filter(p.times, lambda t: t <= r.read_at)) AS latest,
         CASE WHEN p.user_id IS NULL THEN 'never' WHEN latest IS NOT NULL THEN 'shelved' WHEN r.read_at IS NULL OR p.undated THEN 'undated' ELSE 'later' END AS kind
  FROM reads r LEFT JOIN per_pair p USING (user_id, item_id)
)
SELECT item_id, count(*) AS n_reads, count(*) FILTER (WHERE kind = 'never') AS n_never, count(*) FILTER (WHERE kind = 'shelved') AS n_shelved,
       count(*) FILTER (WHERE kind = 'undated') AS n_undated, count(*) FILTER (WHERE kind = 'later') AS n_later,
       avg(epoch_us(read_at) - epoch_us(latest)) FILTER (WHERE kind = 'shelved') / 86400e6 AS mean_days
FROM placed GROUP BY item_id"""


def reads_from_shelf(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Per book, how many reads came from readers who had it on their shelf at
    the time, to judge how well shelves stand for reading."""
    entries = read_table(spark, tables_dir, "shelf_entries")
    adds = entries.select(reader_id("uid", "appudid").alias("user_id"), item_key("gid").alias("item_id"), "added_at")
    return reading_order.reads_from_shelf(inter.detailed_interactions(window_lines(spark, tables_dir, as_of, days), ["server_time"]), adds)


# --- similar_readers ----------------------------------------------------------------

SIMILAR_READERS_SQL = INTERACTIONS_SQL + """,
edges AS (SELECT DISTINCT user_id, item_id FROM interactions),
sizes AS (SELECT user_id, count(*) AS n FROM edges GROUP BY user_id HAVING count(*) >= 5),
pairs AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_both
  FROM edges a JOIN edges b ON a.item_id = b.item_id AND a.user_id < b.user_id GROUP BY ALL
)
SELECT user_a, user_b, n_both, x.n + y.n - n_both AS n_union, n_both / (x.n + y.n - n_both) AS jaccard
FROM pairs JOIN sizes x ON x.user_id = user_a JOIN sizes y ON y.user_id = user_b WHERE 10 * n_both >= 3 * (x.n + y.n - n_both)"""


def similar_readers(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """All pairs of readers with at least five books each and a similarity of
    at least 0.3, to suggest one's books to the other and spot double accounts."""
    return set_join.similar_readers(sim.distinct_edges(window_interactions(spark, tables_dir, as_of, days)), 3, 10, least=5)


# --- daily_similarity_drift ---------------------------------------------------------


def daily_similarity_drift(spark: SparkSession, tables_dir: str, as_of=None, runs: int = 7, days: int = 30, min_users: int = 10) -> DataFrame:
    """How the scored pairs changed from each of the last ``runs`` daily runs
    to the next, to catch a bad run before its lists are served."""
    log = read_log(spark, tables_dir)
    end = to_date(log_run_date(spark, tables_dir, log, as_of))
    dates = [end - dt.timedelta(days=i) for i in reversed(range(runs))]
    daily = inter.valid_interactions(scan_daily_window(log, end, days + runs - 1)).distinct()
    return evaluation.run_drift(materialize(sim.similarity_by_run(daily, dates, days, min_users)), dates)


# --- complete_book_lists, frequent_book_sets ----------------------------------------


def complete_book_lists(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10, length: int = 20
) -> DataFrame:
    """A full list to serve for every book read in the window or listed in the
    catalog: similar books first, then popular ones of its genre, then others."""
    catalog = parse_item_catalog(read_table(spark, tables_dir, "book_catalog"))
    edges = materialize(sim.distinct_edges(window_interactions(spark, tables_dir, as_of, days)))
    sizes = materialize(sim.item_sizes(edges))
    similar = neighbors.top_k_neighbors(sim.pair_scores_from_edges(edges, min_users, self_pairs=False), length)
    listed = catalog.select(item_key("item_id").alias("item_id")).where(F.col("item_id").isNotNull())
    books = sizes.select("item_id").unionByName(listed)
    return bundles.completed_lists(books, similar, materialize(item_genres(catalog)), sizes, length)


def frequent_book_sets(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """All sets of two or more books that at least ``min_users`` readers have
    all read in the window, to offer as bundles."""
    return bundles.frequent_sets(materialize(sim.distinct_edges(window_interactions(spark, tables_dir, as_of, days))), min_users)


# --- erase_readers ------------------------------------------------------------------


def erase_readers(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """The read log without the readers who asked to be erased and without
    guest reads on their devices.

    ``requests(uid)`` defaults to the registered readers of shelf entries
    without a date.  What remains is written under ``out_dir``, which must be
    new: the log by day in ``read_log``, the shelves in ``shelf_entries``."""
    out = work_dir(spark, "erased", out_dir)
    log, shelves = read_log(spark, tables_dir).select("value", "ds"), read_table(spark, tables_dir, "shelf_entries")
    if requests is None:
        requests = shelves.where(F.col("added_at").isNull()).select("uid")
    lines = erasure.line_ids(log)
    seen = lines.select(F.col("_uid").alias("uid"), F.col("_appudid").alias("appudid")).unionByName(shelves.select("uid", "appudid"))
    erased = materialize(erasure.erased_ids(requests, seen))
    ids = ["_uid", "_appudid", *[f"_{n}" for n in erasure.DEVICE_FIELDS]]
    erasure.without_ids(lines, ids, erased).select("value", "ds").write.partitionBy("ds").parquet(out + "/read_log")
    erasure.without_ids(shelves, ["uid", "appudid"], erased).write.parquet(out + "/shelf_entries")
    return spark.read.schema(log.schema).parquet(out + "/read_log").select("value", "ds")
