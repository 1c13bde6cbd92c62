"""Reports over the trailing window of the read log.

Every job reads ``read_log`` from ``tables_dir`` and, unless stated, the
``days`` daily partitions ending on ``as_of`` (default: the newest day in
the log).  The SQL constants beside each job state the same result for
DuckDB over the tables registered as views under their names; they are
used as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import interactions as inter
from ..operators import neighbors as nb
from ..operators import similarity as sim
from ..sources import read_log as rl
from ..sources.catalog import item_titles, parse_item_catalog
from ..sources.tables import read_table
from .common import log_run_date, read_log, window_interactions, window_lines

# DuckDB building blocks shared by the checks below.  WINDOW_LINES_SQL is the
# window of the newest 30 days; INTERACTIONS_SQL applies the parsing and
# identity rules of the log to it.
WINDOW_LINES_SQL = """
window_lines AS (
  SELECT value, ds FROM read_log
  WHERE ds BETWEEN (SELECT max(ds) FROM read_log) - 29 AND (SELECT max(ds) FROM read_log)
)"""

PARSED_SQL = r"""
parsed AS (
  SELECT ds, value, string_split(value, chr(1)) AS f FROM window_lines
),
tokens AS (
  SELECT ds, value, f, f[23] AS server_time, f[20] AS client_time,
         list_transform(string_split(f[22], chr(2)), lambda e: string_split(e, chr(3))) AS t
  FROM parsed WHERE len(f) >= 23
),
fields AS (
  SELECT ds, value, server_time, client_time,
    coalesce(list_filter(t, lambda x: regexp_replace(x[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'uid')[-1], NULL) AS t_uid,
    coalesce(list_filter(t, lambda x: regexp_replace(x[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'appudid')[-1], NULL) AS t_dev,
    coalesce(list_filter(t, lambda x: regexp_replace(x[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'gid')[-1], NULL) AS t_gid,
    coalesce(list_filter(t, lambda x: regexp_replace(x[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'appid')[-1], NULL) AS t_app,
    coalesce(list_filter(t, lambda x: regexp_replace(x[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'userarea')[-1], NULL) AS t_area
  FROM tokens
),
vals AS (
  SELECT ds, value, server_time, client_time,
    CASE WHEN t_uid IS NULL THEN '' WHEN len(t_uid) > 1 THEN t_uid[2] ELSE '' END AS uid,
    CASE WHEN t_dev IS NULL THEN '' WHEN len(t_dev) > 1 THEN t_dev[2] ELSE '' END AS appudid,
    CASE WHEN t_gid IS NULL THEN '' WHEN len(t_gid) > 1 THEN t_gid[2] ELSE '' END AS gid,
    CASE WHEN t_app IS NULL THEN '' WHEN len(t_app) > 1 THEN t_app[2] ELSE '' END AS appid,
    CASE WHEN t_area IS NULL THEN '' WHEN len(t_area) > 1 THEN t_area[2] ELSE '' END AS userarea
  FROM fields
),
ided AS (
  SELECT ds, value, server_time, client_time, uid, appudid, gid, userarea,
    CASE WHEN uid NOT IN ('', '0', '-1') THEN uid
         WHEN appudid NOT IN ('', '0', '-1') THEN appudid END AS user_id,
    CASE WHEN gid NOT IN ('', '0', '-1') THEN 'i_' || gid END AS item_id
  FROM vals
),
interactions AS (
  SELECT ds, user_id, item_id FROM ided WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

INTERACTIONS_SQL = "WITH " + WINDOW_LINES_SQL + "," + PARSED_SQL

# The same parsing over every day of the log, for jobs that have no window.
ALL_DAYS_INTERACTIONS_SQL = "WITH window_lines AS (SELECT value, ds FROM read_log)," + PARSED_SQL


def _with(extra: str) -> str:
    return INTERACTIONS_SQL + "," + extra


EDGES_SQL = """
edges AS (SELECT DISTINCT user_id, item_id FROM interactions),
sizes AS (SELECT item_id, count(*) AS n FROM edges GROUP BY item_id),
eligible AS (SELECT e.user_id, e.item_id, s.n FROM edges e JOIN sizes s USING (item_id) WHERE s.n >= 10),
jac AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both,
         a.n + b.n - count(*) AS n_union,
         CAST(count(*) AS DOUBLE) / (a.n + b.n - count(*)) AS jaccard
  FROM eligible a JOIN eligible b USING (user_id)
  GROUP BY a.item_id, b.item_id, a.n, b.n
)"""


# --- window selection and parsing -----------------------------------------

SCAN_DAILY_WINDOW_SQL = "WITH " + WINDOW_LINES_SQL + " SELECT value, ds FROM window_lines"


def scan_daily_window(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Raw lines of the trailing window, unchanged."""
    return window_lines(spark, tables_dir, as_of, days)


PARSE_EVENT_LOG_SQL = (
    "WITH " + WINDOW_LINES_SQL + ", p AS (SELECT ds, string_split(value, chr(1)) AS f FROM window_lines) SELECT ds, "
    + ", ".join(f"f[{i + 1}] AS {name}" for i, name in enumerate(rl.HEADER_FIELDS))
    + ", f[22] AS raw_params, f[23] AS server_time FROM p WHERE len(f) >= 23"
)


def parse_event_log(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """The window's lines as events with named header fields."""
    return rl.parse_event_log(window_lines(spark, tables_dir, as_of, days))


def expand_event_params(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """``(ds, event_id, server_time, params)`` of the window's events."""
    events = rl.parse_event_log(window_lines(spark, tables_dir, as_of, days))
    return rl.expand_event_params(events).select("ds", "event_id", "server_time", "params")


SELECT_EVENT_FIELDS_SQL = _with("x AS (SELECT 1) SELECT ds, uid, appudid, gid, appid, userarea FROM vals")


def select_event_fields(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """``(ds, uid, appudid, gid, appid, userarea)`` of every window event."""
    return inter.event_fields(window_lines(spark, tables_dir, as_of, days))


LIST_EVENT_KEYS_SQL = _with(
    r"""
k AS (SELECT unnest(list_distinct(list_transform(t, lambda x: regexp_replace(x[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')))) AS key
      FROM tokens),
n AS (SELECT count(*) AS c FROM tokens),
h AS (SELECT unnest(["""
    + ", ".join(f"'{x}'" for x in (*rl.HEADER_FIELDS, "server_time"))
    + """]) AS key)
SELECT key, count(*) AS n_lines FROM k WHERE key NOT IN (SELECT key FROM h) GROUP BY key
UNION ALL SELECT h.key, n.c FROM h CROSS JOIN n WHERE n.c > 0"""
)


def list_event_keys(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Field names carried by the window's events, with line counts."""
    return rl.list_event_keys(rl.parse_event_log(window_lines(spark, tables_dir, as_of, days)))


# --- identities and interactions -------------------------------------------

RESOLVE_USER_ID_SQL = _with("x AS (SELECT 1) SELECT ds, uid, appudid, user_id FROM ided")


def resolve_user_id(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """``(ds, uid, appudid, user_id)`` for every window event."""
    fields = inter.event_fields(window_lines(spark, tables_dir, as_of, days))
    return inter.resolve_user_id(fields).select("ds", "uid", "appudid", "user_id")


NORMALIZE_ITEM_ID_SQL = _with("x AS (SELECT 1) SELECT ds, gid, item_id FROM ided")


def normalize_item_id(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """``(ds, gid, item_id)`` for every window event."""
    fields = inter.event_fields(window_lines(spark, tables_dir, as_of, days))
    return inter.normalize_item_id(fields).select("ds", "gid", "item_id")


VALID_INTERACTIONS_SQL = _with("x AS (SELECT 1) SELECT ds, user_id, item_id FROM interactions")


def valid_interactions(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """``(ds, user_id, item_id)``: the window's interaction rows."""
    return window_interactions(spark, tables_dir, as_of, days)


UNION_DAILY_INTERACTIONS_SQL = _with("x AS (SELECT 1) SELECT user_id, item_id FROM interactions")


def union_daily_interactions(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """The window's interactions built one daily partition at a time."""
    log = read_log(spark, tables_dir)
    return inter.daily_interactions(log, log_run_date(spark, tables_dir, log, as_of), days)


FILTER_REGION_SQL = _with(
    "x AS (SELECT 1) SELECT ds, user_id, item_id, userarea FROM ided "
    "WHERE user_id IS NOT NULL AND item_id IS NOT NULL "
    "AND userarea IN (SELECT userarea FROM area_tiers WHERE tier = 3)"
)


def filter_region(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, tier: int = 3) -> DataFrame:
    """Window interactions from regions of ``tier`` (tier 3 by default)."""
    areas = read_table(spark, tables_dir, "area_tiers")
    return inter.region_interactions(window_lines(spark, tables_dir, as_of, days), areas, tier)


HEAVIEST_READERS_SQL = _with("""
per_user AS (SELECT user_id, count(DISTINCT item_id) AS n_items, count(*) AS n_reads FROM interactions GROUP BY user_id)
SELECT user_id, n_items, n_reads, CAST(row_number() OVER (ORDER BY n_items DESC, user_id ASC) AS INTEGER) AS rank
FROM per_user QUALIFY rank <= 100""")


def heaviest_readers(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, n: int = 100) -> DataFrame:
    """The readers with the most distinct books in the window."""
    return inter.heaviest_readers(window_interactions(spark, tables_dir, as_of, days), n)


REJECT_EVENT_LINES_SQL = (
    "WITH " + WINDOW_LINES_SQL + "," + PARSED_SQL + """,
short AS (SELECT ds, value, 'short_line' AS reason FROM parsed WHERE len(f) < 23),
bad AS (SELECT ds, value, CASE WHEN user_id IS NULL THEN 'no_user' ELSE 'no_item' END AS reason
        FROM ided WHERE user_id IS NULL OR item_id IS NULL)
SELECT * FROM short UNION ALL SELECT * FROM bad"""
)


# --- sets, thresholds and similarity -----------------------------------------

ITEM_USER_SETS_SQL = _with("""
edges AS (SELECT DISTINCT user_id, item_id FROM interactions)
SELECT item_id, list_sort(list(user_id)) AS users, count(*) AS n_users FROM edges GROUP BY item_id""")


def item_user_sets(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Each book's sorted distinct readers in the window."""
    return sim.item_user_sets(window_interactions(spark, tables_dir, as_of, days))


FILTER_MIN_USERS_SQL = ITEM_USER_SETS_SQL.replace(
    "FROM edges GROUP BY item_id", "FROM edges GROUP BY item_id HAVING count(*) >= 10"
)


def filter_min_users(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """Books with at least ``min_users`` distinct readers, with their sets."""
    return sim.filter_min_users(item_user_sets(spark, tables_dir, as_of, days), min_users)


ELIGIBLE_ITEM_COUNT_SQL = _with("""
edges AS (SELECT DISTINCT user_id, item_id FROM interactions),
sizes AS (SELECT item_id, count(*) AS n FROM edges GROUP BY item_id)
SELECT count(*) AS n_items FROM sizes WHERE n >= 10""")


def eligible_item_count(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """One row: the number of books passing the reader threshold."""
    return sim.eligible_item_count(window_interactions(spark, tables_dir, as_of, days), min_users)


ITEM_JACCARD_SQL = _with(EDGES_SQL + " SELECT * FROM jac")


def item_jaccard(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """Jaccard similarity of every overlapping pair of eligible books."""
    return sim.item_jaccard(window_interactions(spark, tables_dir, as_of, days), min_users)


CANDIDATE_PAIRS_SQL = _with(EDGES_SQL + " SELECT item_a, item_b, n_both FROM jac")


def candidate_pairs(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """Ordered pairs of eligible books sharing a reader, with ``n_both``."""
    return sim.candidate_pairs(window_interactions(spark, tables_dir, as_of, days), min_users)


def _lists_sql(where: str = "") -> str:
    return _with(EDGES_SQL + f""",
entries AS (
  SELECT DISTINCT item_id, member, jaccard FROM (
    SELECT item_a AS item_id, item_b AS member, jaccard FROM jac
    UNION ALL SELECT item_a, item_a, jaccard FROM jac
    UNION ALL SELECT item_b, item_a, jaccard FROM jac
    UNION ALL SELECT item_b, item_b, jaccard FROM jac) {where}
)
SELECT item_id, list_sort(list({{'item_id': member, 'jaccard': jaccard}})) AS neighbors
FROM entries GROUP BY item_id""")


NEIGHBOR_LISTS_SQL = _lists_sql()
NEIGHBOR_LISTS_WITHOUT_SELF_SQL = _lists_sql("WHERE item_id <> member")


def neighbor_lists(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """Per book, the distinct scored entries of its pairs, self included."""
    scored = item_jaccard(spark, tables_dir, as_of, days, min_users)
    return nb.neighbor_lists(scored, symmetric=True)


def neighbor_lists_without_self(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """Per book, its partners' scored entries only."""
    scored = sim.item_jaccard(window_interactions(spark, tables_dir, as_of, days), min_users, self_pairs=False)
    return nb.neighbor_lists(scored, exclude_self=True, symmetric=True)


def read_log_to_neighbor_lists(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """All three daily steps as one lazy plan: window logs to lists."""
    return neighbor_lists(spark, tables_dir, as_of, days, min_users)


TOP_K_NEIGHBORS_SQL = _with(EDGES_SQL + """
SELECT item_a AS item_id, item_b AS neighbor_id, jaccard, n_both,
       CAST(row_number() OVER (PARTITION BY item_a ORDER BY jaccard DESC, n_both DESC, item_b ASC) AS INTEGER) AS rank
FROM jac WHERE item_a <> item_b QUALIFY rank <= 20""")


def top_k_neighbors(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` most similar other books of every eligible book."""
    scored = sim.item_jaccard(window_interactions(spark, tables_dir, as_of, days), min_users, self_pairs=False)
    return nb.top_k_neighbors(scored, k)


NEIGHBOR_LISTS_WITH_TITLES_SQL = _with(EDGES_SQL + r""",
top AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, jaccard,
         CAST(row_number() OVER (PARTITION BY item_a ORDER BY jaccard DESC, n_both DESC, item_b ASC) AS INTEGER) AS rank
  FROM jac WHERE item_a <> item_b QUALIFY rank <= 20
),
cat AS (SELECT string_split(value, chr(9)) AS f FROM book_catalog),
kv AS (
  SELECT f[1] AS gid,
         list_transform(range(1, CAST((len(f) - 1) // 2 AS BIGINT) + 1),
           lambda i: {'k': regexp_replace(f[2 * i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'v': f[2 * i + 1]}) AS kv
  FROM cat
),
names AS (SELECT 'i_' || gid AS item_id, list_filter(kv, lambda e: e.k = 'name')[-1].v AS name FROM kv),
titles AS (SELECT item_id, min(name) AS name FROM names WHERE name IS NOT NULL AND name <> '' GROUP BY item_id)
SELECT t.item_id, ti.name AS item_name, t.neighbor_id, tn.name AS neighbor_name, t.jaccard, t.rank
FROM top t LEFT JOIN titles ti ON ti.item_id = t.item_id LEFT JOIN titles tn ON tn.item_id = t.neighbor_id""")


def neighbor_lists_with_titles(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10, k: int = 20) -> DataFrame:
    """Top neighbours with catalog titles of both books."""
    top = top_k_neighbors(spark, tables_dir, as_of, days, min_users, k)
    titles = item_titles(parse_item_catalog(read_table(spark, tables_dir, "book_catalog")))
    return nb.attach_titles(top, titles)


REGION_SCOPED_NEIGHBOR_LISTS_SQL = NEIGHBOR_LISTS_SQL.replace(
    "edges AS (SELECT DISTINCT user_id, item_id FROM interactions)",
    "edges AS (SELECT DISTINCT user_id, item_id FROM ided WHERE user_id IS NOT NULL AND item_id IS NOT NULL "
    "AND userarea IN (SELECT userarea FROM area_tiers WHERE tier = 3))",
)


def region_scoped_neighbor_lists(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10, tier: int = 3
) -> DataFrame:
    """Neighbour lists computed from tier-3 regions' interactions only."""
    regional = filter_region(spark, tables_dir, as_of, days, tier)
    return nb.neighbor_lists(sim.item_jaccard(regional, min_users), symmetric=True)


SET_JACCARD_SQL = _with("""
shelf AS (
  SELECT DISTINCT
    CASE WHEN uid IS NOT NULL AND uid NOT IN ('', '0', '-1') THEN uid
         WHEN appudid IS NOT NULL AND appudid NOT IN ('', '0', '-1') THEN appudid END AS user_id,
    CASE WHEN gid IS NOT NULL AND gid NOT IN ('', '0', '-1') THEN 'i_' || gid END AS item_id
  FROM shelf_entries
),
a AS (SELECT DISTINCT user_id, item_id FROM shelf WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
b AS (SELECT DISTINCT user_id, item_id FROM interactions),
m AS (
  SELECT user_id, item_id, max(ina) AS ina, max(inb) AS inb FROM (
    SELECT user_id, item_id, 1 AS ina, 0 AS inb FROM a UNION ALL SELECT user_id, item_id, 0, 1 FROM b)
  GROUP BY user_id, item_id
)
SELECT user_id, CAST(sum(ina * inb) AS BIGINT) AS n_both, count(*) AS n_union,
       CAST(sum(ina * inb) AS DOUBLE) / count(*) AS jaccard
FROM m GROUP BY user_id""")


def set_jaccard(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Per reader: shelf books versus books read in the window."""
    from ..sources.shelves import shelf_edges

    shelves = shelf_edges(read_table(spark, tables_dir, "shelf_entries"))
    return sim.set_jaccard(shelves, window_interactions(spark, tables_dir, as_of, days))


def score_against_all(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, n_probes: int = 20) -> DataFrame:
    """The ``n_probes`` most-read books scored against every book read in
    the window, zeros included.  Only the bounded probe list is fetched to
    the driver."""
    from ..operators.lineage import materialize

    edges = materialize(sim.distinct_edges(window_interactions(spark, tables_dir, as_of, days)))
    probes = [r["item_id"] for r in sim.top_items_by_readers(edges, n_probes).collect()]
    return sim.score_against_all(probes, edges)


SCORE_AGAINST_ALL_SQL = _with("""
edges AS (SELECT DISTINCT user_id, item_id FROM interactions),
sizes AS (SELECT item_id, count(*) AS n FROM edges GROUP BY item_id),
probes AS (SELECT item_id AS probe_id, n AS n_p FROM sizes ORDER BY n DESC, item_id ASC LIMIT 20),
shared AS (
  SELECT p.item_id AS probe_id, e.item_id, count(*) AS n_both
  FROM edges p JOIN edges e USING (user_id)
  WHERE p.item_id IN (SELECT probe_id FROM probes) GROUP BY 1, 2
)
SELECT p.probe_id, s.item_id, coalesce(sh.n_both, 0) AS n_both,
       p.n_p + s.n - coalesce(sh.n_both, 0) AS n_union,
       CAST(coalesce(sh.n_both, 0) AS DOUBLE) / (p.n_p + s.n - coalesce(sh.n_both, 0)) AS jaccard
FROM probes p CROSS JOIN sizes s LEFT JOIN shared sh ON sh.probe_id = p.probe_id AND sh.item_id = s.item_id""")


# --- shelves and recommendations ---------------------------------------------

SHELF_SQL = """
shelf AS (
  SELECT DISTINCT * FROM (SELECT
    CASE WHEN uid IS NOT NULL AND uid NOT IN ('', '0', '-1') THEN uid
         WHEN appudid IS NOT NULL AND appudid NOT IN ('', '0', '-1') THEN appudid END AS user_id,
    CASE WHEN gid IS NOT NULL AND gid NOT IN ('', '0', '-1') THEN 'i_' || gid END AS item_id
  FROM shelf_entries) WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

USER_SHELVES_SQL = "WITH " + SHELF_SQL + """
SELECT user_id, list_sort(list(item_id)) AS items, count(*) AS n_items FROM shelf GROUP BY user_id"""


def user_shelves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reader's distinct shelf books."""
    from ..sources.shelves import user_shelves as shelves_of

    return shelves_of(read_table(spark, tables_dir, "shelf_entries"))


SHELF_RECOMMENDATIONS_SQL = _with(EDGES_SQL + "," + SHELF_SQL + """,
p AS (SELECT item_a, item_b, CAST(n_both * 1000000000 // n_union AS BIGINT) AS w FROM jac WHERE item_a <> item_b),
c AS (
  SELECT sh.user_id, p.item_b AS item_id, CAST(sum(p.w) AS BIGINT) AS score
  FROM shelf sh JOIN p ON p.item_a = sh.item_id
  WHERE NOT EXISTS (SELECT 1 FROM shelf o WHERE o.user_id = sh.user_id AND o.item_id = p.item_b)
  GROUP BY 1, 2
)
SELECT user_id, item_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id ASC) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10""")


def shelf_recommendations(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10, n: int = 10
) -> DataFrame:
    """Up to ``n`` new books per reader from the shelf and the window's
    item similarities."""
    from ..operators import recommend as rec
    from ..sources.shelves import shelf_edges

    scored = sim.item_jaccard(window_interactions(spark, tables_dir, as_of, days), min_users, self_pairs=False)
    shelves = shelf_edges(read_table(spark, tables_dir, "shelf_entries"))
    return rec.recommend_from_pairs(shelves, rec.count_weights(scored), n)


# --- dictionaries ---------------------------------------------------------------

DISTINCT_IDS_SQL = _with("""
x AS (SELECT 1)
SELECT DISTINCT 'user' AS kind, user_id AS id FROM interactions
UNION ALL SELECT DISTINCT 'item', item_id FROM interactions""")


def distinct_ids(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Distinct readers and books of the window's interactions."""
    from ..operators import dictionary as dic

    return dic.distinct_ids(window_interactions(spark, tables_dir, as_of, days))


def build_id_dictionary(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Dense reader and book numbers for the window: ``(kind, key, idx)``."""
    from ..operators import dictionary as dic

    return dic.build_id_dictionary(window_interactions(spark, tables_dir, as_of, days))


def encode_interactions(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """``(ds, user_idx, item_idx)``: interactions through the dictionaries
    of the same run."""
    from ..operators import dictionary as dic

    from ..operators.lineage import materialize

    inter_ = materialize(window_interactions(spark, tables_dir, as_of, days))
    return dic.encode_interactions(inter_, dic.build_id_dictionary(inter_))


# --- ingest reports ---------------------------------------------------------------

DAILY_INGEST_SUMMARY_SQL = (
    "WITH window_lines AS (SELECT value, ds FROM read_log)," + PARSED_SQL + """,
c AS (
  SELECT ds, value, 'short' AS k, NULL AS user_id, NULL AS item_id FROM parsed WHERE len(f) < 23
  UNION ALL SELECT ds, value,
    CASE WHEN user_id IS NULL THEN 'no_user' WHEN item_id IS NULL THEN 'no_item' ELSE 'ok' END, user_id, item_id
  FROM ided
)
SELECT ds, count(*) AS n_lines, count(DISTINCT value) AS n_distinct_lines,
  count(*) FILTER (WHERE k = 'short') AS n_short,
  count(*) FILTER (WHERE k = 'no_user') AS n_no_user,
  count(*) FILTER (WHERE k = 'no_item') AS n_no_item,
  count(*) FILTER (WHERE k = 'ok') AS n_interactions,
  count(DISTINCT user_id) FILTER (WHERE k = 'ok') AS n_users,
  count(DISTINCT item_id) FILTER (WHERE k = 'ok') AS n_items
FROM c GROUP BY ds"""
)


def daily_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily partition of the whole log: lines, rejections by reason,
    interactions and distinct readers and books."""
    classified = inter.classify_lines(read_log(spark, tables_dir))
    ok = F.col("reason").isNull()
    # Distinct lines are counted on their SHA-256 digests: 32 bytes per line
    # cross the shuffle instead of the whole text (lines run to 9 KB).
    return classified.groupBy("ds").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.sha2("value", 256)).alias("n_distinct_lines"),
        F.count(F.when(F.col("reason") == "short_line", 1)).alias("n_short"),
        F.count(F.when(F.col("reason") == "no_user", 1)).alias("n_no_user"),
        F.count(F.when(F.col("reason") == "no_item", 1)).alias("n_no_item"),
        F.count(F.when(ok, 1)).alias("n_interactions"),
        F.count_distinct(F.when(ok, F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(ok, F.col("item_id"))).alias("n_items"),
    )


def reject_event_lines(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Window lines that yield no interaction, with the first failed rule,
    written to a quarantine table partitioned by ``ds``."""
    from .common import work_dir

    rejected = inter.reject_event_lines(window_lines(spark, tables_dir, as_of, days))
    out = work_dir(spark, "event-quarantine", out_dir)
    rejected.write.partitionBy("ds").parquet(out)
    return spark.read.schema(rejected.schema).parquet(out).select("ds", "value", "reason")


# --- similarity of other interaction sources ---------------------------------------


def jaccard_from_id_table(ids: DataFrame, as_of, days: int = 30, min_users: int = 10) -> DataFrame:
    """Item similarity of any table of raw identities ``(ds, uid, gid)``
    (``appudid`` optional) under the log's rules: sentinel and null IDs
    dropped, books prefixed ``i_``, the window applied on ``ds``."""
    cols = ids.columns
    dev = F.col("appudid") if "appudid" in cols else F.lit(None).cast("string")
    windowed = ids.where(rl.window_predicate(as_of, days)).select("ds", "uid", dev.alias("appudid"), "gid")
    inter_ = inter.identify(windowed).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return sim.item_jaccard(inter_, min_users)


def log_lines_item_jaccard(lines: DataFrame, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """Item similarity of raw log lines ``(value, ds)`` from any producer;
    the run date defaults to the newest ``ds``."""
    from ..sources.tables import latest_day

    day = latest_day(lines) if as_of is None else as_of
    return sim.item_jaccard(inter.valid_interactions(rl.scan_daily_window(lines, day, days)), min_users)


def implicit_factor_recommendations(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, n: int = 10, rank: int = 16, max_iter: int = 10
) -> DataFrame:
    """Up to ``n`` books per reader from implicit-feedback factors learned
    on the window's reads, excluding books the reader read in the window or
    keeps on the shelf: ``(user_id, item_id, score, rank)``."""
    from ..operators import factors
    from ..sources.shelves import shelf_edges

    inter_ = window_interactions(spark, tables_dir, as_of, days)
    model, users, items, counts = factors.fit_implicit_factors(inter_, rank=rank, max_iter=max_iter)
    shelves = shelf_edges(read_table(spark, tables_dir, "shelf_entries"))
    shelf_seen = (
        shelves.join(users.select(F.col("key").alias("user_id"), F.col("idx").cast("int").alias("user_idx")), "user_id")
        .join(items.select(F.col("key").alias("item_id"), F.col("idx").cast("int").alias("item_idx")), "item_id")
        .select("user_idx", "item_idx")
    )
    seen = counts.select("user_idx", "item_idx").unionByName(shelf_seen)
    recs = factors.recommend_unseen(model, seen, n)
    return (
        recs.join(users.select(F.col("idx").cast("int").alias("user_idx"), F.col("key").alias("user_id")), "user_idx")
        .join(items.select(F.col("idx").cast("int").alias("item_idx"), F.col("key").alias("item_id")), "item_idx")
        .select("user_id", "item_id", "score", "rank")
    )


# --- trends --------------------------------------------------------------------------

ITEM_READER_TRENDS_SQL = (
    "WITH window_lines AS (SELECT value, ds FROM read_log)," + PARSED_SQL + """
SELECT CAST(date_trunc('week', ds) AS DATE) AS week_start, item_id,
       count(DISTINCT user_id) AS n_users, count(*) AS n_reads
FROM interactions GROUP BY 1, 2"""
)


def item_reader_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book and week (weeks start on Monday) over the whole log:
    distinct readers and reads, to spot titles gaining readers before they
    pass the similarity threshold."""
    interactions = inter.valid_interactions(read_log(spark, tables_dir))
    weekly = interactions.select(
        F.date_trunc("week", F.col("ds")).cast("date").alias("week_start"), "item_id", "user_id"
    )
    return weekly.groupBy("week_start", "item_id").agg(
        F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_reads")
    )
