"""Jobs over the text exports of an earlier run.

``item_index_lines`` (item dictionary), ``user_set_lines`` (reader sets by
item index) and ``score_lines`` (pair scores) arrive as tables with one
``value`` text column, the same lines a text folder would hold.  Writers
put their text under ``out_dir`` (default: a fresh folder under the
session's checkpoint folder) and return the lines they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dictionary as dic
from ..operators import neighbors as nb
from ..operators import recommend as rec
from ..operators import similarity as sim
from ..operators.lineage import materialize
from ..sources import exports as ex
from ..sources.shelves import shelf_edges
from ..sources.tables import read_lines, read_table, table_path
from .common import window_interactions, work_dir
from .window import INTERACTIONS_SQL


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, name))


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


# DuckDB checks: trailing empty fields are removed before counting fields.
_STRIP = r"regexp_replace(value, '\t+$', '')"

READ_ID_DICTIONARY_SQL = f"""
WITH f AS (SELECT string_split({_STRIP}, chr(9)) AS f, value FROM item_index_lines)
SELECT f[1] AS key, CAST(f[2] AS BIGINT) AS idx FROM f WHERE value <> '' AND len(f) = 2"""

READ_ITEM_USERS_SQL = f"""
WITH f AS (SELECT string_split({_STRIP}, chr(9)) AS f, value FROM user_set_lines)
SELECT CAST(f[1] AS BIGINT) AS item_idx,
       list_sort(list_distinct(list_transform(list_filter(string_split(f[2], '{{]'), lambda t: t <> ''),
                                              lambda t: CAST(t AS BIGINT)))) AS users
FROM f WHERE value <> '' AND len(f) >= 2"""

READ_SIMILARITY_SQL = f"""
WITH f AS (SELECT string_split({_STRIP}, chr(9)) AS f, value FROM score_lines)
SELECT f[1] AS item_a, f[2] AS item_b, CAST(f[3] AS DOUBLE) AS jaccard
FROM f WHERE value <> '' AND len(f) = 3"""

REJECT_EXPORT_LINES_SQL = f"""
WITH f AS (
  SELECT 'item_index_lines' AS source, value, len(string_split({_STRIP}, chr(9))) AS n, 2 AS lo, 2 AS hi FROM item_index_lines
  UNION ALL SELECT 'user_set_lines', value, len(string_split({_STRIP}, chr(9))), 2, NULL FROM user_set_lines
  UNION ALL SELECT 'score_lines', value, len(string_split({_STRIP}, chr(9))), 3, 3 FROM score_lines
)
SELECT source, value,
  CASE WHEN value = '' THEN 'blank' WHEN n < lo THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM f WHERE value = '' OR n < lo OR (hi IS NOT NULL AND n > hi)"""


def read_id_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item dictionary export as ``(key, idx)``."""
    return ex.read_id_dictionary(_lines(spark, tables_dir, "item_index_lines"))


def read_item_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reader-set export as ``(item_idx, users)``."""
    return ex.read_item_users(_lines(spark, tables_dir, "user_set_lines"))


def read_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score export as ``(item_a, item_b, jaccard)``."""
    return ex.read_similarity(_lines(spark, tables_dir, "score_lines"))


def reject_export_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the three exports that their readers drop, with the reason,
    written to a quarantine table partitioned by source."""
    rejected = None
    for source in ("item_index_lines", "user_set_lines", "score_lines"):
        r = ex.reject_export_lines(_lines(spark, tables_dir, source), source)
        rejected = r if rejected is None else rejected.unionByName(r)
    out = work_dir(spark, "export-quarantine", out_dir)
    rejected.write.partitionBy("source").parquet(out)
    return spark.read.schema(rejected.schema).parquet(out).select("source", "value", "reason")


def write_id_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-export the item dictionary as ``key→idx`` text."""
    out = work_dir(spark, "id-dictionary", out_dir)
    ex.write_lines(ex.id_dictionary_lines(read_id_dictionary(spark, tables_dir)), out)
    return _read_back(spark, out)


def write_item_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-export reader sets as ``idx→u{]u`` text."""
    out = work_dir(spark, "item-users", out_dir)
    ex.write_lines(ex.item_users_lines(read_item_users(spark, tables_dir)), out)
    return _read_back(spark, out)


def write_similarity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-export scores as ``a→b→score`` text."""
    out = work_dir(spark, "similarity", out_dir)
    ex.write_lines(ex.similarity_lines(read_similarity(spark, tables_dir)), out)
    return _read_back(spark, out)


FAN_OUT_PAIRS_SQL = READ_SIMILARITY_SQL.replace(
    "SELECT f[1] AS item_a, f[2] AS item_b, CAST(f[3] AS DOUBLE) AS jaccard",
    "SELECT unnest([f[1], f[1], f[2], f[2]]) AS item_id, unnest([f[1], f[2], f[1], f[2]]) AS member, "
    "CAST(f[3] AS DOUBLE) AS jaccard",
)


def fan_out_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four list entries per exported score row."""
    return nb.fan_out_pairs(read_similarity(spark, tables_dir))


SCORES_TO_NEIGHBOR_LISTS_SQL = f"""
WITH s AS ({READ_SIMILARITY_SQL}),
e AS (
  SELECT DISTINCT item_id, member, jaccard FROM (
    SELECT item_a AS item_id, item_a AS member, jaccard FROM s
    UNION ALL SELECT item_a, item_b, jaccard FROM s
    UNION ALL SELECT item_b, item_a, jaccard FROM s
    UNION ALL SELECT item_b, item_b, jaccard FROM s)
)
SELECT item_id, list_sort(list({{'item_id': member, 'jaccard': jaccard}})) AS neighbors FROM e GROUP BY item_id"""


def scores_to_neighbor_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily job 3: exported scores to packed per-item lists, also written
    in the list text layout."""
    lists = nb.neighbor_lists(read_similarity(spark, tables_dir))
    out = work_dir(spark, "neighbor-lists", out_dir)
    lists.write.parquet(out + "/table")
    written = spark.read.parquet(out + "/table")
    ex.write_lines(ex.neighbor_list_lines(written), out + "/text")
    return written


def write_neighbor_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lists built from the score export, written as ``(item,x|s{]...)``."""
    out = work_dir(spark, "neighbor-list-text", out_dir)
    lists = nb.neighbor_lists(read_similarity(spark, tables_dir))
    ex.write_lines(ex.neighbor_list_lines(lists), out)
    return _read_back(spark, out)


def _export_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Written once: the pair job reads the edges in several branches.
    sets = read_item_users(spark, tables_dir)
    return materialize(sets.select("item_idx", F.explode("users").alias("user_idx")).distinct())


DECODE_ITEM_PAIRS_SQL = f"""
WITH s AS ({READ_ITEM_USERS_SQL}),
e AS (SELECT DISTINCT item_idx, unnest(users) AS u FROM s),
d AS (SELECT DISTINCT key, idx FROM ({READ_ID_DICTIONARY_SQL})),
p AS (SELECT a.item_idx AS a_idx, b.item_idx AS b_idx, count(*) AS n_both FROM e a JOIN e b USING (u) GROUP BY 1, 2)
SELECT da.key AS item_a, db.key AS item_b, n_both FROM p JOIN d da ON da.idx = a_idx JOIN d db ON db.idx = b_idx"""


def decode_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping pairs of the reader-set export decoded to item keys."""
    pairs = sim.pair_scores_from_edges(_export_edges(spark, tables_dir), 0, user="user_idx", item="item_idx")
    pairs = pairs.select(F.col("item_a").alias("a_idx"), F.col("item_b").alias("b_idx"), "n_both")
    return dic.decode_item_pairs(pairs, read_id_dictionary(spark, tables_dir))


USER_SETS_TO_SIMILARITY_SQL = f"""
WITH s AS ({READ_ITEM_USERS_SQL}),
e AS (SELECT DISTINCT item_idx, unnest(users) AS u FROM s),
n AS (SELECT item_idx, count(*) AS n FROM e GROUP BY item_idx),
el AS (SELECT e.item_idx, e.u, n.n FROM e JOIN n USING (item_idx) WHERE n.n >= 10),
d AS (SELECT DISTINCT key, idx FROM ({READ_ID_DICTIONARY_SQL})),
p AS (SELECT a.item_idx AS a_idx, b.item_idx AS b_idx, count(*) AS n_both, a.n + b.n - count(*) AS n_union
      FROM el a JOIN el b USING (u) GROUP BY a.item_idx, b.item_idx, a.n, b.n)
SELECT da.key AS item_a, db.key AS item_b, n_both, n_union, CAST(n_both AS DOUBLE) / n_union AS jaccard
FROM p JOIN d da ON da.idx = a_idx JOIN d db ON db.idx = b_idx"""


def user_sets_to_similarity(spark: SparkSession, tables_dir: str, min_users: int = 10, out_dir: str | None = None) -> DataFrame:
    """Daily job 2: reader-set export and item dictionary to decoded pair
    scores, also written as ``a→b→score`` text."""
    pairs = sim.pair_scores_from_edges(_export_edges(spark, tables_dir), min_users, user="user_idx", item="item_idx")
    pairs = pairs.select(F.col("item_a").alias("a_idx"), F.col("item_b").alias("b_idx"), "n_both", "n_union", "jaccard")
    decoded = dic.decode_item_pairs(pairs, read_id_dictionary(spark, tables_dir), extra=("n_both", "n_union", "jaccard"))
    out = work_dir(spark, "similarity-export", out_dir)
    decoded.write.parquet(out + "/table")
    written = spark.read.parquet(out + "/table")
    ex.write_lines(ex.similarity_lines(written), out + "/text")
    return written


SCORE_PAIRS_SQL = INTERACTIONS_SQL + f""",
edges AS (SELECT DISTINCT user_id, item_id FROM interactions),
sizes AS (SELECT item_id, count(*) AS n FROM edges GROUP BY item_id),
s AS ({READ_SIMILARITY_SQL}),
pairs AS (SELECT DISTINCT item_a, item_b FROM s),
shared AS (
  SELECT p.item_a, p.item_b, count(*) AS n_both
  FROM pairs p JOIN edges ea ON ea.item_id = p.item_a
  JOIN edges eb ON eb.item_id = p.item_b AND eb.user_id = ea.user_id
  GROUP BY p.item_a, p.item_b
),
scored AS (
  SELECT s.item_a, s.item_b, s.jaccard AS old_jaccard, coalesce(sh.n_both, 0) AS n_both,
         coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(sh.n_both, 0) AS n_union
  FROM s LEFT JOIN shared sh ON sh.item_a = s.item_a AND sh.item_b = s.item_b
  LEFT JOIN sizes sa ON sa.item_id = s.item_a LEFT JOIN sizes sb ON sb.item_id = s.item_b
)
SELECT item_a, item_b, old_jaccard, n_both, n_union,
       CASE WHEN n_union > 0 THEN CAST(n_both AS DOUBLE) / n_union ELSE 0.0 END AS jaccard
FROM scored"""

FILTER_POSITIVE_SIMILARITY_SQL = "SELECT * FROM (" + SCORE_PAIRS_SQL + ") WHERE jaccard > 0"


def score_pairs(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Exported pairs re-scored against the current window's reader sets."""
    pairs = read_similarity(spark, tables_dir).select("item_a", "item_b", F.col("jaccard").alias("old_jaccard"))
    edges = materialize(sim.distinct_edges(window_interactions(spark, tables_dir, as_of, days)))
    scored = sim.score_pairs(pairs, edges)
    return scored.select("item_a", "item_b", "old_jaccard", "n_both", "n_union", "jaccard")


def filter_positive_similarity(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Re-scored export pairs with a positive score."""
    return sim.filter_positive_similarity(score_pairs(spark, tables_dir, as_of, days))


def user_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` new books per reader from the shelf and exported scores."""
    shelves = shelf_edges(read_table(spark, tables_dir, "shelf_entries"))
    return rec.recommend_from_pairs(shelves, rec.export_weights(read_similarity(spark, tables_dir)), n)


USER_RECOMMENDATIONS_SQL = f"""
WITH s AS ({READ_SIMILARITY_SQL}),
shelf AS (
  SELECT DISTINCT * FROM (SELECT
    CASE WHEN uid IS NOT NULL AND uid NOT IN ('', '0', '-1') THEN uid
         WHEN appudid IS NOT NULL AND appudid NOT IN ('', '0', '-1') THEN appudid END AS user_id,
    CASE WHEN gid IS NOT NULL AND gid NOT IN ('', '0', '-1') THEN 'i_' || gid END AS item_id
  FROM shelf_entries) WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
p AS (SELECT item_a, item_b, CAST(round(max(jaccard) * 1000000000.0) AS BIGINT) AS w
      FROM s WHERE item_a <> item_b GROUP BY item_a, item_b),
c AS (
  SELECT sh.user_id, p.item_b AS item_id, CAST(sum(p.w) AS BIGINT) AS score
  FROM shelf sh JOIN p ON p.item_a = sh.item_id
  WHERE NOT EXISTS (SELECT 1 FROM shelf o WHERE o.user_id = sh.user_id AND o.item_id = p.item_b)
  GROUP BY 1, 2
)
SELECT user_id, item_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id ASC) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10"""
