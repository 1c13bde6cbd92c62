"""Reports over the book catalog (``book_catalog`` table, one ``value``
text line per catalog entry)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import catalog as cat
from ..sources.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.parse_item_catalog(read_table(spark, tables_dir, "book_catalog").select("value"))


def parse_item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, attrs)`` per catalog line."""
    return _catalog(spark, tables_dir)


def select_item_attributes(spark: SparkSession, tables_dir: str, names=cat.DEFAULT_ATTRIBUTES) -> DataFrame:
    """``item_id`` and the named attributes of every catalog line."""
    return cat.select_item_attributes(_catalog(spark, tables_dir), names)


def list_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attribute names per book across its catalog lines."""
    return cat.list_item_keys(_catalog(spark, tables_dir))


# DuckDB check of the projection: attributes looked up by exact name, the
# last pair with a matching trimmed key winning.
SELECT_ITEM_ATTRIBUTES_SQL = r"""
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM book_catalog),
p AS (
  SELECT f[1] AS item_id,
         list_transform(range(1, CAST((len(f) - 1) // 2 AS BIGINT) + 1),
           lambda i: {'k': regexp_replace(f[2 * i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'v': f[2 * i + 1]}) AS kv
  FROM f
)
SELECT item_id,
  coalesce(list_filter(kv, lambda e: e.k = 'name')[-1].v, '') AS name,
  coalesce(list_filter(kv, lambda e: e.k = 'author')[-1].v, '') AS author,
  coalesce(list_filter(kv, lambda e: e.k = 'category')[-1].v, '') AS category,
  coalesce(list_filter(kv, lambda e: e.k = 'words')[-1].v, '') AS words,
  coalesce(list_filter(kv, lambda e: e.k = 'status')[-1].v, '') AS status
FROM p"""

LIST_ITEM_KEYS_SQL = r"""
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM book_catalog),
k AS (
  SELECT f[1] AS item_id,
         unnest(list_transform(range(1, CAST((len(f) - 1) // 2 AS BIGINT) + 1),
           lambda i: regexp_replace(f[2 * i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) AS key
  FROM f
)
SELECT DISTINCT item_id, key FROM k"""
