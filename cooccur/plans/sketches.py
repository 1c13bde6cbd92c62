"""Approximate reports: distinct-reader estimates and similar-pair search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sketches as sk
from ..operators.interactions import valid_interactions
from .common import read_log, window_interactions


def approx_item_readers(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct readers per book in the window."""
    est = sk.approx_distinct_readers(window_interactions(spark, tables_dir, as_of, days), ["item_id"], rsd)
    return est.select("item_id", "n_users_est")


def approx_daily_readers(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct readers per arrival day over the whole log, with
    the exact number of interaction rows."""
    return sk.approx_distinct_readers(valid_interactions(read_log(spark, tables_dir)), ["ds"], rsd)


def approx_item_jaccard(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10, k: int = sk.DEFAULT_K
) -> DataFrame:
    """Highly similar pairs of eligible books with estimated scores."""
    return sk.approx_item_jaccard(window_interactions(spark, tables_dir, as_of, days), min_users, k)
