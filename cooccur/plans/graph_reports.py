"""Graph reports on the similarity graph of the window's eligible books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as g
from ..operators import similarity as sim
from .common import checkpoint_dir, window_interactions


def _graph(spark: SparkSession, tables_dir: str, as_of, days: int, min_users: int):
    checkpoint_dir(spark)
    interactions = window_interactions(spark, tables_dir, as_of, days)
    edges = sim.distinct_edges(interactions)
    nodes = sim.item_sizes(edges).where(F.col("n_users") >= min_users).select(F.col("item_id").alias("id"))
    scored = sim.pair_scores_from_edges(edges, min_users, self_pairs=False)
    return nodes, scored


def item_graph_components(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10, min_jaccard: float = 0.2
) -> DataFrame:
    """Connected clusters of eligible books linked by jaccard >=
    ``min_jaccard``: ``(item_id, component, component_size)``, the component
    named by its smallest book key."""
    nodes, scored = _graph(spark, tables_dir, as_of, days, min_users)
    links = scored.where((F.col("jaccard") >= min_jaccard) & (F.col("item_a") < F.col("item_b"))).select(
        F.col("item_a").alias("src"), F.col("item_b").alias("dst")
    )
    comp = g.connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("item_id"), "component", "component_size")


def item_similarity_rank(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10, damping: float = 0.85
) -> DataFrame:
    """Weighted PageRank of eligible books on the similarity graph."""
    nodes, scored = _graph(spark, tables_dir, as_of, days, min_users)
    links = scored.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst"), F.col("jaccard").alias("weight"))
    ranks = g.pagerank(nodes, links, damping)
    return ranks.select(F.col("id").alias("item_id"), "rank")


def item_communities(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30, min_users: int = 10) -> DataFrame:
    """Communities of densely co-read books by weighted label propagation
    over all scored pairs: ``(item_id, community, community_size)``."""
    nodes, scored = _graph(spark, tables_dir, as_of, days, min_users)
    links = scored.where(F.col("item_a") < F.col("item_b")).select(
        F.col("item_a").alias("src"), F.col("item_b").alias("dst"), F.col("jaccard").alias("weight")
    )
    labels = g.label_propagation(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("item_id"), F.col("label").alias("community"), "community_size")
