"""Item-to-item collaborative filtering over reading logs, built on Spark DataFrames.

The package turns raw, date-partitioned chapter-read logs into reader-book
interactions, numbers readers and books densely, scores book pairs by the
Jaccard similarity of their reader sets, and packs per-book neighbour lists
and per-reader recommendations.  Every function takes and returns
DataFrames, so callers compose one lazy plan that Catalyst optimises.

Layout:

* ``functions``  column expressions shared by the jobs (trimming, splitting,
  identity rules, number formatting)
* ``sources``    readers and writers: the raw log, the catalog, shelves and
  the tab-separated exports of the daily jobs
* ``operators``  table operators: interactions, dictionaries, similarity,
  neighbour lists, recommendations, sketches and graph analytics
* ``plans``      whole jobs over a folder of tables: the daily chain,
  backfills and incremental state
* ``streaming``  Structured Streaming versions of the ingestion and counts
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
