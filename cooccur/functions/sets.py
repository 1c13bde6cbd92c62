"""Set comparison of two array columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def jaccard_columns(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """``(n_both, n_union, jaccard)`` of two array columns treated as sets;
    two empty sets score 0.0."""
    n_both = F.size(F.array_intersect(a, b)).cast("bigint")
    n_union = F.size(F.array_union(a, b)).cast("bigint")
    jac = F.coalesce(F.try_divide(n_both.cast("double"), n_union.cast("double")), F.lit(0.0))
    return n_both, n_union, jac


def with_set_jaccard(df: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``n_both``, ``n_union`` and ``jaccard`` comparing array columns
    ``a`` and ``b`` row by row.  Suited to bounded arrays; comparisons of
    whole reader sets go through edge joins instead."""
    n_both, n_union, jac = jaccard_columns(F.col(a), F.col(b))
    return df.withColumn("n_both", n_both).withColumn("n_union", n_union).withColumn("jaccard", jac)
