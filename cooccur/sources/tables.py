"""Locating and loading the input tables of a job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return tables_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Load text lines as a ``value`` column, from a text folder or from a
    Parquet table that already carries a ``value`` column."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("value")
    return spark.read.text(path)


def to_date(value: dt.date | str) -> dt.date:
    """Accept a ``datetime.date`` or a ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def latest_day(df: DataFrame, col: str = "ds") -> dt.date:
    """The newest day present in ``col``: the default run date of a daily
    job, which processes the latest arrived partition.  An empty log has no
    rows on any day; the run date is then today.  Only one scalar comes back
    to the driver."""
    value = df.agg(F.max(col).alias("d")).first()["d"]
    return dt.date.today() if value is None else to_date(value)


def earliest_day(df: DataFrame, col: str = "ds") -> dt.date:
    """The oldest day present in ``col``, today for an empty table."""
    value = df.agg(F.min(col).alias("d")).first()["d"]
    return dt.date.today() if value is None else to_date(value)
