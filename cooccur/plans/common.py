"""Shared plumbing for jobs: run dates, windows and the working folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import lineage
from ..operators.interactions import valid_interactions
from ..sources.read_log import scan_daily_window
from ..sources.tables import latest_day, read_table, table_path, to_date
from . import fs

LOG_TABLE = "read_log"


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLE)


def partition_days(spark: SparkSession, path: str) -> list[dt.date] | None:
    """The days of the ``ds=yyyy-MM-dd`` partition folders under ``path``,
    oldest first, from a listing of folder names only (one entry per day),
    or None when the table is not laid out in ``ds`` folders."""
    days = []
    for name in fs.list_names(spark, path):
        if name.startswith("ds="):
            try:
                days.append(dt.date.fromisoformat(name[3:]))
            except ValueError:
                continue
    return sorted(days) if days else None


def newest_partition_day(spark: SparkSession, path: str) -> dt.date | None:
    """The newest ``ds`` partition folder under ``path``, or None when the
    table is not laid out in ``ds`` folders."""
    days = partition_days(spark, path)
    return days[-1] if days else None


def run_date(log: DataFrame, as_of: dt.date | str | None, path: str | None = None) -> dt.date:
    """``as_of`` if given, else the newest day of the log: read from the
    partition folder names when the log at ``path`` is partitioned by
    ``ds``, otherwise from the ``ds`` column."""
    if as_of is not None:
        return to_date(as_of)
    if path is not None and fs.is_directory(log.sparkSession, path):
        newest = newest_partition_day(log.sparkSession, path)
        if newest is not None:
            return newest
    return latest_day(log)


def log_run_date(spark: SparkSession, tables_dir: str, log: DataFrame, as_of) -> dt.date:
    return run_date(log, as_of, table_path(tables_dir, LOG_TABLE))


def window_lines(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    log = read_log(spark, tables_dir)
    return scan_daily_window(log, log_run_date(spark, tables_dir, log, as_of), days)


def window_interactions(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    return valid_interactions(window_lines(spark, tables_dir, as_of, days))


def work_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run's written outputs.

    Uses ``out_dir`` when given.  Otherwise the folder goes under the
    session's ``spark.checkpoint.dir``, the shared location the cluster
    names for reliable intermediate data.  Only a local-mode session with no
    checkpoint folder configured falls back to a new temporary folder, which
    is then also registered as the checkpoint folder."""
    if out_dir is not None:
        return out_dir.rstrip("/")
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, as a path usable for outputs."""
    return _strip_scheme_local(lineage.checkpoint_dir(spark))


def _strip_scheme_local(path: str) -> str:
    if path.startswith("file:") and not path.startswith("file://"):
        return path[len("file:"):]
    if path.startswith("file://"):
        return path[len("file://"):]
    return path
