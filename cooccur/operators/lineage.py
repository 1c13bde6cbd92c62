"""Materialising intermediate tables.

Raw log lines are the most expensive input to read and parse.  Jobs that
use a derived table (such as the window's distinct edges) in several
branches write it once with a reliable checkpoint: later branches read the
written copy instead of re-parsing the log, and a lost executor does not
send the job back to the raw files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session with none configured gets a new temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write state")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cooccur-"))
        current = sc.getCheckpointDir()
    return current


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder now and
    return the table read back.

    One job computes and writes the rows (an RDD checkpoint would compute
    them twice), and the written table carries file sizes, so adaptive
    execution can still decide by measured size whether to broadcast it."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
