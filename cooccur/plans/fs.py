"""Small file-system steps through Hadoop's FileSystem API, so that markers
and pointers work on any storage Spark can write to (local, HDFS, object
stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it: written beside the target and
    renamed into place, so a reader sees the old or the new content."""
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def set_aside(spark: SparkSession, path: str) -> None:
    """Rename a folder, if it exists, to a hidden name beside it."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        folder, name = path.rstrip("/").rsplit("/", 1)
        aside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_unfinished-{name}-{uuid.uuid4().hex[:8]}")
        if not fs.rename(p, aside):
            raise OSError(f"could not move {path} aside")


def mark_done(spark: SparkSession, folder: str) -> None:
    """Leave the completion marker of a finished step."""
    write_text_file(spark, folder.rstrip("/") + "/_COMPLETE", "done\n")


def is_done(spark: SparkSession, folder: str) -> bool:
    return exists(spark, folder.rstrip("/") + "/_COMPLETE")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
