"""Removing readers, and what they read as guests, from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import usable
from ..sources.read_log import HEADER_FIELDS, PARAMS_FIELD, param_text, split_line

#: Header fields that can hold a device ID.
DEVICE_FIELDS = ("phone_udid", "phone_udid2")


def line_ids(lines: DataFrame) -> DataFrame:
    """``lines`` with the IDs that they name: ``_uid, _appudid`` and one
    column for each device field.  Lines of any length are read; what a short
    one lacks is ``''``."""
    split = lines.select("*", split_line("value").alias("_f"))

    def field(place: int):
        return F.coalesce(F.get("_f", F.lit(place)), F.lit(""))

    fields = split.select(*lines.columns, field(PARAMS_FIELD).alias("_p"), *[field(HEADER_FIELDS.index(n)).alias(f"_{n}") for n in DEVICE_FIELDS])
    return fields.select(
        *lines.columns, param_text("_p", "uid").alias("_uid"), param_text("_p", "appudid").alias("_appudid"), *[f"_{n}" for n in DEVICE_FIELDS]
    )


def erased_ids(requests: DataFrame, seen: DataFrame) -> DataFrame:
    """``(id)``: the requested ``uid`` of ``requests`` and their devices, from
    ``seen(uid, appudid)``.  A device is theirs if it was seen with a requested
    reader and with no other registered one."""
    wanted = requests.where(usable("uid")).select("uid").distinct()
    pairs = seen.where(usable("uid") & usable("appudid")).select("uid", "appudid").distinct()
    asked = wanted.select("uid", F.lit(True).alias("_asked"))
    only = pairs.join(asked, "uid", "left").groupBy("appudid").agg(F.bool_and(F.coalesce("_asked", F.lit(False))).alias("_theirs"))
    return wanted.select(F.col("uid").alias("id")).unionByName(only.where("_theirs").select(F.col("appudid").alias("id"))).distinct()


def without_ids(rows: DataFrame, columns: list[str], erased: DataFrame) -> DataFrame:
    """``rows`` in which none of ``columns`` holds an erased ID.  Spark sends
    the erased IDs to the rows when their measured size allows."""
    for name in columns:
        rows = rows.join(erased.select(F.col("id").alias("_erased")), F.col(name) == F.col("_erased"), "left_anti")
    return rows
