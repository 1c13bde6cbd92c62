"""From raw log lines to reader-book interactions.

An interaction is one log line that names both a usable reader and a usable
book.  Repeats are kept: several chapter reads of one book give several
rows.  *Edges* are the distinct ``(user_id, item_id)`` pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import item_key, reader_id
from ..sources.read_log import (
    HEADER_FIELDS,
    INTERACTION_FIELDS,
    MIN_FIELDS,
    PARAMS_FIELD,
    SERVER_TIME_FIELD,
    parse_event_log,
    select_event_fields,
    split_line,
    with_param_texts,
)
from ..sources.read_log import scan_daily_window
from ..sources.tables import to_date


#: The parameters that tell reader and book, and the columns they are parsed to.
IDENTITY_PARAMS = {"uid": "_uid", "appudid": "_dev", "gid": "_gid"}


def event_fields(lines: DataFrame, names=INTERACTION_FIELDS) -> DataFrame:
    """``(ds, uid, appudid, gid, appid, userarea)`` for every parsable line."""
    return select_event_fields(parse_event_log(lines), names)


def resolve_user_id(df: DataFrame, uid: str = "uid", appudid: str = "appudid", out: str = "user_id") -> DataFrame:
    """Add the reader ID: ``uid`` unless it is null or a sentinel, else
    ``appudid`` under the same test, else null."""
    return df.withColumn(out, reader_id(uid, appudid))


def normalize_item_id(df: DataFrame, gid: str = "gid", out: str = "item_id") -> DataFrame:
    """Add the item key ``'i_' + gid``, null for a missing or sentinel gid."""
    return df.withColumn(out, item_key(gid))


def identify(fields: DataFrame) -> DataFrame:
    """Resolve both identities of event fields."""
    return normalize_item_id(resolve_user_id(fields))


def keep_rows(df: DataFrame, condition, columns) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Written as a generator (one row or none per input row) rather than a
    ``where``: the optimizer pushes a plain filter below the projections
    it refers to and evaluates the parsing expressions once more inside
    the predicate, while a generator keeps the test on the computed
    columns."""
    one = F.array(F.struct(*[F.col(c) for c in columns]))
    return df.select(F.inline(F.when(condition, one)))


def _identities(lines: DataFrame) -> DataFrame:
    # ds, the original columns, the field count and the three parameters,
    # each parsed once per line.
    f = split_line("value")
    parsed = lines.select(*lines.columns, f.alias("_f"))
    raw = parsed.select(*lines.columns, F.size("_f").alias("_n"), F.get(F.col("_f"), 21).alias("_p"))
    vals = with_param_texts(raw, IDENTITY_PARAMS, "_p")
    return vals.select(
        *lines.columns,
        (F.col("_n") >= MIN_FIELDS).alias("_ok"),
        reader_id("_uid", "_dev").alias("user_id"),
        item_key("_gid").alias("item_id"),
    )


def valid_interactions(lines: DataFrame) -> DataFrame:
    """``(ds, user_id, item_id)`` for every line with a reader and a book.

    Only the three parameters the identities need are extracted from the
    parameter field, so no per-line map or array of entries is built."""
    ids = _identities(lines.select("value", "ds"))
    ok = F.col("_ok") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return keep_rows(ids, ok, ["ds", "user_id", "item_id"])


def detailed_interactions(lines: DataFrame, fields=(), params=()) -> DataFrame:
    """``(ds, user_id, item_id, *fields, *params)``: valid interactions with
    header fields or ``server_time`` as written, and the text of further
    parameters."""
    places = {name: i for i, name in enumerate(HEADER_FIELDS)} | {"server_time": SERVER_TIME_FIELD}
    split = lines.select("ds", split_line("value").alias("_f"))
    raw = split.select(
        "ds", F.size("_f").alias("_n"), F.get("_f", F.lit(PARAMS_FIELD)).alias("_p"),
        *[F.get("_f", F.lit(places[name])).alias(name) for name in fields],
    )
    vals = with_param_texts(with_param_texts(raw, IDENTITY_PARAMS, "_p"), {name: name for name in params}, "_p")
    ids = vals.select("ds", "_n", *fields, *params, reader_id("_uid", "_dev").alias("user_id"), item_key("_gid").alias("item_id"))
    ok = (F.col("_n") >= MIN_FIELDS) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return keep_rows(ids, ok, ["ds", "user_id", "item_id", *fields, *params])


def window_interactions(log: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Valid interactions of the trailing window ending on ``as_of``."""
    return valid_interactions(scan_daily_window(log, as_of, days))


def union_daily_interactions(*daily: DataFrame) -> DataFrame:
    """``UNION ALL`` of per-day interaction tables, keeping ``user_id`` and
    ``item_id``; no input gives the empty interaction table."""
    if not daily:
        raise ValueError("at least one daily interaction table is needed to fix the schema")
    out = daily[0].select("user_id", "item_id")
    for d in daily[1:]:
        out = out.unionByName(d.select("user_id", "item_id"))
    return out


def daily_interactions(log: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Build the window one day at a time and append the days: each day is
    read with its own partition filter and cleaned on its own."""
    end = to_date(as_of)
    per_day = [valid_interactions(scan_daily_window(log, end - dt.timedelta(days=i), 1)) for i in range(max(days, 0))]
    if not per_day:
        return valid_interactions(scan_daily_window(log, end, 0)).select("user_id", "item_id")
    return union_daily_interactions(*per_day)


def filter_region(fields: DataFrame, area_tiers: DataFrame, tier: int = 3) -> DataFrame:
    """Interactions logged from regions of the given tier.

    ``fields`` carries ``userarea`` plus ``user_id`` and ``item_id``.  Codes
    match as exact text.  The region table has one row per region code;
    Spark broadcasts it when its measured size is under the broadcast
    threshold (it always is for real region lists) and shuffles otherwise."""
    codes = area_tiers.where(F.col("tier") == tier).select("userarea").distinct()
    both = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    kept = keep_rows(fields, both, fields.columns)
    return kept.join(codes, "userarea", "left_semi")


def region_interactions(lines: DataFrame, area_tiers: DataFrame, tier: int = 3) -> DataFrame:
    """``(ds, user_id, item_id, userarea)`` of lines from regions of ``tier``."""
    fields = identify(event_fields(lines))
    return filter_region(fields, area_tiers, tier).select("ds", "user_id", "item_id", "userarea")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its interaction or its rejection reason.

    Adds ``user_id``, ``item_id`` and ``reason``: ``short_line`` for fewer
    than 23 fields, else ``no_user``, else ``no_item``, else null (the line
    is an interaction)."""
    ids = _identities(lines)
    reason = (
        F.when(~F.col("_ok"), F.lit("short_line"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("item_id").isNull(), F.lit("no_item"))
    )
    user = F.when(F.col("_ok"), F.col("user_id"))
    item = F.when(F.col("_ok"), F.col("item_id"))
    return ids.select(*lines.columns, user.alias("user_id"), item.alias("item_id"), reason.alias("reason"))


def reject_event_lines(lines: DataFrame) -> DataFrame:
    """``(ds, value, reason)`` for every line occurrence that yields no
    interaction, tagged with the first rule it fails."""
    return keep_rows(classify_lines(lines), F.col("reason").isNotNull(), ["ds", "value", "reason"])


def heaviest_readers(interactions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` readers with the most distinct books, ties by ``user_id``:
    ``(user_id, n_items, n_reads, rank)``.  They dominate the cost of
    pairing books, since a reader of d books contributes d^2 joined rows.

    The per-reader aggregate is partial (map-side), and the top-n ranking
    is a global ``row_number`` that Spark runs as a per-partition limit
    followed by a final limit of n rows."""
    per_user = interactions.groupBy("user_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_reads"),
    )
    ranked = per_user.orderBy(F.col("n_items").desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col("n_items").desc(), F.col("user_id").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))
