"""The raw chapter-read log: window selection, parsing and field access.

A log line is a ``\\x01``-separated record.  Fields 0-20 are named header
fields, field 21 holds the free-form parameters (``key\\x03value`` entries
separated by ``\\x02``) and field 22 is the server time.  Lines with fewer
than 23 fields carry nothing usable and are dropped; extra fields are
ignored.

Everything here is expressed with Spark built-ins (``split``, ``filter``,
``transform``, ``map_from_entries``), so parsing runs inside generated code
and filters on ``ds`` reach the Parquet scan or prune ``ds=`` partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import control_trim, split_keep_empty
from .tables import to_date

# Names of header fields 0-20, in field order.
HEADER_FIELDS = (
    "os", "phone_udid2", "phone_softversion", "last_cpid", "package_name",
    "appkey", "sdk_version", "cpid", "currentnetworktype", "type",
    "phone_imei", "phone_apn", "phone_udid", "gatewayip", "phone_mac",
    "phone_imsi", "phone_city", "src_code", "status", "time", "event_id",
)
PARAMS_FIELD = 21
SERVER_TIME_FIELD = 22
MIN_FIELDS = 23

# Separators as literal one-character patterns, which Spark splits on
# without running the regex engine.
FIELD_SEP = "\x01"
ENTRY_SEP = "\x02"
KEY_VALUE_SEP = "\x03"

# Characters a parameter key can be trimmed of: everything up to U+0020
# except the three separators, which cannot occur inside a key.
_KEY_PAD = r"[\x00\x04-\x20]*"

# Such a character at either end of a key (or at the end of a value).
_PADDED_KEY = r"(?s)[\x00\x04-\x20](?:[\x02\x03]|\z|(?<=^.)|(?<=\x02.))"

# The parameters the similarity jobs ask every event for, in order.
INTERACTION_FIELDS = ("uid", "appudid", "gid", "appid", "userarea")


def window_predicate(as_of: dt.date | str, days: int, col: str = "ds") -> Column:
    """``col`` lies in the ``days`` days ending on ``as_of``, both ends
    included.  ``days <= 0`` selects nothing."""
    if isinstance(days, bool) or not isinstance(days, int):
        raise TypeError(f"days must be an integer, got {days!r}")
    end = to_date(as_of)
    if days <= 0:
        return F.lit(False)
    start = end - dt.timedelta(days=days - 1)
    return F.col(col).between(F.lit(start), F.lit(end))


def scan_daily_window(log: DataFrame, as_of: dt.date | str, days: int = 30, strict: bool = False) -> DataFrame:
    """Raw ``(value, ds)`` lines of the trailing ``days`` daily partitions
    ending on ``as_of``.  Nothing else is filtered; a missing day adds no
    rows unless ``strict``, which raises when a day of the window has no
    rows (one small query over the ``ds`` column).  The predicate is on
    ``ds`` only, so Spark prunes partitions (or Parquet row groups) instead
    of reading the whole log."""
    window = log.where(window_predicate(as_of, days)).select("value", "ds")
    if strict and days > 0:
        present = window.select("ds").distinct().count()
        if present < days:
            raise ValueError(f"{days - present} of the {days} days ending {to_date(as_of)} have no log rows")
    return window


def split_line(value: Column | str = "value") -> Column:
    """The ``\\x01``-separated fields of a line, empty fields kept."""
    return split_keep_empty(value, FIELD_SEP)


def parse_event_log(lines: DataFrame) -> DataFrame:
    """One row per line with at least 23 fields: ``ds``, the 21 named header
    fields, ``raw_params`` (field 21) and ``server_time`` (field 22), each
    exactly as written; fields past the 23rd are ignored."""
    f = split_line("value")
    parsed = lines.select("ds", f.alias("_f")).where(F.size("_f") >= MIN_FIELDS)
    cols = [F.col("ds")]
    cols += [F.col("_f")[i].alias(name) for i, name in enumerate(HEADER_FIELDS)]
    cols.append(F.col("_f")[PARAMS_FIELD].alias("raw_params"))
    cols.append(F.col("_f")[SERVER_TIME_FIELD].alias("server_time"))
    return parsed.select(*cols)


def param_tokens(raw_params: Column | str = "raw_params") -> Column:
    """``array<array<string>>``: the parameter entries, each split on
    ``\\x03``; empty entries are kept."""
    return F.transform(split_keep_empty(raw_params, ENTRY_SEP), lambda e: F.split(e, KEY_VALUE_SEP, -1))


def _token_key(t: Column) -> Column:
    return control_trim(F.get(t, 0))


def _token_value(t: Column) -> Column:
    # The second token exactly as written; a bare key has the value ''.
    return F.when(F.size(t) > 1, F.get(t, 1)).otherwise(F.lit(""))


def param_entries(raw_params: Column | str = "raw_params") -> Column:
    """``array<struct<key, value>>`` of the parameters in line order, keys
    trimmed of characters up to U+0020, values untouched."""
    return F.transform(
        param_tokens(raw_params),
        lambda t: F.struct(_token_key(t).alias("key"), _token_value(t).alias("value")),
    )


def params_map(raw_params: Column | str = "raw_params") -> Column:
    """The parameter map: for a repeated key the last entry wins, and an
    empty parameter text gives ``{'': ''}``.

    Spark's ``str_to_map`` differs on every one of these rules, so the map
    is built from entries after dropping the ones a later entry supersedes.
    """
    rev = F.reverse(param_entries(raw_params))
    latest = F.filter(rev, lambda x, i: ~F.exists(F.slice(rev, 1, i), lambda y: y["key"] == x["key"]))
    return F.map_from_entries(latest)


def expand_event_params(events: DataFrame) -> DataFrame:
    """Add the parameter map ``params`` computed from ``raw_params``."""
    return events.withColumn("params", params_map("raw_params"))


def _param_pattern(name: str) -> str:
    # The last entry whose trimmed key is `name`: a greedy prefix makes the
    # match start at the last such entry; group 1 is the second token.
    key = "".join("\\" + ch if not ch.isalnum() else ch for ch in name)
    return (
        r"(?s)^.*(?:^|\x02)" + _KEY_PAD + key + _KEY_PAD
        + r"(?:\x03([^\x02\x03]*)[^\x02]*)?(?:\x02|\z)"
    )


def param_text(raw_params: Column | str, name: str) -> Column:
    """Value of parameter ``name`` in the raw parameter text, '' when the
    parameter is absent or has no value; the last entry wins.  One
    generated-code regex per name, with no per-entry arrays or lambdas."""
    raw = F.col(raw_params) if isinstance(raw_params, str) else raw_params
    return F.regexp_extract(raw, _param_pattern(name), 1)


def with_param_texts(events: DataFrame, names: dict[str, str], raw_params: str = "raw_params") -> DataFrame:
    """``events`` with the value of each parameter in ``names``, as
    :func:`param_text` gives it, in the column that ``names`` maps it to.

    The regular expressions of :func:`param_text` are only needed where a key
    may be padded or has no value.  Elsewhere a value stands between the last
    ``name\\x03`` entry and the next separator, which a plain text search finds."""
    # A null text counts as padded and keeps its null values.
    padded = F.coalesce(F.col(raw_params).rlike(_PADDED_KEY), F.lit(True))
    entries = F.concat(F.lit(ENTRY_SEP), raw_params, F.lit(ENTRY_SEP))

    def value(name: str) -> Column:
        bare = F.contains("_entries", F.lit(ENTRY_SEP + name + ENTRY_SEP))
        # Without such an entry this is the whole text, which starts with a separator.
        found = F.substring_index("_entries", ENTRY_SEP + name + KEY_VALUE_SEP, -1)
        first = F.substring_index(F.substring_index(found, ENTRY_SEP, 1), KEY_VALUE_SEP, 1)
        return F.when(F.col("_padded") | bare, param_text(raw_params, name)).otherwise(first)

    marked = events.select("*", padded.alias("_padded"), entries.alias("_entries"))
    return marked.select(*events.columns, *[value(name).alias(out) for name, out in names.items()])


def param_present(raw_params: Column | str, name: str) -> Column:
    """True when some parameter entry has the (trimmed) key ``name``."""
    raw = F.col(raw_params) if isinstance(raw_params, str) else raw_params
    return raw.rlike(_param_pattern(name))


def field_value(events: DataFrame, name: str) -> Column:
    """One requested field: the parameter of that name if present (even when
    empty), else the header field of that name, else ''.  ``server_time``
    always reads field 22."""
    name = name.strip("".join(chr(c) for c in range(0x21)))
    if name == "server_time":
        return F.col("server_time")
    if name in HEADER_FIELDS and name in events.columns:
        return F.when(param_present("raw_params", name), param_text("raw_params", name)).otherwise(F.col(name))
    return param_text("raw_params", name)


def select_event_fields(events: DataFrame, names=INTERACTION_FIELDS, keep=("ds",)) -> DataFrame:
    """Project ``keep`` columns plus one string column per requested name,
    in request order; see :func:`field_value` for the lookup rule."""
    cols = [F.col(k) for k in keep]
    cols += [field_value(events, n).alias(n.strip()) for n in names]
    return events.select(*cols)


def list_event_keys(events: DataFrame) -> DataFrame:
    """``(key, n_lines)``: how many parsed lines carry each field name.

    Every kept line carries the 21 header names and ``server_time``, so those
    counts are the line count; only parameter keys that are not header names
    are exploded and counted, one count per line and key."""
    fixed = set(HEADER_FIELDS) | {"server_time"}
    total = events.agg(F.count(F.lit(1)).alias("n_lines"))
    headers = total.where(F.col("n_lines") > 0).select(
        F.explode(F.array(*[F.lit(n) for n in (*HEADER_FIELDS, "server_time")])).alias("key"),
        F.col("n_lines"),
    )
    keys = F.array_distinct(F.transform(param_tokens("raw_params"), _token_key))
    extra = (
        events.select(F.explode(keys).alias("key"))
        .where(~F.col("key").isin(*fixed))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return headers.unionByName(extra)
