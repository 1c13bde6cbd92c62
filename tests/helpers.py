"""Building raw log lines for tests."""

from __future__ import annotations

import datetime as dt

from cooccur.sources.read_log import HEADER_FIELDS


def log_line(params: str, n_fields: int = 23, header: dict | None = None) -> str:
    """A raw log line: header fields ``h<i>`` unless given, ``params`` with
    ``=`` for \\x03 and ``;`` for \\x02, and field 22 ``T``."""
    header = header or {}
    fields = [header.get(name, f"h{i}") for i, name in enumerate(HEADER_FIELDS)]
    raw = params.replace("=", "\x03").replace(";", "\x02")
    fields += [raw, "T"]
    while len(fields) < n_fields:
        fields.append(f"x{len(fields)}")
    return "\x01".join(fields[:n_fields])


def lines_df(spark, rows, day=dt.date(2024, 1, 30)):
    """``(value, ds)`` DataFrame from ``(line)`` or ``(line, ds)`` items."""
    data = [(r, day) if isinstance(r, str) else r for r in rows]
    return spark.createDataFrame(data, "value string, ds date")
