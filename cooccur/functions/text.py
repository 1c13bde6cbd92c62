"""String expressions that reproduce the log's text rules with Spark built-ins.

All helpers return ``Column`` objects, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the log's trimming rule: every code point up to and
# including U+0020 (space, tab, newline, carriage return, other controls).
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 from ``c``.

    Spark's one-argument ``trim`` strips spaces only; the log's rule also
    strips tabs and other control characters.
    """
    return F.trim(_col(c), F.lit(TRIM_CHARS))


def split_keep_empty(c: Column | str, pattern: str) -> Column:
    """Split on a regex, keeping every empty field, trailing ones included."""
    return F.split(_col(c), pattern, -1)


def split_drop_trailing(c: Column | str, sep: str = "\t") -> Column:
    """Split on a literal one-character separator after dropping trailing
    empty fields, the layout rule of the tab-separated exports."""
    stripped = F.regexp_replace(_col(c), "(" + _regex_escape(sep) + r")+\z", "")
    return F.split(stripped, _regex_escape(sep), -1)


def _regex_escape(s: str) -> str:
    specials = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in s)


def has_any_char(c: Column | str, chars: str) -> Column:
    """True when ``c`` contains any of ``chars``."""
    return _col(c).rlike("[" + "".join(_char_class_escape(ch) for ch in chars) + "]")


def _char_class_escape(ch: str) -> str:
    return {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\\": r"\\", "]": r"\]", "^": r"\^", "-": r"\-"}.get(ch, ch)


def score_text(c: Column | str) -> Column:
    """Print a double the way the exports do: Java's ``Double.toString`` form,
    plain decimal for 0.001 <= |x| < 10^7 (``0.5``, ``1.0``) and scientific
    notation otherwise (``5.0E-4``).  Spark's double-to-string cast produces
    exactly this layout."""
    return _col(c).cast("string")


def fail_if(condition: Column, message: str, value: Column) -> Column:
    """Return ``value``, raising a job error on any row where ``condition``
    holds; used by writers that must not emit a broken line."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)
