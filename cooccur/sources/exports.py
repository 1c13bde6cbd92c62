"""Tab-separated text exports exchanged by the daily jobs.

Layouts (``→`` is a tab):

* dictionary   ``key→index``
* reader sets  ``item_index→u{]u{]u`` (reader indices joined by ``{]``)
* scores       ``item_a→item_b→score``, scores printed as Java doubles
* lists        ``(item,x|s{]y|s...)``

Readers count fields after dropping trailing empty fields and drop lines
that do not have the fields they need; :func:`reject_export_lines` reports
those lines with a reason.  Writers refuse keys that contain their
separators rather than emit a broken line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fail_if, has_any_char, score_text, split_drop_trailing

SET_SEP = "{]"
SET_SEP_RE = r"\{\]"


def _fields(value: str = "value"):
    return split_drop_trailing(value, "\t")


def _n_fields(value: str = "value"):
    # A blank line has no fields at all.
    return F.when(F.col(value) == "", F.lit(0)).otherwise(F.size(_fields(value)))


def read_item_users(lines: DataFrame) -> DataFrame:
    """``(item_idx, users)`` from ``item_index→u{]u...`` lines with at least
    two fields; users are split on ``{]``, empty tokens dropped, then
    deduplicated and sorted.  A non-numeric index fails the job."""
    f = _fields()
    kept = lines.select(f.alias("_f")).where(F.size("_f") >= 2)
    tokens = F.filter(F.split(F.get(F.col("_f"), 1), SET_SEP_RE, -1), lambda t: t != "")
    users = F.array_sort(F.array_distinct(F.transform(tokens, lambda t: t.cast("bigint"))))
    return kept.select(F.get(F.col("_f"), 0).cast("bigint").alias("item_idx"), users.alias("users"))


def read_id_dictionary(lines: DataFrame) -> DataFrame:
    """``(key, idx)`` from lines with exactly two fields."""
    f = _fields()
    kept = lines.select(f.alias("_f")).where(F.size("_f") == 2)
    return kept.select(F.get(F.col("_f"), 0).alias("key"), F.get(F.col("_f"), 1).cast("bigint").alias("idx"))


def read_similarity(lines: DataFrame) -> DataFrame:
    """``(item_a, item_b, jaccard)`` from lines with exactly three fields;
    the score is parsed as a double (``5.0E-4`` and ``1.0`` included)."""
    f = _fields()
    kept = lines.select(f.alias("_f")).where(F.size("_f") == 3)
    return kept.select(
        F.get(F.col("_f"), 0).alias("item_a"),
        F.get(F.col("_f"), 1).alias("item_b"),
        F.get(F.col("_f"), 2).cast("double").alias("jaccard"),
    )


# Field counts each export's reader needs: (minimum, maximum or None).
EXPORT_FIELD_RULES = {
    "item_index_lines": (2, 2),
    "user_set_lines": (2, None),
    "score_lines": (3, 3),
}


def reject_export_lines(lines: DataFrame, source: str) -> DataFrame:
    """``(source, value, reason)`` for every line the export's reader drops:
    ``blank``, ``too_few_fields`` or ``too_many_fields``."""
    lo, hi = EXPORT_FIELD_RULES[source]
    n = _n_fields()
    reason = F.when(F.col("value") == "", F.lit("blank")).when(n < lo, F.lit("too_few_fields"))
    if hi is not None:
        reason = reason.when(n > hi, F.lit("too_many_fields"))
    return lines.select(F.lit(source).alias("source"), F.col("value"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _checked(key_col: str, seps: str, what: str):
    return fail_if(has_any_char(key_col, seps), f"{what} contains a separator character", F.col(key_col))


def id_dictionary_lines(dictionary: DataFrame) -> DataFrame:
    """``key→idx`` lines; a key containing a tab, CR or LF fails the job."""
    key = _checked("key", "\t\r\n", "dictionary key")
    return dictionary.select(F.concat_ws("\t", key, F.col("idx").cast("string")).alias("value"))


def item_users_lines(sets: DataFrame) -> DataFrame:
    """``item_idx→u{]u...`` lines, users ascending."""
    users = F.array_join(F.transform(F.array_sort("users"), lambda u: u.cast("string")), SET_SEP)
    return sets.select(F.concat_ws("\t", F.col("item_idx").cast("string"), users).alias("value"))


def similarity_lines(scored: DataFrame) -> DataFrame:
    """``item_a→item_b→score`` lines; keys with a tab, CR or LF fail."""
    a = _checked("item_a", "\t\r\n", "item key")
    b = _checked("item_b", "\t\r\n", "item key")
    return scored.select(F.concat_ws("\t", a, b, score_text("jaccard")).alias("value"))


def neighbor_list_lines(lists: DataFrame) -> DataFrame:
    """``(item,x|s{]y|s...)`` lines, entries in their stored order; keys with
    a line break fail."""
    entries = F.transform(
        "neighbors", lambda e: F.concat(e["item_id"], F.lit("|"), score_text(e["jaccard"]))
    )
    packed = lists.select(
        F.concat(F.lit("("), F.col("item_id"), F.lit(","), F.array_join(entries, SET_SEP), F.lit(")")).alias("value")
    )
    return packed.select(_checked("value", "\r\n", "neighbour list").alias("value"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a ``value`` column as text under ``path``.

    An existing ``path`` is an error unless ``mode`` says otherwise; jobs
    pass ``overwrite`` only for folders they own, such as a stage folder of
    a run they are redoing.  ``single_file=True`` gathers the lines into one
    file, the layout older consumers expect; it funnels the write through
    one task, so it is meant for modest outputs only."""
    out = lines.repartition(1) if single_file else lines
    out.write.mode(mode).text(path)
