"""The book catalog: ``gid<TAB>key<TAB>value<TAB>key<TAB>value...`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import ITEM_PREFIX
from ..functions.text import control_trim

# Attributes the catalog reports project by default, in output order.
DEFAULT_ATTRIBUTES = ("name", "author", "category", "words", "status")


def parse_item_catalog(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """``(item_id, attrs)`` per catalog line.

    The line is split keeping empty fields; field 0 is the book ID as
    written; fields 1, 3, 5... are keys (trimmed of characters up to
    U+0020) for the values that follow them (untouched).  A dangling final
    key is dropped, a repeated key keeps its last value, and nothing is
    unescaped."""
    pattern = "\\t" if sep == "\t" else sep
    fields = lines.select(F.split(F.col("value"), pattern, -1).alias("_f"))
    n_pairs = F.floor((F.size("_f") - 1) / 2).cast("int")
    # The odd fields before a dangling key are keys, each followed by its value.
    keys = F.filter("_f", lambda _, i: (i % 2 == 1) & (i <= 2 * n_pairs))
    values = F.filter("_f", lambda _, i: (i % 2 == 0) & (i > 0) & (i <= 2 * n_pairs))
    # Last pairs come first, so a key's first place is the one that counts.
    pairs = fields.select(
        F.get("_f", F.lit(0)).alias("item_id"), F.reverse(F.transform(keys, control_trim)).alias("_keys"), F.reverse(values).alias("_values")
    )
    latest = F.map_from_arrays(
        F.filter("_keys", lambda key, i: F.array_position("_keys", key) == i + 1),
        F.filter("_values", lambda _, i: F.array_position("_keys", F.get("_keys", i)) == i + 1),
    )
    # Few lines repeat a key; the others need no search for the last ones.
    distinct = F.size(F.array_distinct("_keys")) == F.size("_keys")
    attrs = (
        F.when(F.size("_keys") == 0, F.create_map().cast("map<string,string>"))
        .when(distinct, F.map_from_arrays("_keys", "_values")).otherwise(latest)
    )
    # One row from a generator: a later filter on an attribute reads the map
    # instead of being pushed down with a copy of all this for every pair.
    return pairs.select(F.inline(F.array(F.struct("item_id", attrs.alias("attrs")))))


def select_item_attributes(catalog: DataFrame, names=DEFAULT_ATTRIBUTES) -> DataFrame:
    """``item_id`` plus one column per requested attribute name (matched
    exactly, not trimmed), '' when a line lacks it."""
    cols = [F.col("item_id")]
    cols += [F.coalesce(F.try_element_at("attrs", F.lit(n)), F.lit("")).alias(n) for n in names]
    return catalog.select(*cols)


def list_item_keys(catalog: DataFrame) -> DataFrame:
    """Distinct ``(item_id, key)`` over all catalog lines of each book."""
    return catalog.select("item_id", F.explode(F.map_keys("attrs")).alias("key")).distinct()


def _smallest_attribute(catalog: DataFrame, key: str, out: str, prefix: str) -> DataFrame:
    values = catalog.select(
        F.concat(F.lit(prefix), F.col("item_id")).alias("item_id"), F.try_element_at("attrs", F.lit(key)).alias(out)
    ).where(F.col(out).isNotNull() & (F.col(out) != ""))
    return values.groupBy("item_id").agg(F.min(out).alias(out))


def item_titles(catalog: DataFrame, prefix: str = ITEM_PREFIX) -> DataFrame:
    """``(item_id, name)``: per book key ``prefix + gid``, the smallest
    non-empty ``name`` attribute among its lines, exactly as written."""
    return _smallest_attribute(catalog, "name", "name", prefix)


def item_genres(catalog: DataFrame, prefix: str = ITEM_PREFIX) -> DataFrame:
    """``(item_id, genre)``: per book key, the smallest non-empty
    ``category`` attribute among its lines, exactly as written."""
    return _smallest_attribute(catalog, "category", "genre", prefix)
