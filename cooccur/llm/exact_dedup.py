"""Exact deduplication by deterministic block naming.

Two texts are equal when they are identical after every run of white space
is replaced by one space.  Each text is cut into fixed-size blocks; the
distinct blocks are sorted and numbered, adjacent numbers are paired, the
distinct pairs are sorted and numbered in turn, and so on until one number
is left per text (Karp, Miller and Rosenberg, 1972).  Equal numbers at the
same level mean equal texts: no hash decides that two texts are the same.

Blocks find their numbers by 128-bit fingerprints, so that only one copy of
each distinct block is shuffled.  The fingerprints of all distinct blocks are
compared first; should two blocks share one, others are taken.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooccur.operators.lineage import materialize

from .frames import SPACES, join_on


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _blocks(norm: Column, block_chars: int) -> Column:
    """The text in blocks; an empty text is one empty block."""
    return F.when(norm == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(norm, F.lit("(?s).{1,%d}" % block_chars), F.lit(0))
    )


def fingerprint(block: Column, seed: int) -> Column:
    """128 bits that stand for a block."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(contents: DataFrame, *kept: Column | str) -> DataFrame:
    """The distinct rows of ``contents``, sorted and numbered within their
    partitions.  They are written before the numbers are used, so a task that
    runs again cannot number differently."""
    ordered = contents.distinct().sortWithinPartitions(*contents.columns)
    return materialize(ordered.select(*kept, F.monotonically_increasing_id().alias("name")))


def text_names(docs: DataFrame, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """For ``docs`` with a ``norm`` text: their rows by number (``row, doc_id,
    text_sha256``) and ``row, level, name`` with equal ``(level, name)``
    exactly for equal texts."""
    blocks = docs.select(F.explode(_blocks(F.col("norm"), block_chars)).alias("block"))
    for seed in itertools.count():
        names = _numbered(blocks, fingerprint(F.col("block"), seed).alias("print"))
        if names.groupBy("print").count().where("count > 1").isEmpty():
            break
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("norm", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("norm"), block_chars), lambda b: fingerprint(b, seed)).alias("prints"),
    ))
    units = rows.select("row", F.size("prints").alias("units"), F.posexplode("prints").alias("pos", "print"))
    level = materialize(join_on(units, names, ["print"]).drop("print"))
    done = level.where("units = 1").select("row", F.lit(0).alias("level"), "name")
    longest = level.agg(F.max("units")).first()[0] or 1
    for n in range(1, (longest - 1).bit_length() + 1):
        second = F.col("pos") % 2 == 1
        pairs = materialize(
            level.where("units > 1")
            .groupBy("row", F.expr("(units + 1) div 2").cast("int").alias("units"), F.expr("pos div 2").cast("int").alias("pos"))
            .agg(F.max(F.when(~second, F.col("name"))).alias("first"), F.max(F.when(second, F.col("name"))).alias("second"))
        )
        names = _numbered(pairs.select("first", "second"), "first", "second")
        level = materialize(join_on(pairs, names, ["first", "second"]).drop("first", "second"))
        done = done.unionByName(level.where("units = 1").select("row", F.lit(n).alias("level"), "name"))
    return rows.drop("prints"), done


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 1024
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest ID
    among the equal texts), ``group_size``, ``kept`` and ``text_sha256`` of
    the normalised text.

    A null text counts as empty, and all empty texts are equal; a null ID is
    an ID like any other but never the smallest beside another one.  Rows
    that repeat both ID and text count one by one in ``group_size`` and are
    kept or not together.  An empty table gives an empty result."""
    rows, names = text_names(docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("norm")), block_chars)
    named = materialize(join_on(rows, names, ["row"]).drop("row"))
    groups = named.groupBy("level", "name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return join_on(named, materialize(groups.where("group_size > 1")), ["level", "name"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text equals that of a smaller ID.

    Null texts are empty texts, and one of the empty ones stays.  Of rows that
    repeat both ID and text one stays; rows that share only their ID are told
    apart.  An empty table gives an empty result.

    Copies are found again by a 64-bit mark of ID and text.  The list of marks
    is short, so it goes to the texts and not the other way round.  Should a
    row that stays share a copy's mark, other marks are taken."""
    found = exact_duplicates(docs, id_col, text_col)
    counted = materialize(found.where("group_size > 1").groupBy("doc_id", "text_sha256", "kept").agg(F.count("*").alias("rows")))
    copies = counted.where("not kept or rows > 1")
    for seed in itertools.count():
        mark = F.xxhash64(F.lit(seed), "doc_id", "text_sha256").alias("_mark")
        marked = materialize(copies.select(mark))
        alike = found.select(mark, F.struct("doc_id", "text_sha256").alias("row")).join(marked, "_mark", "left_semi")
        if alike.groupBy("_mark").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("not (a <=> b)").isEmpty():
            break
    keyed = docs.withColumn("_mark", F.xxhash64(F.lit(seed), F.col(id_col), F.sha2(normalised(F.col(text_col)), 256)))
    once = keyed.join(marked, "_mark", "left_anti").drop("_mark")
    repeated = counted.where("kept and rows > 1").select(mark)
    if repeated.isEmpty():
        return once
    return once.unionByName(keyed.join(repeated, "_mark", "left_semi").dropDuplicates(["_mark"]).drop("_mark"))
