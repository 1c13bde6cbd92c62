"""Sharding along a Hilbert curve.

Documents are laid out so that a file holds rows that are close in several
metadata dimensions at once, which lets a reader skip files by the minimum
and maximum of any of them.  Each dimension is quantised into 16 steps of
about equal row counts, the cell of a row gets its index on the Hilbert
curve, and the rows sorted by that index are cut into runs of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cooccur.operators.lineage import materialize

from .frames import join_on

BITS = 4
#: monotonically_increasing_id() keeps the partition above this bit.
ROW_BITS = 33


def hilbert_cells(spark: SparkSession, dims: int, bits: int = BITS) -> DataFrame:
    """``x0 .. x<dims-1>, curve``: every cell of the grid with its index on
    the curve, by Skilling's transformation of axes ("Programming the
    Hilbert curve", 2004).  The table has ``2 ** (dims * bits)`` rows."""
    mask = (1 << bits) - 1
    cells = spark.range(1 << (dims * bits)).select(
        *(F.shiftright("id", bits * i).bitwiseAND(F.lit(mask)).alias(f"x{i}") for i in range(dims))
    )
    work = cells.select("*", *(F.col(f"x{i}").alias(f"h{i}") for i in range(dims)))
    for bit in range(bits - 1, 0, -1):
        high, low = F.lit(1 << bit), F.lit((1 << bit) - 1)
        for i in range(dims):
            flip = F.col(f"h{i}").bitwiseAND(high) != 0
            swap = F.col("h0").bitwiseXOR(F.col(f"h{i}")).bitwiseAND(low)
            work = work.withColumn("_t", F.when(flip, F.lit(0)).otherwise(swap)).withColumn(
                "h0", F.when(flip, F.col("h0").bitwiseXOR(low)).otherwise(F.col("h0").bitwiseXOR(F.col("_t")))
            )
            if i:
                work = work.withColumn(f"h{i}", F.col(f"h{i}").bitwiseXOR(F.col("_t")))
    for i in range(1, dims):
        work = work.withColumn(f"h{i}", F.col(f"h{i}").bitwiseXOR(F.col(f"h{i - 1}")))
    last = F.lit(0)
    for bit in range(bits - 1, 0, -1):
        last = last.bitwiseXOR(F.when(F.col(f"h{dims - 1}").bitwiseAND(F.lit(1 << bit)) != 0, F.lit((1 << bit) - 1)).otherwise(F.lit(0)))
    work = work.withColumn("_t", last)
    index = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            digit = F.shiftright(F.col(f"h{i}").bitwiseXOR(F.col("_t")), bit).bitwiseAND(F.lit(1))
            index = index * 2 + digit
    return work.select(*(f"x{i}" for i in range(dims)), index.alias("curve"))


def _steps(rows: DataFrame, value: str, step: str) -> DataFrame:
    """``value, step``: the distinct values in order, dealt into ``2 ** BITS``
    steps of about equal row counts.  One row per distinct value passes
    through one task, so dimensions need values that repeat."""
    counts = rows.groupBy(value).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    share = F.coalesce(before, F.lit(0)) / F.sum("_n").over(Window.partitionBy())
    return materialize(counts.select(value, F.floor(share * (1 << BITS)).alias(step)))


def hilbert_shards(
    docs: DataFrame,
    shards: int = 8,
    dims: tuple[str, ...] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size`` (UTF-8 bytes of the text
    plus one), ``text_crc32, curve, shard, slot``.

    The dimensions are ``dims`` and the binary order of magnitude of the
    size.  Row counts of the shards differ by at most one, and slots count
    from 0 in each.  Rows of one cell are ordered by the dimensions, then
    size, checksum and ID, so equal texts of one source stay together.  A
    null text has size 1 and checksum 0, and null dimension values are a
    value of their own; equal rows are placed side by side.  An empty table
    gives an empty result."""
    names = [f"_d{i}" for i in range(len(dims) + 1)]
    rows = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
            *(F.col(c).alias(n) for c, n in zip(dims, names)),
        ).withColumn(names[-1], F.floor(F.log2("size")))
    )
    placed = rows
    for i, name in enumerate(names):
        placed = join_on(placed, _steps(rows, name, f"x{i}"), [name])
    cells = hilbert_cells(docs.sparkSession, len(names))
    placed = placed.join(F.broadcast(cells), [f"x{i}" for i in range(len(names))])
    ordered = materialize(
        placed.select("doc_id", "size", "text_crc32", "curve", *names)
        .orderBy("curve", *names, "size", "text_crc32", "doc_id")
        .select("doc_id", "size", "text_crc32", "curve", F.monotonically_increasing_id().alias("_at"))
    )
    run = F.shiftright("_at", ROW_BITS)
    runs = ordered.groupBy(run.alias("_run")).agg(F.count("*").alias("_n"))
    starts = runs.select(
        "_run",
        F.coalesce(F.sum("_n").over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    # One row per partition of the sorted table.
    ranked = ordered.withColumn("_run", run).join(F.broadcast(starts), "_run").withColumn(
        "_rank", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    )
    return ranked.withColumn("shard", F.expr(f"cast((_rank * {shards}) div _total as int)")).select(
        "doc_id", "size", "text_crc32", "curve", "shard",
        F.expr(f"_rank - (shard * _total + {shards - 1}) div {shards}").alias("slot"),
    )


def write_shards(docs: DataFrame, placement: DataFrame, out_dir: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet under ``out_dir``, one ``shard=<n>`` folder
    per shard with its rows in slot order.  IDs must be unique."""
    at = placement.select(F.col("doc_id").alias("_id"), "shard", "slot")
    (
        docs.join(at, F.col(id_col) == F.col("_id"))
        .drop("_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(out_dir)
    )
