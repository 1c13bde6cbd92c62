"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight.  Its documents
are then taken in whole copies as far as the expected number of copies is
certain, and the rest of the target is drawn without replacement: documents
are ranked by the odds of a random number divided by the odds of their
inclusion probability, and the lowest ranks are taken (Rosen, "On sampling
with probability proportional to size", 1997).  Longer documents have larger
inclusion probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooccur.operators.lineage import materialize

from .frames import WORD, join_on, uniform

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document and no source is taken more often than this.
MAX_COPIES = 3
#: Ranks are cut by two histograms of this many steps, one inside the other.
STEPS = 256


def _shared_out(groups: DataFrame, within: list[str]) -> DataFrame:
    """``groups`` with ``amount``: ``total`` shared by ``weight`` among the
    rows of the same ``within`` values, none above its ``limit``, with the
    excess shared by weight among the others until none is above.

    With rows ordered by limit per weight, the amount per weight when all
    earlier rows are at their limit rises until the first row below its
    limit and falls after it, so its maximum is the final one."""
    order = Window.partitionBy(*within).orderBy(F.col("limit") / F.col("weight"), "weight", "limit")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = groups.withColumn("_level", (F.col("total") - full) / open_weight)
    level = F.max("_level").over(Window.partitionBy(*within))
    return levels.withColumn("amount", F.least("limit", level * F.col("weight"))).drop("_level")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows: all words
    shared among the sources by weight, at most ``MAX_COPIES`` times the
    words a source has.  A null source comes last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    groups = sources.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"),
        (F.col("source_size") * float(MAX_COPIES)).alias("limit"),
        F.sum("source_size").over(Window.partitionBy()).cast("double").alias("total"),
    )
    return _shared_out(groups, []).select("source", "source_size", F.col("amount").alias("target"))


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` (with ``doc_id, source, size``) and what sampling needs of
    each: its order of magnitude and its random odds."""
    u = uniform(F.col("doc_id"), F.lit(seed))
    return docs.withColumn("_magnitude", F.floor(F.log2(F.greatest("size", F.lit(1))))).withColumn("_odds", u / (1 - u))


def _ranked(measured: DataFrame, copies: DataFrame, how: str = "inner") -> DataFrame:
    """Adds the certain copies and ``_rank``, the Pareto rank mapped from
    ``0..inf`` to ``0..1``; it is null where nothing is left to chance."""
    chance = F.col("_copies") - F.col("_whole")
    rank = F.col("_odds") * (1 - chance) / chance
    return join_on(measured, copies, ["source", "_magnitude"], how).withColumn(
        "_rank", F.when((chance > 0) & (F.col("size") > 0), rank / (1 + rank))
    )


def sampling_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """What to take, as two small tables from ``doc_id, source, size`` rows:
    the expected copies per source and order of magnitude, and the target
    and the highest rank taken per source."""
    measured = _measured(sizes, seed)
    targets = materialize(source_targets(sizes, weights))
    classes = measured.groupBy("source", "_magnitude").agg(F.sum("size").cast("double").alias("_words"))
    groups = join_on(materialize(classes), targets, ["source"]).select(
        "source", "_magnitude", "_words",
        # A document of twice the length gets an eighth more of the base rate.
        (F.col("_words") * (1 + F.col("_magnitude") / 8.0)).alias("weight"),
        (F.col("_words") * float(MAX_COPIES)).alias("limit"),
        F.col("target").alias("total"),
    ).where("_words > 0")
    copies = _shared_out(groups, ["source"]).withColumn("_copies", F.least(F.col("amount") / F.col("_words"), F.lit(float(MAX_COPIES))))
    copies = materialize(copies.select("source", "_magnitude", "_copies", F.floor("_copies").alias("_whole"), "_words"))
    rest = copies.groupBy("source").agg(F.sum(F.col("_words") * (F.col("_copies") - F.col("_whole"))).alias("_left"))
    cut = materialize(rest.select("source", "_left", F.lit(0.0).alias("_cut")))
    ranked = _ranked(measured, copies.drop("_words")).where("_rank is not null").select("source", "size", "_rank")
    # The step of the ranks in which the words left to draw run out, then the
    # step within that step.  A source in which they never run out keeps all.
    for width in (1 / STEPS, 1 / STEPS**2):
        inside = join_on(ranked, cut, ["source"]).withColumn("_step", F.floor((F.col("_rank") - F.col("_cut")) / width))
        steps = (
            inside.where(F.col("_step").between(0, STEPS - 1))
            .groupBy("source", "_step", "_left", "_cut")
            .agg(F.sum("size").alias("_words"))
            .withColumn("_so_far", F.sum("_words").over(Window.partitionBy("source").orderBy("_step")))
        )
        last = steps.where("_so_far > _left").groupBy("source", "_left", "_cut").agg(
            F.min(F.struct("_step", "_words", "_so_far")).alias("_at")
        )
        cut = materialize(
            last.select(
                "source",
                (F.col("_left") - F.col("_at._so_far") + F.col("_at._words")).alias("_left"),
                (F.col("_cut") + F.col("_at._step") * width).alias("_cut"),
                F.col("_at._words").alias("_words"),
            )
        )
    # The last step is taken whole when that comes closer to the target.
    final = cut.select(
        "source", F.when(2 * F.col("_left") > F.col("_words"), F.col("_cut") + width).otherwise(F.col("_cut")).alias("_cut")
    )
    return copies.drop("_words"), materialize(join_on(targets, final, ["source"], "left"))


def with_copies(docs: DataFrame, plan: tuple[DataFrame, DataFrame], seed: int = 17) -> DataFrame:
    """``docs`` (with ``doc_id, source, size``) and ``source_size, target,
    copies``: how often the mix takes each document."""
    copies, cuts = plan
    ranked = _ranked(_measured(docs, seed), copies, "left")
    drawn = F.col("_rank") < F.coalesce("_cut", F.lit(2.0))
    return (
        join_on(ranked, cuts, ["source"], "left")
        .withColumn("copies", (F.coalesce("_whole", F.lit(0)) + F.when(drawn, 1).otherwise(0)).cast("int"))
        .drop("_magnitude", "_odds", "_copies", "_whole", "_rank", "_cut")
    )


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size``: the number of words; a null text has none."""
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD))
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.cast("long").alias("size"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, size, source_size,
    target, copies``.

    ``copies * size`` adds up to about the target in each source.  The draw
    depends on ID and seed alone, so reruns agree and rows that repeat an ID
    are taken together.  Documents without words are never taken, a null
    source is a source of its own, and an empty table gives an empty result."""
    sizes = materialize(document_sizes(docs))
    return with_copies(sizes, sampling_plan(sizes, weights, seed), seed)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their
    columns; see :func:`mix_sources` for nulls and repeated rows.

    The draw is decided on the rows themselves from two small tables, so the
    texts stay where they are."""
    plan = sampling_plan(materialize(document_sizes(docs)), weights, seed)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "source", size.alias("size"))
    taken = with_copies(rows, plan, seed).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
