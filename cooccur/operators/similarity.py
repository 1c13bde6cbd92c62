"""Reader sets and Jaccard similarity between books.

The similarity of two books is ``|A ∩ B| / |A ∪ B|`` over their sets of
distinct readers.  A pair scores above zero exactly when it shares a
reader, and ``|A ∪ B| = |A| + |B| - |A ∩ B|``, so all positive pairs come
from a self-join of the distinct edges on the reader: no all-pairs product
and no per-book sets are ever built.  The join runs on the upper triangle
(``item_a < item_b``); the mirror image and the diagonal are added after
aggregation, which halves the shuffled pair rows.

A reader of ``d`` books yields ``d^2`` joined rows.  The books of every
reader are split into ``s = ceil(d / chunk)`` hash buckets, and every bucket
pair ``(i, j)`` becomes its own join key, so no key holds more than about
``chunk^2`` joined rows.  Most readers have one bucket; shared devices and
crawlers have many.  The split is exact: each pair of books is produced once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import materialize

# Books per bucket of a reader (see the module docstring).
DEFAULT_CHUNK = 1000


def distinct_edges(interactions: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Distinct ``(user, item)`` pairs; repeated reads add no weight."""
    return (
        interactions.where(F.col(user).isNotNull() & F.col(item).isNotNull())
        .select(user, item)
        .distinct()
    )


def item_sizes(edges: DataFrame, item: str = "item_id", out: str = "n_users") -> DataFrame:
    """``(item, n_users)``: distinct readers per item, from distinct edges.
    A partial (map-side) count, so a hot item costs one row per task."""
    return edges.groupBy(item).agg(F.count(F.lit(1)).alias(out))


def item_user_sets(interactions: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """``(item_id, users, n_users)``: each book's distinct readers sorted in
    binary order.  Deduplication happens on the edge key first, so the set
    aggregation only sees distinct edges."""
    edges = distinct_edges(interactions, user, item)
    return edges.groupBy(item).agg(
        F.array_sort(F.collect_list(user)).alias("users"),
        F.count(F.lit(1)).alias("n_users"),
    )


def filter_min_users(sets: DataFrame, min_users: int = 10) -> DataFrame:
    """Keep books with at least ``min_users`` distinct readers."""
    return sets.where(F.col("n_users") >= min_users)


def eligible_edges(
    edges: DataFrame, min_users: int = 10, user: str = "user_id", item: str = "item_id"
) -> DataFrame:
    """Edges of books that pass the reader threshold, with ``n_users``.

    The threshold is applied before any pairing.  The join of the edges to
    the per-book counts is left to adaptive execution: it broadcasts the
    counts when their measured size allows and otherwise sort-merges, with
    the hot book's partition split by skew handling."""
    sizes = item_sizes(edges, item).where(F.col("n_users") >= min_users)
    return edges.join(sizes, item)


def eligible_item_count(interactions: DataFrame, min_users: int = 10) -> DataFrame:
    """One row ``n_items``: books with at least ``min_users`` readers (0 when
    none)."""
    sizes = item_sizes(distinct_edges(interactions))
    return sizes.where(F.col("n_users") >= min_users).agg(F.count(F.lit(1)).alias("n_items"))


def _bucketed(edges: DataFrame, deg: DataFrame, user: str, item: str, chunk: int) -> DataFrame:
    e = edges.join(deg, user)
    s = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(chunk))).cast("int")
    return e.withColumn("_s", s).withColumn("_b", F.pmod(F.xxhash64(item), F.col("_s")).cast("int"))


def books_read_together(
    edges: DataFrame,
    user: str = "user_id",
    item: str = "item_id",
    carry: tuple[str, ...] = (),
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``(_u, item_a, item_b, *carry_a, *carry_b)`` for every user and every
    two of the user's items, ``item_a < item_b``.

    ``edges`` must be distinct ``(user, item)`` pairs; ``carry`` names
    per-item columns (such as ``n_users``) copied to both sides with ``_a``
    and ``_b`` suffixes.  Users are joined by bucket pairs of about ``chunk``
    items each (module docstring)."""
    deg = edges.groupBy(user).agg(F.count(F.lit(1)).alias("_d"))
    b = _bucketed(edges, deg, user, item, chunk)
    rep = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = b.select(
        F.col(user).alias("_u"), F.col("_b").alias("_i"), rep.alias("_j"),
        F.col(item).alias("item_a"), *[F.col(c).alias(c + "_a") for c in carry],
    )
    right = b.select(
        F.col(user).alias("_u"), rep.alias("_i"), F.col("_b").alias("_j"),
        F.col(item).alias("item_b"), *[F.col(c).alias(c + "_b") for c in carry],
    )
    return left.join(right, ["_u", "_i", "_j"]).where(F.col("item_a") < F.col("item_b")).drop("_i", "_j")


def co_occurrence_upper(
    edges: DataFrame,
    user: str = "user_id",
    item: str = "item_id",
    carry: tuple[str, ...] = (),
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``(item_a, item_b, *carry_a, *carry_b, n_both)`` for every pair of
    items with ``item_a < item_b`` that share at least one user, from the
    arguments of :func:`books_read_together`."""
    keys = ["item_a", "item_b", *[c + "_a" for c in carry], *[c + "_b" for c in carry]]
    return books_read_together(edges, user, item, carry, chunk).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_both"))


def changed_co_occurrence(
    edges: DataFrame, changed: str, user: str = "user_id", item: str = "item_id", chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """``(item_a, item_b, n_both)`` with ``item_a < item_b``: in how many
    users' sets both items lie, counting only pairs with at least one edge
    whose boolean column ``changed`` is true.  Users are split as in
    :func:`co_occurrence_upper`."""
    touched = edges.where(F.col(changed)).select(user).distinct()
    own = edges.join(touched, user, "left_semi")
    b = _bucketed(own, own.groupBy(user).agg(F.count(F.lit(1)).alias("_d")), user, item, chunk)
    rep = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = b.where(F.col(changed)).select(F.col(user).alias("_u"), F.col("_b").alias("_i"), rep.alias("_j"), F.col(item).alias("x"))
    right = b.select(F.col(user).alias("_u"), rep.alias("_i"), F.col("_b").alias("_j"), F.col(item).alias("y"), F.col(changed).alias("_both"))
    # Two changed edges meet twice and count once.
    once = (F.col("x") != F.col("y")) & (~F.col("_both") | (F.col("x") < F.col("y")))
    joined = left.join(right, ["_u", "_i", "_j"]).where(once)
    return joined.groupBy(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")).agg(F.count(F.lit(1)).alias("n_both"))


def _jaccard_cols(n_both: str = "n_both", n_a: str = "n_users_a", n_b: str = "n_users_b"):
    n_union = F.col(n_a) + F.col(n_b) - F.col(n_both)
    return n_union, F.col(n_both) / n_union


def pair_scores_from_edges(
    edges: DataFrame,
    min_users: int = 10,
    user: str = "user_id",
    item: str = "item_id",
    chunk: int = DEFAULT_CHUNK,
    self_pairs: bool = True,
) -> DataFrame:
    """``(item_a, item_b, n_both, n_union, jaccard)`` for every ordered pair
    of eligible items sharing a user, both directions, the diagonal
    included when ``self_pairs``."""
    # Pairing reads them three times.
    elig = materialize(eligible_edges(edges, min_users, user, item))
    upper = co_occurrence_upper(elig, user, item, carry=("n_users",), chunk=chunk)
    n_union, jac = _jaccard_cols()
    up = upper.select(
        F.col("item_a"), F.col("item_b"), F.col("n_both"),
        n_union.alias("n_union"), jac.alias("jaccard"),
    )
    # Both directions from one pass over the aggregated triangle.
    a, b, rest = F.col("item_a"), F.col("item_b"), [F.col("n_both"), F.col("n_union"), F.col("jaccard")]
    both_ways = F.array(
        F.struct(a.alias("item_a"), b.alias("item_b"), *rest),
        F.struct(b.alias("item_a"), a.alias("item_b"), *rest),
    )
    out = up.select(F.inline(both_ways))
    if self_pairs:
        diag = item_sizes(edges, item).where(F.col("n_users") >= min_users).select(
            F.col(item).alias("item_a"), F.col(item).alias("item_b"),
            F.col("n_users").alias("n_both"), F.col("n_users").alias("n_union"),
            F.lit(1.0).alias("jaccard"),
        )
        out = out.unionByName(diag)
    return out


def item_jaccard(
    interactions: DataFrame, min_users: int = 10, chunk: int = DEFAULT_CHUNK, self_pairs: bool = True
) -> DataFrame:
    """Jaccard similarity of every ordered pair of books with at least
    ``min_users`` readers that share a reader, self pairs included:
    ``(item_a, item_b, n_both, n_union, jaccard)``."""
    edges = materialize(distinct_edges(interactions))
    return pair_scores_from_edges(edges, min_users, chunk=chunk, self_pairs=self_pairs)


def candidate_pairs(interactions: DataFrame, min_users: int = 10, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Ordered pairs of eligible books sharing a reader, self pairs
    included, with the count of shared readers ``n_both``."""
    return item_jaccard(interactions, min_users, chunk).select("item_a", "item_b", "n_both")


def filter_positive_similarity(scored: DataFrame, col: str = "jaccard") -> DataFrame:
    """Drop pairs that score zero."""
    return scored.where(F.col(col) > 0)


def set_jaccard(a_edges: DataFrame, b_edges: DataFrame, key: str = "user_id", member: str = "item_id") -> DataFrame:
    """Per key, compare set A (members in ``a_edges``) with set B (members
    in ``b_edges``): ``(key, n_both, n_union, jaccard)``; a key missing from
    one side has an empty set there, and two empty sets score 0.0.

    Works on member rows, never on arrays: the distinct members of both
    sides are tagged, merged per ``(key, member)`` and counted per key."""
    a = a_edges.select(key, member).distinct().select(key, member, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    b = b_edges.select(key, member).distinct().select(key, member, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    per_member = a.unionByName(b).groupBy(key, member).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    per_key = per_member.groupBy(key).agg(
        F.sum(F.col("_a") * F.col("_b")).cast("bigint").alias("n_both"),
        F.count(F.lit(1)).alias("n_union"),
    )
    jac = F.when(F.col("n_union") > 0, F.col("n_both") / F.col("n_union")).otherwise(F.lit(0.0))
    return per_key.withColumn("jaccard", jac)


def score_pairs(pairs: DataFrame, edges: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Score given ``(item_a, item_b)`` rows against the reader sets in
    ``edges`` (distinct edges, no threshold).  Every input row is kept, with
    ``n_both``, ``n_union`` and ``jaccard`` (0.0 when both sets are empty).

    Shared readers are counted by walking the readers of the smaller item
    of each distinct pair and probing the other item's edges, so a pair
    costs ``min(|A|, |B|)`` rows and a hot book never has its readers copied
    once per partner."""
    sizes = item_sizes(edges, item)
    distinct_pairs = pairs.select("item_a", "item_b").distinct()
    sa = sizes.select(F.col(item).alias("item_a"), F.col("n_users").alias("n_a"))
    sb = sizes.select(F.col(item).alias("item_b"), F.col("n_users").alias("n_b"))
    sized = (
        distinct_pairs.join(sa, "item_a", "left")
        .join(sb, "item_b", "left")
        .fillna(0, subset=["n_a", "n_b"])
    )
    small_first = F.col("n_a") < F.col("n_b")
    oriented = sized.select(
        "item_a", "item_b", "n_a", "n_b",
        F.when(small_first | ((F.col("n_a") == F.col("n_b")) & (F.col("item_a") <= F.col("item_b"))), F.col("item_a"))
        .otherwise(F.col("item_b")).alias("_walk"),
        F.when(small_first | ((F.col("n_a") == F.col("n_b")) & (F.col("item_a") <= F.col("item_b"))), F.col("item_b"))
        .otherwise(F.col("item_a")).alias("_probe"),
    )
    walk = edges.select(F.col(item).alias("_walk"), F.col(user).alias("_u"))
    probe = edges.select(F.col(item).alias("_probe"), F.col(user).alias("_u"))
    shared = (
        oriented.where((F.col("n_a") > 0) & (F.col("n_b") > 0))
        .select("item_a", "item_b", "_walk", "_probe")
        .join(walk, "_walk")
        .join(probe, ["_probe", "_u"], "left_semi")
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    scored = oriented.join(shared, ["item_a", "item_b"], "left").fillna(0, subset=["n_both"])
    n_union = F.col("n_a") + F.col("n_b") - F.col("n_both")
    scored = scored.select(
        "item_a", "item_b", F.col("n_both").cast("bigint").alias("n_both"), n_union.cast("bigint").alias("n_union"),
        F.when(n_union > 0, F.col("n_both") / n_union).otherwise(F.lit(0.0)).alias("jaccard"),
    )
    return pairs.join(scored, ["item_a", "item_b"], "left")


def top_items_by_readers(edges: DataFrame, n: int = 20, item: str = "item_id") -> DataFrame:
    """The ``n`` items with the most distinct readers, ties by item key."""
    return item_sizes(edges, item).orderBy(F.col("n_users").desc(), F.col(item).asc()).limit(n)


def score_sets_against_all(
    probes: list[str], probe_edges: DataFrame, edges: DataFrame, user: str = "user_id", item: str = "item_id"
) -> DataFrame:
    """Score each probe's reader set against every item in ``edges``, zeros
    included: ``(probe_id, item_id, n_both, n_union, jaccard)``.

    ``probe_edges`` holds ``(probe_id, user)`` rows, whose readers need not
    occur in ``edges``; a probe without rows has an empty set.  ``probes`` is
    a short, bounded list of the probes to score: the grid of every probe with
    every item is made by exploding it over the item table, not by a join."""
    names = F.array(*(F.lit(p) for p in dict.fromkeys(probes))).cast("array<string>")
    members = (
        probe_edges.where(F.array_contains(names, F.col("probe_id")) & F.col(user).isNotNull())
        .select("probe_id", F.col(user).alias("_u"))
        .distinct()
    )
    probe_sizes = members.groupBy("probe_id").agg(F.count(F.lit(1)).alias("n_p"))
    shared = (
        members.join(edges.select(F.col(user).alias("_u"), F.col(item).alias("item_id")), "_u")
        .groupBy("probe_id", "item_id")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    grid = item_sizes(edges, item).select(
        F.explode(names).alias("probe_id"), F.col(item).alias("item_id"), F.col("n_users").alias("n_i")
    )
    out = (
        grid.join(F.broadcast(probe_sizes), "probe_id", "left")
        .join(shared, ["probe_id", "item_id"], "left")
        .fillna(0, subset=["n_p", "n_both"])
    )
    n_union = F.col("n_p") + F.col("n_i") - F.col("n_both")
    return out.select("probe_id", "item_id", "n_both", n_union.alias("n_union"), (F.col("n_both") / n_union).alias("jaccard"))


def score_against_all(probes: list[str], edges: DataFrame, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """``score_sets_against_all`` for items of ``edges``, the probe itself
    included.  An item that nobody has read scores zero everywhere."""
    return score_sets_against_all(probes, edges.select(F.col(item).alias("probe_id"), user), edges, user, item)


#: Probes of one block in :func:`score_probe_table`.
PROBE_BLOCK = 1000


def score_probe_table(
    probes: DataFrame, members: DataFrame, edges: DataFrame, user: str = "user_id", item: str = "item_id"
) -> DataFrame:
    """``(probe_id, item_id, n_both, n_union, jaccard)`` for every probe of
    ``probes(probe_id)`` and every item in ``edges``, zeros included.

    ``members`` holds the readers of the probes, ``(probe_id, user)``, who
    need not occur in ``edges``; a probe without readers has an empty set.
    The result has a row for every probe and item by definition.  Probes are
    dealt into blocks and items go once to each block, so no task holds more
    than a block of probes; shared readers come from a join on the reader."""
    names = probes.select("probe_id").where(F.col("probe_id").isNotNull()).distinct()
    sets = members.select("probe_id", F.col(user).alias("_u")).where(F.col("_u").isNotNull()).distinct().join(names, "probe_id", "left_semi")
    shared = (
        sets.join(edges.select(F.col(user).alias("_u"), F.col(item).alias("item_id")), "_u")
        .groupBy("probe_id", "item_id").agg(F.count(F.lit(1)).alias("n_both"))
    )
    sized = materialize(names.join(sets.groupBy("probe_id").agg(F.count(F.lit(1)).alias("n_p")), "probe_id", "left").fillna(0, subset=["n_p"]))
    blocks = -(-sized.count() // PROBE_BLOCK) or 1
    dealt = sized.withColumn("_block", F.pmod(F.xxhash64("probe_id"), F.lit(blocks)).cast("int"))
    targets = item_sizes(edges, item, "n_i").select(
        F.col(item).alias("item_id"), "n_i", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")
    )
    out = targets.join(dealt, "_block").join(shared, ["probe_id", "item_id"], "left").fillna(0, subset=["n_both"])
    n_union = F.col("n_p") + F.col("n_i") - F.col("n_both")
    return out.select("probe_id", "item_id", "n_both", n_union.alias("n_union"), (F.col("n_both") / n_union).alias("jaccard"))


#: Runs whose windows :func:`similarity_by_run` holds in the bits of a number.
RUNS_AT_ONCE = 60


def similarity_by_run(daily_edges: DataFrame, run_dates: list[dt.date], days: int = 30, min_users: int = 10) -> DataFrame:
    """``(as_of, item_a, item_b, n_both, n_union, jaccard)``: the item
    similarity of the window ending on each of ``run_dates``, self pairs
    included, from ``daily_edges(ds, user_id, item_id)``.

    The windows are computed together.  Every edge carries one bit per run
    whose window holds it, so a reader's pair of books is built and grouped
    once, however many runs count it."""
    dates = list(dict.fromkeys(run_dates))
    if len(dates) > RUNS_AT_ONCE:
        head, tail = (similarity_by_run(daily_edges, part, days, min_users) for part in (dates[:RUNS_AT_ONCE], dates[RUNS_AT_ONCE:]))
        return head.unionByName(tail)
    bits = [F.lit(1 << i).cast("bigint") for i in range(len(dates))]
    none = F.lit(0).cast("bigint")

    def runs_where(tests: list) -> Column:
        return reduce(Column.bitwiseOR, [F.when(test, bit).otherwise(none) for test, bit in zip(tests, bits)], none)

    def count_by_run(runs: str) -> Column:
        return F.array(*[F.count_if(F.col(runs).bitwiseAND(bit) != 0) for bit in bits])

    held = runs_where([(F.col("ds") <= F.lit(d)) & (F.date_add("ds", days - 1) >= F.lit(d)) for d in dates])
    edges = materialize(daily_edges.select("user_id", "item_id", held.alias("runs")).groupBy("user_id", "item_id").agg(F.bit_or("runs").alias("runs")))
    counts = edges.groupBy("item_id").agg(count_by_run("runs").alias("n"))
    enough = runs_where([F.get("n", F.lit(i)) >= max(min_users, 1) for i in range(len(dates))])
    sizes = materialize(counts.select("item_id", "n", enough.alias("enough")).where(F.col("enough") != 0))
    eligible = edges.join(sizes.drop("n"), "item_id").select("user_id", "item_id", F.col("runs").bitwiseAND(F.col("enough")).alias("runs"))
    together = books_read_together(eligible.where(F.col("runs") != 0), carry=("runs",))
    shared = together.select("item_a", "item_b", F.col("runs_a").bitwiseAND(F.col("runs_b")).alias("runs")).where(F.col("runs") != 0)
    pairs = shared.groupBy("item_a", "item_b").agg(count_by_run("runs").alias("both"))
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("item_id").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")), f"item_{x}")

    def at(column: str, i: int) -> Column:
        return F.get(column, F.lit(i))

    by_run = F.array(*[
        F.struct(F.lit(d).alias("as_of"), at("both", i).alias("n_both"), (at("n_a", i) + at("n_b", i) - at("both", i)).alias("n_union"))
        for i, d in enumerate(dates)
    ])
    scored = pairs.select("item_a", "item_b", F.inline(by_run)).where(F.col("n_both") > 0)
    a, b = F.col("item_a"), F.col("item_b")
    both_ways = F.array(F.struct(a.alias("item_a"), b.alias("item_b")), F.struct(b.alias("item_a"), a.alias("item_b")))
    own = F.array(*[
        F.struct(F.lit(d).alias("as_of"), F.when(F.col("enough").bitwiseAND(bit) != 0, at("n", i)).alias("n_both"))
        for i, (d, bit) in enumerate(zip(dates, bits))
    ])
    diagonal = sizes.select(F.col("item_id").alias("item_a"), F.col("item_id").alias("item_b"), F.inline(own)).where(F.col("n_both").isNotNull())
    columns = ["as_of", "item_a", "item_b", "n_both", "n_union"]
    out = scored.select("as_of", "n_both", "n_union", F.inline(both_ways)).select(columns)
    out = out.unionByName(diagonal.withColumn("n_union", F.col("n_both")).select(columns))
    return out.withColumn("jaccard", F.col("n_both") / F.col("n_union"))
