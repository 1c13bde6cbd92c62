"""Graph analytics on the item similarity graph, as iterated DataFrame jobs.

Every iteration is a join and an aggregation over edge and vertex tables;
its result is checkpointed to the session's checkpoint folder so the plan
does not grow with the number of iterations, and only a few scalars per
iteration (convergence tests) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lineage import checkpoint_dir, materialize


def _cut(df: DataFrame) -> DataFrame:
    # A written table under spark.checkpoint.dir: survives the loss of
    # executors and truncates the lineage of the loop.
    return materialize(df)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: every vertex with the smallest vertex ID of its
    connected component.

    Randomised contraction (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020): in each round every vertex is
    merged into the vertex of its closed neighbourhood that comes first in a
    random order, and edges are redrawn between the merged vertices, until
    none is left.  A constant share of the vertices goes in each round, so
    the number of rounds grows with the logarithm of the vertices.  A vertex
    with very many edges only takes part in partial minima and plain joins,
    which Spark can split."""
    e = _cut(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    merged = []
    while not e.isEmpty():
        order = F.lit(len(merged))
        both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy(F.col("src").alias("id")).agg(
            F.min(F.struct(F.xxhash64("dst", order).alias("h"), F.col("dst").alias("to"))).alias("n")
        )
        own = F.struct(F.xxhash64("id", order).alias("h"), F.col("id").alias("to"))
        into = _cut(first.select("id", F.least("n", own)["to"].alias("to")))
        merged.append(into)
        e = e.join(into.select(F.col("id").alias("src"), F.col("to").alias("a")), "src")
        e = e.join(into.select(F.col("id").alias("dst"), F.col("to").alias("b")), "dst")
        e = _cut(e.where(F.col("a") != F.col("b")).select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    v = vertices.select("id").distinct()
    if not merged:
        return v.withColumn("component", F.col("id"))
    # From the last round back: where each merged vertex ended up.
    ends = merged.pop()
    while merged:
        later = ends.select(F.col("id").alias("to"), F.col("to").alias("end"))
        ends = _cut(merged.pop().join(later, "to", "left").select("id", F.coalesce("end", "to").alias("to")))
    smallest = _cut(ends.groupBy("to").agg(F.min("id").alias("component")))
    return v.join(ends.join(smallest, "to").select("id", "component"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 5e-6,
    check_every: int = 10,
) -> DataFrame:
    """``(id, rank)``: weighted PageRank with uniform teleport, the mass of
    vertices without out-edges spread uniformly.

    ``edges`` holds ``(src, dst, weight)`` with positive weights; each
    vertex's out-weights are scaled to sum to 1.  Because both the teleport
    and the dangling mass are spread uniformly, the ranks are proportional
    to the fixed point of ``y = 1/N + damping * W^T y``, which needs no
    global sum inside the iteration; ``y`` is normalised once at the end.
    Power iteration runs ``check_every`` steps per job until the largest
    relative change of one step falls below ``tol``; every step shrinks the
    change by the damping factor, so it always does."""
    v = materialize(vertices.select(F.col("id")).distinct())
    n = v.count()
    if n == 0:
        return v.withColumn("rank", F.lit(0.0))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_tot"))
    w = materialize(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_tot")).alias("w")))
    y = v.select("id", F.lit(1.0 / n).alias("y"))
    zero = v.select("id", F.lit(0.0).alias("c"))

    def step(cur: DataFrame) -> DataFrame:
        # Every vertex gets a zero row so it keeps its teleport share even
        # without in-edges; ``cur`` is referenced once, so unrolled steps
        # form a chain rather than a tree.
        sent = w.join(cur.select(F.col("id").alias("src"), "y"), "src").select(
            F.col("dst").alias("id"), (F.col("y") * F.col("w")).alias("c")
        )
        total = zero.unionByName(sent).groupBy("id").agg(F.sum("c").alias("c"))
        return total.select("id", (F.lit(1.0 / n) + F.lit(damping) * F.col("c")).alias("y"))

    while True:
        for _ in range(check_every - 1):
            y = step(y)
        prev = materialize(y)
        y = materialize(step(prev))
        change = (
            y.join(prev.withColumnRenamed("y", "_p"), "id")
            .agg(F.max(F.abs(F.col("y") - F.col("_p")) / F.col("y")).alias("c"))
            .first()["c"]
        )
        if change is not None and change < tol:
            break
    total = y.agg(F.sum("y")).first()[0]
    return y.select("id", (F.col("y") / F.lit(total)).alias("rank"))


def label_propagation(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)``: weighted label propagation communities.

    Every vertex starts with its own ID as label and takes the label with the
    largest total edge weight among its neighbours, ties to the smallest.
    Half of the vertices, another half each time, move in a round, so two
    neighbours do not keep swapping labels.  Rounds go on until four in a row
    bring no better modularity (the share of edge weight inside communities
    beyond what their total weights alone would give), and the labels with
    the best one are returned."""
    v = _cut(vertices.select(F.col("id")).distinct().withColumn("label", F.col("id")))
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    both = _cut(both.groupBy("src", "dst").agg(F.max("weight").alias("weight")))
    total = both.agg(F.sum("weight")).first()[0]
    if not total:
        return v
    strength = _cut(both.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("w")))
    best, reached, since, turn = v, float("-inf"), 0, 0
    while since < 4:
        labels = v.select(F.col("id").alias("src"), F.col("label").alias("l"))
        votes = both.join(labels, "src").groupBy("dst", "l").agg(F.sum("weight").alias("score"))
        # The winning label per vertex: highest score, then smallest label.
        pick = Window.partitionBy("dst").orderBy(F.col("score").desc(), F.col("l").asc())
        winners = votes.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1).select(
            F.col("dst").alias("id"), F.col("l").alias("new")
        )
        moves = F.pmod(F.xxhash64("id", F.lit(turn // 2)), F.lit(2)) == turn % 2
        v = _cut(v.join(winners, "id", "left").select("id", F.when(moves, F.coalesce("new", "label")).otherwise(F.col("label")).alias("label")))
        ends = both.join(v.select(F.col("id").alias("src"), F.col("label").alias("a")), "src").join(
            v.select(F.col("id").alias("dst"), F.col("label").alias("b")), "dst"
        )
        inside = ends.where("a = b").agg(F.sum("weight")).first()[0] or 0.0
        weights = v.join(strength, "id").groupBy("label").agg(F.sum("w").alias("w"))
        now = inside / total - weights.agg(F.sum(F.pow(F.col("w") / total, 2))).first()[0]
        turn += 1
        since += 1
        if now > reached + 1e-9:
            best, reached, since = v, now, 0
    return best
