"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms and hashed
to the axis it lies closest to, with its sign (Andoni and others, "Practical
and optimal LSH for angular distance", 2015).  A table's key joins the axes
of two rotations, and each vector is filed under the keys of its nearest
axes, so close vectors meet even when a coordinate changes its rank.
Vectors that share a key are compared by their exact cosine.

With the default two tables of three probes per rotation, a pair exactly at
a cosine of 0.93 in 64 dimensions is met with a probability of 0.998, and
one of 0.95 or more with 0.9994.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.operators.graph import connected_components
from cooccur.operators.lineage import materialize

from .frames import join_on
from .grouped import linked_to, pairs_within, whole_groups

#: Rows of one key that are compared in one piece.
BLOCK = 512


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row; lengths are powers of two."""
    rows, n = x.shape
    step = 1
    while step < n:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(rows, n)
        step *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, rotations: int, probes: int, seed: int) -> np.ndarray:
    """``[row, rotation, probe]``: the signed axes closest to each vector."""
    width = 1 << (max(vectors.shape[1], probes, 2) - 1).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    rng = np.random.default_rng(seed)
    out = np.empty((len(vectors), rotations, probes), np.int32)
    for r in range(rotations):
        turned = padded
        for _ in range(3):
            turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
        axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
        out[:, r] = 2 * axes + (np.take_along_axis(turned, axes, 1) > 0)
    return out


def _shared_axis(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest axis that both rows of probes hold, or a huge number."""
    common = (a[:, :, None] == b[:, None, :]).any(axis=2)
    return np.where(common, a, np.iinfo(np.int32).max).min(axis=1)


def _hashed(batches: Iterator[pd.DataFrame], tables: int, probes: int, seed: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lengths = batch.embedding.map(len).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            part = batch[lengths == length]
            values = np.array([np.asarray(v, np.float64) for v in part.embedding])
            norms = np.linalg.norm(values, axis=1)
            good = np.isfinite(values).all(axis=1) & np.isfinite(norms) & (norms > 0)
            if good.any():
                axes = nearest_axes(values[good] / norms[good, None], 2 * tables, probes, seed)
                yield pd.DataFrame({
                    "vec_id": part.vec_id[good], "label": part.label[good],
                    "vector": [v.tobytes() for v in values[good]], "axes": [a.tobytes() for a in axes],
                    "keys": [_keys(a) for a in axes],
                })


def _keys(axes: np.ndarray) -> np.ndarray:
    """The keys of one vector: table, then an axis of each of its rotations."""
    return np.concatenate([
        (np.int64(t) << 60 | axes[2 * t].astype(np.int64)[:, None] << 30 | axes[2 * t + 1]).ravel() for t in range(len(axes) // 2)
    ])


def _compared(batches: Iterator[pd.DataFrame], tables: int, cosine: float) -> Iterator[pd.DataFrame]:
    """Links found within each block, as counts per vector and one link per
    vector to the first vector it is connected to.  A pair that shares several
    keys counts only under the smallest of them."""
    for frame in whole_groups(batches, "block"):
        ids, weight, key, chunk = (frame[c].to_numpy() for c in ("rep", "weight", "key", "chunk"))
        lengths = frame.vector.map(len).to_numpy()
        vectors = np.zeros((len(frame), lengths.max() // 8))
        for length in np.unique(lengths):
            at = lengths == length
            vectors[at, : length // 8] = np.frombuffer(b"".join(frame["vector"][at])).reshape(at.sum(), -1)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        axes = np.frombuffer(b"".join(frame["axes"]), np.int32).reshape(len(frame), 2 * tables, -1)
        links = np.zeros(len(frame), np.int64)
        found = []
        for left, right in pairs_within(frame.block.to_numpy()):
            two = frame.chunks_differ.to_numpy()[left]
            keep = (chunk[left] != chunk[right]) == two
            keep &= lengths[left] == lengths[right]
            left, right = left[keep], right[keep]
            close = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= cosine
            left, right = left[close], right[close]
            smallest = np.full(len(left), np.iinfo(np.int64).max)
            for t in range(tables):
                a = _shared_axis(axes[left, 2 * t], axes[right, 2 * t]).astype(np.int64)
                b = _shared_axis(axes[left, 2 * t + 1], axes[right, 2 * t + 1]).astype(np.int64)
                met = (a < np.iinfo(np.int32).max) & (b < np.iinfo(np.int32).max)
                smallest = np.minimum(smallest, np.where(met, np.int64(t) << 60 | a << 30 | b, smallest))
            once = smallest == key[left]
            left, right = left[once], right[once]
            np.add.at(links, left, weight[right])
            np.add.at(links, right, weight[left])
            found.append((left, right))
        to = linked_to(len(frame), *(np.concatenate(x) for x in zip(*found)))
        some = links > 0
        yield pd.DataFrame({"rep": ids[some], "links": links[some], "to": ids[to[some]]})


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.93, tables: int = 2, probes: int = 3, seed: int = 11
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``
    (``vec_id, embedding, label``): the number of other vectors of the same
    label with at least the given cosine, and the smallest ID reachable by
    such links.

    Vectors that are null, empty, zero or hold a null or a non-finite number,
    and vectors without a label, link with nothing; so do vectors of
    different lengths.  Equal vectors are linked and compared with others
    once.  IDs must be unique and not null; an empty table gives an empty
    result."""
    rows = vectors.select("vec_id", "embedding", "label")
    usable = rows.where("label is not null and embedding is not null and not exists(embedding, x -> x is null)").select(
        "vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    hashed = materialize(
        usable.mapInPandas(
            lambda it: _hashed(it, tables, probes, seed),
            "vec_id long, label string, vector binary, axes binary, keys array<long>",
        )
    )
    classes = materialize(hashed.groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight")))
    members = materialize(join_on(hashed.select("vec_id", "label", "vector"), classes, ["label", "vector"]).select("vec_id", "rep", "weight"))
    reps = hashed.join(classes.select(F.col("rep").alias("vec_id"), "weight"), "vec_id").withColumnRenamed("vec_id", "rep")
    keys = materialize(reps.select("rep", "label", F.explode("keys").alias("key")))
    sizes = materialize(keys.groupBy("label", "key").agg(F.count("*").alias("_n")).where("_n > 1"))
    # A key of many vectors is cut into chunks, and every two chunks meet in
    # a block of their own.
    chunks = F.ceil(F.col("_n") / BLOCK).cast("int")
    filed = join_on(keys, sizes, ["label", "key"]).withColumn("chunk", F.pmod(F.xxhash64("rep"), chunks).cast("int"))
    blocks = filed.withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1))).select(
        "rep", "key", "chunk",
        F.xxhash64("label", "key", F.least("chunk", "_other"), F.greatest("chunk", "_other")).alias("block"),
        (F.col("chunk") != F.col("_other")).alias("chunks_differ"),
    )
    work = blocks.join(reps.select("rep", "weight", "vector", "axes"), "rep")
    found = materialize(
        work.repartition("block")
        .sortWithinPartitions("block", "rep")
        .mapInPandas(lambda it: _compared(it, tables, cosine), "rep long, links long, to long")
    )
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    joined = connected_components(classes.select(F.col("rep").alias("id")), found.select(F.col("rep").alias("src"), F.col("to").alias("dst")))
    per_class = materialize(
        joined.withColumnRenamed("id", "rep").join(links, "rep", "left")
    )
    known = materialize(members.join(per_class, "rep").select("vec_id", "component", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links")))
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )
