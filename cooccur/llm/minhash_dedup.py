"""Near-duplicate texts by MinHash with tensored banding.

A hash table keyed by several MinHash values separates similar texts from
others, and many tables are needed to miss few of them.  Instead of computing
new values for every table, two small collections of keys are computed, and
each pair of keys, one of either collection, forms the key of a table
(Christiani, "Fast locality-sensitive hashing frameworks for approximate
near neighbor search", 2019).  Eight keys of two values in each collection
give 64 tables from 32 values instead of 256, and a pair of texts at a
similarity of 0.85 is missed with a probability of 7 in 100,000.

Candidates are confirmed on their full sets of shingles.  Groups of copies
can be large, so the texts that share a table key are first compared with one
hub, the text that shares most keys with others.  Only pairs that are still
in different groups after that are compared directly, inside the task that
holds their key.  Two texts mostly share many keys; they meet under the first
one only, and a text's shingles go only to keys under which it meets another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.operators.graph import connected_components
from cooccur.operators.lineage import materialize

from .grouped import pairs_within, whole_groups

#: Keys per collection, and MinHash values per key.
KEYS, VALUES = 8, 2
#: Texts of one table key that are compared in one piece.
CHUNK = 500
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all runs of ``words`` words.  A
    shorter text has its whole sequence as the only one; without words there
    is none.  Words are separated by white space, and A-Z count as a-z."""
    split = text.encode().lower().split()
    n = len(split)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, n)
    if n == 0:
        return hashes
    runs = max(n - words + 1, 1)
    out = np.full(runs, min(n, words), np.uint64)
    for i in range(min(n, words)):
        out = (out ^ hashes[i : i + runs]) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return np.unique(out)


def key_values(hashes: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The keys of both collections, each a hash of ``VALUES`` minima."""
    minima = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        part = hashes[None, at : at + 4096] * factors[:, None] + offsets[:, None]
        minima = np.minimum(minima, part.min(axis=1))
    keys = np.zeros(len(minima) // VALUES, np.uint64)
    for column in minima.reshape(-1, VALUES).T:
        keys = (keys ^ column) * MULTIPLIER
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _signed(batches: Iterator[pd.DataFrame], words: int, seed: int) -> Iterator[pd.DataFrame]:
    rng = np.random.default_rng(seed)
    factors, offsets = rng.integers(0, 2**64, (2, 2 * KEYS * VALUES), dtype=np.uint64)
    factors |= np.uint64(1)
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            sets = [shingles(t, words) for t in part.text]
            yield pd.DataFrame({
                "doc_id": part.doc_id, "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "keys": [key_values(s, factors, offsets) for s in sets],
            })


def _sets(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            yield pd.DataFrame({"doc_id": part.doc_id, "shingles": [shingles(t, words).view(np.int64) for t in part.text]})


def _table_keys(signed: DataFrame) -> DataFrame:
    """``doc_id, table, table_key`` for the keys that several texts share;
    ``table`` is the number of the table.  A key can only be shared where both of its halves are, so the halves that
    occur once are left out before any pair of halves is formed."""
    halves = materialize(signed.select("doc_id", F.posexplode("keys").alias("half", "key")))
    shared = materialize(halves.groupBy("half", "key").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    kept = halves.join(shared, ["half", "key"]).groupBy("doc_id").agg(F.collect_list(F.struct("half", "key")).alias("_h"))
    first, second = F.filter("_h", lambda h: h["half"] < KEYS), F.filter("_h", lambda h: h["half"] >= KEYS)
    return kept.select("doc_id", F.explode(first).alias("a"), second.alias("_second")).select(
        "doc_id", "a", F.explode("_second").alias("b")
    ).select(
        "doc_id", (F.col("a.half") * KEYS + F.col("b.half") - KEYS).alias("table"), F.xxhash64("a.half", "a.key", "b.half", "b.key").alias("table_key")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose full sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("_a"))
    b = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - both
    return pairs.join(a, "src").join(b, "dst").where(100 * both >= percent * union).select("src", "dst")


def _hub_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each text with the hubs of its table keys, and the hub of every key."""
    score = materialize(members.groupBy("doc_id").agg(F.sum("n").alias("score")))
    hubs = materialize(
        members.join(score, "doc_id").groupBy("table_key").agg(F.max(F.struct("score", "doc_id"))["doc_id"].alias("hub"))
    )
    pairs = members.join(hubs, "table_key").where(F.col("doc_id") != F.col("hub"))
    return pairs.select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")).distinct(), hubs


def _open_blocks(members: DataFrame, hubs: DataFrame, groups: DataFrame, sets: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The texts that share a table key with texts of other groups and were
    not compared through its hub, dealt into blocks; two texts of a large key
    meet in one block.  Texts that cannot be similar enough to any other are
    left out: a shingle that no other of these texts has is in no intersection."""
    grouped = materialize(members.join(groups.withColumnRenamed("id", "doc_id"), "doc_id"))
    split = materialize(
        grouped.groupBy("table_key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b").select("table_key")
    )
    left = materialize(grouped.join(split, "table_key").join(hubs, "table_key").where("doc_id <> hub").drop("hub"))
    held = sets.join(materialize(members.select("doc_id").distinct()), "doc_id", "left_semi")
    alone = (
        held.select("doc_id", F.explode("shingles").alias("s")).groupBy("s")
        .agg(F.count("*").alias("_n"), F.min("doc_id").alias("doc_id")).where("_n = 1")
        .groupBy("doc_id").agg(F.count("*").alias("_alone"))
    )
    sizes = (
        held.select("doc_id", F.size("shingles").alias("size")).join(materialize(alone), "doc_id", "left")
        .select("doc_id", "size", (F.col("size") - F.coalesce("_alone", F.lit(0))).alias("common"))
        .where(100 * F.col("common") >= percent * F.col("size"))
    )
    known = materialize(sizes.join(signed.select("doc_id", "keys"), "doc_id"))
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    rows = left.join(known, "doc_id").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), chunks).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), chunks - 1))
    )
    return rows.select(
        F.xxhash64("table_key", F.least("chunk", "_other"), F.greatest("chunk", "_other")).alias("block"),
        "table", "doc_id", "component", "size", "common", "keys", "chunk", (F.col("chunk") != F.col("_other")).alias("chunks_differ"),
    )


def _meetings(frame: pd.DataFrame, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs that a frame of whole blocks has to compare:
    texts of different groups that can be similar enough, under the first
    table that they share."""
    component, size, common, chunk, table, two = (
        frame[c].to_numpy() for c in ("component", "size", "common", "chunk", "table", "chunks_differ")
    )
    keys = np.stack(frame["keys"].to_numpy())
    for a, b in pairs_within(frame.block.to_numpy()):
        most = np.minimum(common[a], common[b])
        keep = (component[a] != component[b]) & (100 * most >= percent * (size[a] + size[b] - most)) & ((chunk[a] != chunk[b]) == two[a])
        a, b = a[keep], b[keep]
        # A table is shared when both halves of its key are.
        equal = keys[a] == keys[b]
        first = equal[:, :KEYS].argmax(axis=1) * KEYS + equal[:, KEYS:].argmax(axis=1)
        once = first == table[a]
        yield a[once], b[once]


def _needed(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """The rows that meet another one in their block."""
    for frame in whole_groups(batches, "block", rows=5000):
        met = np.zeros(len(frame), bool)
        for a, b in _meetings(frame, percent):
            met[a] = met[b] = True
        yield frame[met]


def _linked(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links ``src, dst`` that join the groups of each block: pairs whose
    groups are joined already are not compared again."""
    for frame in whole_groups(batches, "block", rows=1000):
        sets = [set(s.tolist()) for s in frame.shingles]
        ids, component = frame.doc_id.tolist(), frame.component.tolist()
        into: dict[int, int] = {}

        def group(of: int) -> int:
            while of in into:
                of = into[of]
            return of

        links = []
        for left, right in _meetings(frame, percent):
            for a, b in zip(left.tolist(), right.tolist()):
                one, other = group(component[a]), group(component[b])
                if one == other:
                    continue
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    into[max(one, other)] = min(one, other)
                    links.append((ids[a], ids[b]))
        yield pd.DataFrame(links, columns=["src", "dst"])


def _remaining_links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts of different groups, from their full sets."""
    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("block").sortWithinPartitions("block", "doc_id")

    needed = materialize(dealt(blocks).mapInPandas(lambda it: _needed(it, percent), blocks.schema))
    return dealt(needed.join(sets, "doc_id")).mapInPandas(lambda it: _linked(it, percent), "src long, dst long")


def near_duplicates(
    docs: DataFrame, percent: int = 85, words: int = 5, id_col: str = "doc_id", text_col: str = "text", seed: int = 5
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Texts are linked when their sets of ``words``-word shingles have at least
    ``percent`` of their union in common; ``component_id`` is the smallest ID
    reachable by links.  Null texts and texts without words link with
    nothing, equal sets always link.  Rows that repeat an ID and its text are
    one document, listed as often as they come; an ID must not be null or
    stand for different texts.  An empty table gives an empty result."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = materialize(
        texts.mapInPandas(lambda it: _signed(it, words, seed), "doc_id long, n_shingles long, set_id binary, keys array<long>")
    )
    some = signed.where("n_shingles > 0")
    equal = materialize(some.groupBy("set_id").agg(F.min("doc_id").alias("rep")))
    reps = some.join(equal.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    tables = materialize(_table_keys(reps))
    counts = materialize(tables.groupBy("table_key").agg(F.count("*").alias("n")).where("n > 1"))
    members = materialize(tables.join(counts, "table_key"))
    candidates = materialize(members.select("doc_id").distinct())
    sets = materialize(
        texts.join(candidates, "doc_id", "left_semi").mapInPandas(lambda it: _sets(it, words), "doc_id long, shingles array<long>")
    )
    to_hubs, hubs = _hub_pairs(members)
    links = materialize(_confirmed(materialize(to_hubs), sets, percent))
    vertices = candidates.withColumnRenamed("doc_id", "id")
    groups = materialize(connected_components(vertices, links))
    blocks = _open_blocks(members, hubs, groups, sets, reps, percent)
    rest = materialize(_remaining_links(blocks, sets, percent))
    final = materialize(connected_components(vertices, links.unionByName(rest)).select(F.col("id").alias("rep"), "component"))
    of_set = materialize(equal.join(final, "rep", "left").select("set_id", F.coalesce("component", "rep").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return signed.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with the smallest ID of every group of near-duplicates."""
    dropped = materialize(near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias("_dropped")))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
