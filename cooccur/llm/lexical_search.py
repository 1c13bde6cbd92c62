"""Ranked search for the documents that share most words with given items.

Most documents of a large corpus share some words with an item, few share
the rare ones.  For each item the documents are grouped by the mask of the
item's words that they hold.  The words of a mask bound the score of all its
documents, so masks are evaluated from the highest bound down, and the search
ends when no remaining mask can reach the list.

Documents are searched in blocks, which bounds the memory of a task whatever
the size of the corpus; the best of all blocks are ranked at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooccur.operators.lineage import materialize

#: A term is a run of ASCII letters, digits and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Documents, and items, that one task searches at a time.
DOCUMENTS, ITEMS = 1 << 14, 1000
#: How much a document's length counts, in percent.
LENGTH_SHARE = 75


def terms(text: Column) -> Column:
    """The terms of a text in order, A-Z as a-z; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(TERM), F.lit(0))


def postings(docs: DataFrame, vocabulary: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """``doc, doc_id, term, tf, m``: how often every row of ``docs`` holds
    each term of ``vocabulary``, and the row's relative length."""
    split = docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", terms(F.col("text")).alias("_terms"))
    words = split.select("doc", "doc_id", F.size("_terms").cast("long").alias("n"), F.explode("_terms").alias("word"))
    counts = words.join(vocabulary, "word").groupBy("doc", "doc_id", "n", "term").agg(F.count("*").alias("tf"))
    length = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {n_docs}L) div {max(n_terms, 1)}L")
    return counts.select("doc", "doc_id", "term", "tf", length.alias("m"))


def presence_masks(held: list[np.ndarray], n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct masks of terms as rows of booleans, and the mask of each
    document; ``held`` has the documents of every term."""
    words = np.zeros((n_docs, -(-len(held) // 64)), np.uint64)
    for i, at in enumerate(held):
        words[at, i // 64] |= np.uint64(1 << (i % 64))
    if words.shape[1] == 1:
        distinct, mask_of = np.unique(words[:, 0], return_inverse=True)
        distinct = distinct[:, None]
    else:
        distinct, mask_of = np.unique(words, axis=0, return_inverse=True)
    bits = np.arange(len(held))
    return (distinct[:, bits // 64] >> (bits % 64).astype(np.uint64)) & np.uint64(1) > 0, mask_of.ravel()


def best_documents(held: list[np.ndarray], parts: list[np.ndarray], ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``top`` documents, highest first, equal
    scores by ID.  ``held`` has the sorted documents of every term and
    ``parts`` what the term adds to the score of each."""
    masks, mask_of = presence_masks(held, len(ids))
    bound = masks.astype(np.int64) @ np.array([p.max() for p in parts])
    order = np.argsort(-bound, kind="stable")
    by_mask = np.argsort(mask_of, kind="stable")
    ends = np.cumsum(np.bincount(mask_of, minlength=len(masks)))
    best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    done, step = 0, top
    # Equal scores are ranked by ID, so a mask that can only tie still counts.
    while done < len(order) and bound[order[done]] > 0 and (len(best) < top or bound[order[done]] >= scores[-1]):
        chosen = np.concatenate([by_mask[ends[m - 1] if m else 0 : ends[m]] for m in order[done : done + step]])
        score = np.zeros(len(chosen), np.int64)
        for at, part in zip(held, parts):
            found = np.minimum(np.searchsorted(at, chosen), len(at) - 1)
            score += np.where(at[found] == chosen, part[found], 0)
        best, scores = np.r_[best, chosen[score > 0]], np.r_[scores, score[score > 0]]
        first = np.lexsort((ids[best], -scores))[:top]
        best, scores = best[first], scores[first]
        done, step = done + step, 2 * step
    return best, scores


def _search_block(docs: pd.DataFrame, items: pd.DataFrame, top: int) -> pd.DataFrame:
    """The best documents of one block for each of some items."""
    columns = ["item_id", "doc_id", "score"]
    if docs.empty or items.empty:
        return pd.DataFrame(columns=columns)
    docs = docs.sort_values(["term", "doc"], ignore_index=True)
    numbers, doc = np.unique(docs.doc.to_numpy(), return_inverse=True)
    ids = np.zeros(len(numbers), np.int64)
    ids[doc] = docs.doc_id.to_numpy()
    part, term = docs.part.to_numpy(), docs.term.to_numpy()
    starts = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
    span = dict(zip(term[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))
    found = []
    for item_id, rows in items.groupby("item_id", dropna=False):
        some = [(span[t], n) for t, n in zip(rows.term.tolist(), rows.repeats.tolist()) if t in span]
        if some:
            held, parts = [doc[a:b] for (a, b), _ in some], [part[a:b] * n for (a, b), n in some]
            best, scores = best_documents(held, parts, ids, top)
            found.append(pd.DataFrame({"item_id": item_id, "doc_id": ids[best], "score": scores}))
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` rows of ``docs``
    (``doc_id, text``) that score highest for each of ``items`` (``item_id,
    text``), fewer if fewer score above 0.

    A term weighs more the fewer documents hold it, and counts more often in
    short documents; all scores are whole numbers, so reruns agree.  Equal
    scores are ranked by ``doc_id``.  Null texts hold no terms.  Rows of
    ``docs`` that repeat an ID are documents of their own; rows without an ID
    count in the statistics but are not listed.  Rows of ``items`` that repeat
    an ID are one item.  IDs are whole numbers.  Empty tables give an empty
    result."""
    count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TERM))
    totals = docs.select(count.cast("long").alias("n")).agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = totals.docs, totals.terms or 0
    wanted = materialize(
        items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.explode(terms(F.col("text"))).alias("word"))
        .groupBy("item_id", "word").agg(F.count("*").alias("repeats"))
    )
    vocabulary = materialize(wanted.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))
    counts = materialize(postings(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), vocabulary, n_docs, n_terms))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weights = materialize(counts.groupBy("term").agg(F.count("*").alias("df")).select("term", weight.alias("w")).where("w > 0"))
    part = F.expr("w * ((1000000000 * tf) div (1000 * tf + 8 * m))")
    blocks, groups = -(-n_docs // DOCUMENTS) or 1, -(-wanted.select("item_id").distinct().count() // ITEMS) or 1
    # Each block of documents meets each group of items in a task of its own.
    rows = counts.where("doc_id is not null").join(weights, "term").select(
        F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("items"),
        "doc", "doc_id", "term", part.alias("part"),
    )
    queries = wanted.join(vocabulary, "word").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int").alias("items"), "item_id", "term", "repeats",
    )
    found = rows.groupBy("block", "items").cogroup(queries.groupBy("block", "items")).applyInPandas(
        lambda docs, items: _search_block(docs, items, top), "item_id long, doc_id long, score long"
    )
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
