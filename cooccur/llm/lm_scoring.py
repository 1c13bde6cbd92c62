"""Scoring texts with a language model of the corpus.

The model gives the probability of a word ``w`` after the two words ``t u``
before it.  Counts after both words, after the last one and after none are
merged, longer contexts with more weight (compare Bacchiani et al., "MAP
adaptation of stochastic grammars", 2006):

    p(w | t u) = (c(t u w) + K (c(u w) + M p(w))) / (c(t u) + K (c(u) + M)).

In the logarithm of a text's probability the numerators depend on a word and
its predecessors, the denominators on the word before and its predecessor.  So
the word triples of the corpus, counted by portion of documents, are shuffled
once by their last word.  Each task adds up the triples of its words, builds
their trie and looks up in it what every portion asked for.  The answers, one
per triple, go back to the portions, which know the documents that hold each
triple.  No task holds the whole model, and no more rows or bytes move than
there are triples in the portions.  The most frequent words are spread over all
tasks by the word before, the most frequent pairs also by the one before that.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.operators.lineage import materialize

from .ngram_trie import NgramTrie

#: Hashes of the end of a text and of its start.
END, START = np.uint64(1), np.uint64(2)
#: The weight M of a word's own frequency, in observations.
PRIOR = 1000.0
#: The weight K of a count after one word, against 1 after two.
SHORTER = 0.005
#: Taken off every count for words never seen.
DISCOUNT = 0.75
#: Words and pairs with more than this share of all tokens are spread over all
#: tasks.
FREQUENT = 1 / 500
#: Documents in which frequent pairs are looked for.  The pairs found decide only
#: how the work is spread, not the scores.
SAMPLE = 5_000
#: Tokens of a portion of documents.
PORTION = 1_500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the lower-cased words (A-Z only) and of the end."""
    words = text.encode().lower().split()
    out = np.empty(len(words) + 1, np.uint64)
    out[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out[-1] = END
    return out


def held_out(doc_id: str | None) -> bool:
    """One document in seven is not learnt from."""
    return doc_id is not None and zlib.crc32(doc_id.encode()) % 7 == 2


def _short(words: np.ndarray) -> np.ndarray:
    """The 32-bit hashes by which words before another are told apart."""
    return (words >> np.uint64(32)).astype(np.uint32) ^ words.astype(np.uint32)


def _joined(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash for a word and the word before it."""
    return (words ^ before * MIX) * MIX


def _contexts(tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts, the word before each and the one before that."""
    word = np.concatenate(tokens)
    starts = np.cumsum([0, *map(len, tokens)])[:-1]
    before = np.r_[START, word[:-1]]
    before[starts] = START
    earlier = np.r_[START, before[:-1]]
    earlier[starts] = START
    return word, before, earlier


def _learnt(batch: pd.DataFrame) -> list[np.ndarray]:
    return [word_hashes(t) for i, t in zip(batch.doc_id, batch.text) if not held_out(i)]


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if kept := _learnt(batch):
            word, before, _ = _contexts(kept)
            pair, first, n = np.unique(_joined(word, before), return_index=True, return_counts=True)
            short = _short(before[first]).astype(np.int64)
            yield pd.DataFrame({"pair": pair.view(np.int64), "word": word[first].view(np.int64), "before": short, "n": n})


def _counts(batches: Iterator[pd.DataFrame], pairs: np.ndarray) -> Iterator[pd.DataFrame]:
    """Counts of all words and of the given pairs."""
    for batch in batches:
        if kept := _learnt(batch):
            word, before, _ = _contexts(kept)
            joined = _joined(word, before) if len(pairs) else pairs
            for is_pair, values in ((False, word), (True, joined[np.isin(joined, pairs)])):
                key, n = np.unique(values, return_counts=True)
                yield pd.DataFrame({"is_pair": is_pair, "word": key.view(np.int64), "n": n})


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[str | None], list[np.ndarray]]]:
    """IDs and hashed texts of documents with about ``PORTION`` tokens."""
    for batch in batches:
        ids, tokens, held = [], [], 0
        for doc_id, text in zip(batch.doc_id, batch.text):
            ids.append(doc_id)
            tokens.append(word_hashes(text))
            held += len(tokens[-1])
            if held >= PORTION:
                yield ids, tokens
                ids, tokens, held = [], [], 0
        if ids:
            yield ids, tokens


def _lengths(starts: np.ndarray, end: int) -> np.ndarray:
    """How far it is from each start to the next, the last one to ``end``."""
    return np.diff(np.r_[starts, end]).astype(np.uint32)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(packed: Iterable[bytes], kind: type) -> list[np.ndarray]:
    planes = (np.frombuffer(zstandard.decompress(p), np.uint8).reshape(np.dtype(kind).itemsize, -1) for p in packed)
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p in planes]


def _coded(values: np.ndarray) -> bytes:
    """Numbers as evenly spaced 16-bit codes, after the least and the step."""
    least, step = values.min(), max(np.ptp(values), 1e-9) / (2**16 - 1)
    return np.array([least, step]).tobytes() + _packed(np.round((values - least) / step).astype(np.uint16))


def _decoded(coded: Iterable[bytes]) -> np.ndarray:
    scales = [np.frombuffer(c[:16]) for c in coded]
    return np.concatenate([least + step * codes for (least, step), codes in zip(scales, _unpacked((c[16:] for c in coded), np.uint16))])


def _index_type(n: int) -> type:
    """The smallest type that numbers ``n`` documents."""
    return np.uint16 if n <= 1 << 16 else np.uint32


def _dealt(batches: Iterator[pd.DataFrame], words: np.ndarray, pairs: np.ndarray, shards: int) -> Iterator[pd.DataFrame]:
    """The counted word triples of each portion by shard, and one row without
    a shard that tells which documents hold them.  The given frequent words and
    pairs are spread over all shards."""
    for number, (ids, tokens) in enumerate(_portions(batches)):
        word, before, earlier = _contexts(tokens)
        doc = np.repeat(np.arange(len(ids), dtype=_index_type(len(ids))), list(map(len, tokens)))
        joined = _joined(word, before)
        spread = np.where(np.isin(word, words), np.where(np.isin(joined, pairs), _joined(joined, earlier), joined), word * MIX)
        shard = ((spread >> np.uint64(33)) % np.uint64(shards)).astype(np.int16 if shards < 1 << 15 else np.int32)
        context = _short(before).astype(np.uint64) << np.uint64(32) | _short(earlier)
        order = np.lexsort((context, word, shard))
        shard, word, context, doc = shard[order], word[order], context[order], doc[order]
        before = (context >> np.uint64(32)).astype(np.uint32)

        new_shard = np.r_[True, shard[1:] != shard[:-1]]
        new_word = new_shard | np.r_[True, word[1:] != word[:-1]]
        new_pair = new_word | np.r_[True, before[1:] != before[:-1]]
        of_word, of_pair = np.flatnonzero(new_word), np.flatnonzero(new_pair)
        of_triple = np.flatnonzero(new_pair | np.r_[True, context[1:] != context[:-1]])
        pair_at, triple_at = np.searchsorted(of_pair, of_word), np.searchsorted(of_triple, of_pair)
        word_pairs, pair_triples = _lengths(pair_at, len(of_pair)), _lengths(triple_at, len(of_triple))
        word_triples = _lengths(np.searchsorted(of_triple, of_word), len(of_triple))
        learnt = np.array([not held_out(i) for i in ids], np.uint32)
        seen = np.add.reduceat(learnt[doc], of_triple).astype(np.uint32)
        earlier = context[of_triple].astype(np.uint32)

        # The same name when the task runs again.
        portion = f"{TaskContext.get().partitionId()}-{number}"
        triple_tokens = _lengths(of_triple, len(word))
        held = {"ids": ids, "docs": _packed(doc), "word_triples": _packed(word_triples), "triple_tokens": _packed(triple_tokens)}
        empty = dict.fromkeys(DEALT)
        rows = [empty | {"task": portion, "portion": portion} | held]
        cuts = np.r_[np.flatnonzero(new_shard), len(word)]
        w_cuts, p_cuts, t_cuts = (np.searchsorted(starts, cuts) for starts in (of_word, of_pair, of_triple))
        for i, first in enumerate(cuts[:-1]):
            w, p, t = (slice(c[i], c[i + 1]) for c in (w_cuts, p_cuts, t_cuts))
            rows.append(empty | {
                "task": str(shard[first]), "portion": portion, "shard": shard[first],
                "words": _packed(word[of_word[w]]), "word_pairs": _packed(word_pairs[w]), "before": _packed(before[of_pair[p]]),
                "pair_triples": _packed(pair_triples[p]), "earlier": _packed(earlier[t]), "seen": _packed(seen[t]),
            })
        yield pd.DataFrame(rows, columns=DEALT).astype({"shard": "Int32"})


#: What stays with a portion while its triples are looked up.
HELD = "ids array<string>, docs binary, word_triples binary, triple_tokens binary"
#: What is dealt out by ``task``, and what comes back for each portion.
DEALT_SCHEMA = (
    "task string, portion string, shard int, words binary, word_pairs binary, before binary, pair_triples binary, earlier binary, "
    f"seen binary, {HELD}"
)
BACK_SCHEMA = f"portion string, shard int, counts binary, logs binary, {HELD}"
DEALT, BACK = ([column.split()[0] for column in schema.split(", ")] for schema in (DEALT_SCHEMA, BACK_SCHEMA))


def _overridden(counts: np.ndarray, keys: np.ndarray, known: dict[int, int]) -> np.ndarray:
    """Counts with those of the whole corpus for keys spread over all tasks."""
    for i in np.flatnonzero(np.isin(keys, np.array(list(known), np.uint64))):
        counts[i] = known[int(keys[i])]
    return counts


def _answered(
    shard: pd.DataFrame, frequent: dict[int, int], frequent_pairs: dict[tuple[int, int], int], total: int, distinct: int
) -> pd.DataFrame:
    """For each portion the counts of its words of this shard, and what each
    of its triples adds to the score of a text.  Rows without a shard go back
    to their portion as they are."""
    if shard["shard"].isna().all():
        return shard.assign(counts=None, logs=None)[BACK]
    asked, triples = _unpacked(shard["words"], np.uint64), _unpacked(shard["earlier"], np.uint32)
    before, word_pairs, pair_triples, seen = (
        np.concatenate(_unpacked(shard[c], np.uint32)) for c in ("before", "word_pairs", "pair_triples", "seen")
    )
    # Each level numbers its n-grams by the parent and the word before.
    half = np.uint64(32)
    words, word_at = np.unique(np.concatenate(asked), return_inverse=True)
    pairs, pair_at = np.unique(np.repeat(word_at, word_pairs).astype(np.uint64) << half | before, return_inverse=True)
    threes, back = np.unique(np.repeat(pair_at, pair_triples).astype(np.uint64) << half | np.concatenate(triples), return_inverse=True)
    word, pair = (pairs >> half).astype(np.int64), (threes >> half).astype(np.int64)
    before, earlier = pairs.astype(np.uint32), threes.astype(np.uint32)

    after_two = np.bincount(back, seen, len(threes))
    after_one = np.bincount(pair, after_two, len(pairs))
    for (w, b), n in frequent_pairs.items():
        at = np.searchsorted(words, np.uint64(w))
        if at < len(words) and words[at] == w:
            key = np.uint64(at) << half | np.uint64(b)
            i = np.searchsorted(pairs, key)
            if i < len(pairs) and pairs[i] == key:
                after_one[i] = n
    alone = _overridden(np.bincount(word, after_one, len(words)), words, frequent)

    of_word = SHORTER * PRIOR * (alone - DISCOUNT) / max(total, 1)
    of_pair = SHORTER * after_one + of_word[word]
    known, known_pairs, known_threes = (np.flatnonzero(n) for n in (alone, after_one, after_two))
    rank, pair_rank = np.cumsum(alone > 0) - 1, np.cumsum(after_one > 0) - 1
    trie = NgramTrie(words[known], np.log10(of_word[known]), [
        (rank[word[known_pairs]], before[known_pairs], np.log10(of_pair[known_pairs])),
        (pair_rank[pair[known_threes]], earlier[known_threes], np.log10(after_two[known_threes] + of_pair[pair[known_threes]])),
    ])

    unknown = np.log10(SHORTER * PRIOR * DISCOUNT * max(distinct, 1) / max(total, 1))
    at = trie.words(words)
    logs = trie.log10(0, at, np.full(len(words), unknown))[word]
    at = trie.children(0, at[word], before)
    # A pair that does not end a text is what stands before exactly one token.
    after = np.where(words[word] == END, 0.0, np.log10(after_one + SHORTER * (alone[word] + PRIOR)))
    logs = trie.log10(1, at, logs)[pair]
    logs = trie.log10(2, trie.children(1, at[pair], earlier), logs) - after[pair]

    def by_row(values: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
        return np.split(values, np.cumsum([len(x) for x in like])[:-1])

    counts, logs = by_row(alone[word_at].astype(np.int64), asked), by_row(logs[back], triples)
    return shard.assign(counts=[_packed(c) for c in counts], logs=[_coded(x) for x in logs])[BACK]


def _summed(portion: pd.DataFrame) -> pd.DataFrame:
    """The scores of a portion's documents from the answers for its triples."""
    held = portion[portion["shard"].isna()].iloc[0]
    answers = portion.dropna(subset="shard").sort_values("shard")
    ids = held["ids"]
    (doc,) = _unpacked([held["docs"]], _index_type(len(ids)))
    word_triples, triple_tokens = _unpacked([held["word_triples"], held["triple_tokens"]], np.uint32)
    counts = np.repeat(np.concatenate(_unpacked(answers["counts"], np.int64)), word_triples)
    logs = _decoded(answers["logs"])

    def per_doc(of_triple: np.ndarray) -> np.ndarray:
        return np.bincount(doc, np.repeat(of_triple, triple_tokens), len(ids))

    return pd.DataFrame({
        "doc_id": ids, "n_tokens": np.bincount(doc, minlength=len(ids)), "n_known": per_doc(counts > 0).astype(np.int64),
        "base": per_doc(np.log10(counts + 1)), "model": per_doc(logs),
    })


def score_texts(docs: DataFrame, tokens_per_task: int = 1_000_000) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``.

    ``score`` is the model's log10 probability of the text and its end, with
    one class for all unknown words; ``base_score`` that of single words with
    one added to every count.  Null texts are empty, repeated rows are scored
    one by one, and rows without an ID are learnt from.  An empty table gives
    an empty result.  Words before another are told apart by 32-bit hashes.
    ``docs`` must be read from files or a checkpoint, so that a task that runs
    again meets its rows in the same order."""
    texts = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=1)
    sample = sample.mapInPandas(_pair_counts, "pair long, word long, before long, n long").groupBy("pair", "word", "before").agg(F.sum("n").alias("n"))
    in_sample = sample.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 1 / FREQUENT words or pairs can be that frequent.
    pairs = {r.pair % 2**64: (r.word % 2**64, r.before) for r in sample.where(F.col("n") > FREQUENT * in_sample).collect()}
    pair_hashes = np.array(list(pairs), np.uint64)
    counts = texts.mapInPandas(lambda it: _counts(it, pair_hashes), "is_pair boolean, word long, n long")
    counts = materialize(counts.groupBy("is_pair", "word").agg(F.sum("n").alias("n")))
    words = counts.where(~F.col("is_pair"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = {r.word % 2**64: r.n for r in words.where(F.col("n") > FREQUENT * total).collect()}
    often_pairs = {pairs[r.word % 2**64]: r.n for r in counts.where("is_pair").collect()}
    frequent, shards = np.array(list(often), np.uint64), total // tokens_per_task + 1
    dealt = texts.mapInPandas(lambda it: _dealt(it, frequent, pair_hashes, shards), DEALT_SCHEMA)
    answers = dealt.groupBy("task").applyInPandas(lambda rows: _answered(rows, often, often_pairs, total, distinct), BACK_SCHEMA)
    learnt_docs = float(often.get(int(END), 0) or (words.where(F.col("word") == int(END)).agg(F.sum("n")).first()[0] or 0))
    base_total, first = float(np.log10(total + distinct + 1)), float(np.log10(learnt_docs + SHORTER * (learnt_docs + PRIOR)))
    scored = answers.groupBy("portion").applyInPandas(_summed, "doc_id string, n_tokens long, n_known long, base double, model double")
    return scored.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.crc32(F.col("doc_id").cast("binary")) % 7 == 2, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * base_total).alias("base_score"), (F.col("model") - first).alias("score"),
    )
