"""Lexical search, spelling variants and token IDs against plain versions."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cooccur.llm import lexical_search, spelling, word_tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans(lexical_search.UPPER, lexical_search.LOWER)


def plain_search(docs, items, top):
    """Every document scored for every item."""
    found = [(i, Counter(TERM.findall((t or "").translate(ASCII_LOWER)))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in found if c), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, counts in found:
            m = 25 + 75 * sum(counts.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in TERM.findall((text or "").translate(ASCII_LOWER)) if t in counts
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -minus) for rank, (minus, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 1 << 14])
def test_search_equals_scoring_all(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "ITEMS", block)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(150)] + ["É", "é", "AB", "ab", "naïve", "中文"]
    docs = [(i, " ".join(rng.choices(vocabulary[: rng.choice([5, 60, 156])], k=rng.randrange(1, 60)))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "--- ..."), (None, "w1 w2"), (7, docs[7][1]), (503, docs[9][1]), (504, "w3 " * 5000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 30)))) for i in range(20)]
    items += [(90, None), (91, "unseen"), (92, " ".join(vocabulary)), (93, "w1 w1 W1")]
    got = lexical_search.search(
        spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, word string, n int"),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, term string"), top=10,
    )
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 10)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 8))) for _ in range(300)}
    # Lengths around the one from which digests are used, and a very long word.
    for n in (62, 63, 64, 65, 66, 30_000):
        long = "".join(rng.choices("xyz", k=n))
        words |= {long, long[:-1], long[1:], "q" + long[1:], long[:9] + "q" + long[9:]}
    counts = {w: rng.choice([3, 4, 7, 9, 20, 50]) for w in words}
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got.keys() == counts.keys()
    forms = {}
    for w, n in counts.items():
        others = [o for o in counts if abs(len(o) - len(w)) < 2 and near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n, len(others), forms[w], forms[w] and counts[best])
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w].root == root


def test_words_lose_letters_by_checksum(spark):
    rng = random.Random(9)
    vocabulary = ["house", "Häuser", "École", "abcdefgh", "four", "x1yz", "ÀÖßÿé"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=40))) for i in range(200)] + [(900, None), (901, "")]
    counts = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(ASCII_LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = spelling.corpus_words(spark.createDataFrame(docs, "doc_id long, text string"), misspelt=97).collect()
    assert {r.word: r.n for r in got} == want and len(want) > 5
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


@pytest.mark.parametrize("most", [0, 50, word_tokens.WORDS])
def test_tokens_equal_those_of_whole_texts(spark, most):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(TOKENIZER)
    rng = random.Random(2)
    parts = ["word", "don't", " ", "  ", "\n", "\t", "\r\n", "\u3000", "\xa0", "\x1c", "\x85", "1234", "...", "\u4e2d\u6587", "\U0001f600", "\xe9",
             "\u0558", "\ufffd", "<|endoftext|>", "<|", "'s", "\xc9", "\u200b", "\U000323b0", "\x00", "\u2003", "\u205f"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(1500)] + [None, "", " ", "a" * 100_000, " " * 50_000 + "x", "a b " * 50_000]
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    got = {r.doc_id: r for r in word_tokens.decode_texts(word_tokens.encode_texts(docs, TOKENIZER, most), TOKENIZER).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].text == tokenizer.decode(ids, skip_special_tokens=False)


def test_any_token_ids_are_decoded(spark):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(TOKENIZER)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(0, 50257, 30).astype("<u4")) for i in range(300)]
    encoded = spark.createDataFrame([(i, bytearray(ids.tobytes())) for i, ids in rows] + [(900, None)], "doc_id long, ids binary")
    got = {r.doc_id: r.text for r in word_tokens.decode_texts(encoded, TOKENIZER).collect()}
    assert got == {i: tokenizer.decode(ids.tolist(), skip_special_tokens=False) for i, ids in rows} | {900: ""}
    assert word_tokens.encode_texts(encoded.selectExpr("doc_id", "'' AS text").limit(0), TOKENIZER).count() == 0
