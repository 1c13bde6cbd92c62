"""The corpus operators against brute force, round trips and held-out text."""

import base64
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cooccur.llm import (
    chat, embedding_dedup, exact_dedup, language, lm_scoring, minhash_dedup, mixing, ngram_trie, packing, personal_data, sharding,
)

DOC = "doc_id long, text string, lang string, source string, kept string, size long"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, nulls, a long and empty ones;
    two columns have names that operators use themselves."""
    rng = random.Random(4)
    texts = [words(rng, rng.randrange(1, 300)) for _ in range(60)]
    long = words(rng, 9000)
    texts += [texts[3], texts[3].replace(" ", " \n", 2), None, None, "", " ", long, long, long + " end", "a  b", "a b"]
    base = words(rng, 200).split(" ")
    for i in range(25):
        copy = list(base)
        copy[i * 7] = f"changed{i}"
        texts.append(" ".join(copy))
    return [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i * i % 3], "x", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC)


def test_exact_groups(docs, rows):
    norm = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    for block in (50, 1024):
        got = exact_dedup.exact_duplicates(docs, block_chars=block).collect()
        assert len(got) == len(rows)
        for r in got:
            same = [i for i, t in norm.items() if t == norm[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), min(same) == r.doc_id)


def test_blocks_with_equal_fingerprints_stay_apart(docs, monkeypatch):
    usual = exact_dedup.fingerprint
    monkeypatch.setattr(exact_dedup, "fingerprint", lambda block, seed: usual(F.substring(block, 1, 2) if seed == 0 else block, seed))
    got = exact_dedup.exact_duplicates(docs, block_chars=50).toPandas()
    assert (got.groupby("keep_id").text_sha256.nunique() == 1).all() and got.keep_id.nunique() == got.text_sha256.nunique()


def test_exact_copies_are_dropped_and_repeated_keys_told_apart(spark):
    table = [(1, "a b"), (1, "a  b"), (2, "a\nb"), (2, "c"), (None, "d"), (None, "d"), (3, None), (4, ""), (None, "c")]
    got = exact_dedup.drop_exact_duplicates(spark.createDataFrame([(*r, 5) for r in table], "doc_id long, text string, _row int"))
    assert got.columns == ["doc_id", "text", "_row"]
    left = [(r.doc_id, " ".join((r.text or "").split())) for r in got.collect()]
    assert sorted(left, key=str) == [(1, "a b"), (2, "c"), (3, ""), (None, "d")]


def test_dropping_copies_leaves_the_texts_in_place(spark):
    table = [(i, f"text {i % 3000}") for i in range(6000)]
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        got = exact_dedup.drop_exact_duplicates(spark.createDataFrame(table, "doc_id long, text string"))
        assert sorted(r.doc_id for r in got.collect()) == list(range(3000))
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_shards_have_equal_counts_and_the_curve_has_no_jumps(spark, docs, rows):
    got = sharding.hilbert_shards(docs, shards=8).collect()
    by = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(v == list(range(len(v))) for v in by.values())
    cells = [r[:3] for r in sharding.hilbert_cells(spark, 3, 2).orderBy("curve").collect()]
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    table = [(i, words(rng, rng.randrange(20, 60)), None, "abcd"[i % 4], "", 0) for i in range(1200)]
    got = mixing.mix_sources(spark.createDataFrame(table, DOC)).toPandas()
    taken = (got["size"] * got.copies).groupby(got.source).sum()
    target = got.groupby("source").target.first()
    assert abs(target.sum() - got["size"].sum()) < 1e-3 and (abs(taken / target - 1) < 0.02).all()
    assert target["a"] / target["b"] == pytest.approx(2.5) and got.copies.max() <= 3


def test_mixed_rows_keep_their_columns(spark):
    rng = random.Random(2)
    table = [(i, words(rng, 10), "abc"[i % 3] if i % 4 else None, i, "x") for i in range(200)] + [(900, None, "a", 1, "x"), (901, "", None, 1, "x")]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string, _id long, copies string")
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns
    assert Counter(map(tuple, got.collect())) == Counter({t: copies[t[0]] for t in table if copies[t[0]]})


def groups_of(texts, percent=85):
    """The smallest ID that every text reaches by links, from all pairs."""
    sets = {i: set(minhash_dedup.shingles(t or "", 5).tolist()) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b]) if a < b and group[a] != group[b] else 0
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return sets, group


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets, group = groups_of([r[:2] for r in rows])
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.n_shingles == len(sets[i]) for i, r in got.items())


def test_a_large_group_around_the_limit(spark, monkeypatch):
    """Copies of one text that are 75 to 90 percent similar to each other, more
    than are compared in one piece."""
    monkeypatch.setattr(minhash_dedup, "CHUNK", 60)
    rng = random.Random(12)
    base = words(rng, 300).split(" ")
    texts = []
    for i in range(250):
        copy = list(base)
        for at in rng.sample(range(300), rng.choice([3, 4, 5, 6])):
            copy[at] = f"changed{i}x{at}"
        texts.append((i, " ".join(copy)))
    _, group = groups_of(texts)
    got = minhash_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == group and 20 < len(set(group.values())) < 240


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 500)] + 0.1 * rng.normal(size=(500, 24))
    table = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    table += [(500, None, 0), (501, [0.0] * 24, 0), (502, [None] * 24, 0), (503, [float("nan")] * 24, 0), (504, vectors[0].tolist(), None),
              (505, vectors[0].tolist(), 0), (506, [1.0], 0), (507, [], 0)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}
    used = np.vstack([vectors, vectors[:1]])
    unit = used / np.linalg.norm(used, axis=1, keepdims=True)
    label = np.r_[np.arange(500) % 2, 0]
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    wanted = np.r_[close.sum(1) - 1]
    found = np.array([got[i].n_links for i in [*range(500), 505]])
    assert (found <= wanted).all() and found.sum() >= 0.99 * wanted.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in (500, 501, 502, 503, 504, 506, 507))


def test_sequences_hold_every_token_once(docs, rows):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(TOKENIZER)
    got = packing.packed_documents(docs, TOKENIZER, window=256).toPandas()
    for i, text, *_ in rows:
        pieces = got[got.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 256


def test_token_ids_stay_out_of_placing(spark, capsys):
    # Whole batches of IDs, sent to Python and back, filled the memory of executors.
    pieces = spark.range(1000).selectExpr("id AS doc_id", "0L AS start", "id % 64 + 1 AS length", "repeat('x', 4096) AS ids")
    placed = packing.pack(pieces, window=64)
    placed.explain()
    (step,) = [line for line in capsys.readouterr().out.splitlines() if "place(" in line and "Python" in line]
    assert "ArrowEvalPython" in step and "place(length" in step
    sums = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sums.where("n <> end OR n > 64").count() == 0
    assert placed.agg(F.sum("length")).first()[0] == pieces.agg(F.sum("length")).first()[0]


def test_very_long_white_space_is_encoded():
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(TOKENIZER)
    encoder = packing.Encoder(TOKENIZER)
    for text in ("a" + " " * 1_200_000 + "b", "a b" + "\n" * 1_200_000 + "c d"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_tightest_window_is_found():
    rng, open_windows, rooms = random.Random(0), packing.OpenWindows(64), {}
    for i in range(2000):
        length = rng.randrange(1, 65)
        fits = [r for r in rooms.values() if r >= length]
        found = open_windows.take(length)
        assert (found is None) == (not fits) and (found is None or found[1] == min(fits))
        window, room = found or (i, 64)
        rooms.pop(window, None)
        if room > length:
            rooms[window] = room - length
        open_windows.add(window, room - length)


def test_conversations_come_back_from_transcripts(spark):
    odd = ["<|end|>\n", "\\<|", "\\", "a\\|b", "<|turn|>user<|text|>x<|end|>\n", "", "<\\|"]  # made up to look like control strings
    turns = [("user" if i % 2 else "assistant", t) for i, t in enumerate(odd)]
    text, spans = chat.render(turns)
    assert chat.read_back(text) == turns
    assert [chat.unescaped(text[a:b]) for a, b in zip(spans[::2], spans[1::2])] == odd[::2]
    events = [(1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "he"), (1, 3, 1, "delta", None, "y"), (1, 4, 2, "start", "assistant", None),
              (1, 5, 2, "delta", None, "no"), (1, 6, 2, "regenerate", None, None), (1, 7, 2, "delta", None, "yes"), (1, 8, 1, "edit", None, "hi")]
    log = spark.createDataFrame(events[::-1], "conv_id long, seq long, message long, kind string, role string, text string")
    assert chat.read_back(chat.format_conversations(log).first().transcript) == [("user", "hi"), ("assistant", "yes")]


def test_personal_data_and_a_revealing_name(spark):
    # Made-up people and addresses.
    texts = [f"filler{i} words here then Wilhelmina writes from wil@mail.example.com on {i} days" for i in range(6)]
    texts += ["card 4111 1111 1111 1111 and 4111 1111 1111 1112, ip 1.2.3.4 and 1.2.3.999, call +1 (555) 123-4567", None, "", "9" * 30000]
    texts += [f"plain words here then nothing on {i} days" for i in range(200)]
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(s.kind, s.value) for s in got[6]["items"]] == [("card", "4111 1111 1111 1111"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 123-4567")]
    assert all("wilhelmina" in [t.value for t in got[i].terms] for i in range(6)) and all(not got[i].terms for i in range(7, 210))
    assert all(texts[i][t.start : t.end].lower() == t.value for i in range(6) for t in got[i].terms)


def test_revealing_words_count_by_different_texts(spark):
    # Made-up people and addresses: a long footer shared by all, and copies.
    footer = " the same long closing line stands under each of them " * 2
    texts = [f"Topic{i}x" + footer + "Wilhelmina wil@mail.example.com" + footer for i in range(5)]
    texts += [f"Bernadette ben@mail.example.com topic{i}" for i in range(3) for _ in range(20)]
    texts += [f"plain words {'abcdefghij'[i % 10]}{i}" for i in range(200)]
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all("wilhelmina" in [t.value for t in got[i].terms] for i in range(5))
    assert all("bernadette" in [t.value for t in got[i].terms] for i in range(5, 65))


def test_short_first_and_distant_names_are_found_and_replaced(spark):
    # Made-up people and addresses.
    texts = ["Ann: x1@mail.example.com" + " plain words" * 20 + " 李明" for _ in range(4)]
    texts = [f"{t} {i}" for i, t in enumerate(texts)] + [f"plain words {i}" for i in range(200)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.personal_data(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert all([t.value for t in got[i].terms] == ["ann", "李明"] and texts[i][: got[i].terms[0].end] == "Ann" for i in range(4))
    clean = {r.doc_id: r.text for r in personal_data.sanitized(docs, found).collect()}
    assert clean[0] == "[term]: [email]" + " plain words" * 20 + " [term] 0" and clean[9] == texts[9] and clean[204] is None
    assert personal_data.sanitized(docs, found, remove=True).where("doc_id = 1").first().text == ": " + " plain words" * 20 + "  1"


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    parts = {"xx": ["lo", "mi", "ra", "ne"], "yy": ["sch", "ung", "ein", "zu"]}
    table = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(40)), k) for i in range(200) for k in [["xx", "yy"][i % 2]]]
    model = language.fit(spark.createDataFrame([(t, k) for _, t, k in table[:100]], "text string, language string"))
    evidence = spark.createDataFrame([(i, t, "xx", None, None, None) for i, t, _ in table[100:]] + [(999, None, None, None, None, "h")],
                                     "id long, text string, declared string, suffix string, domain string, host string")
    got = {r.id: r.language for r in language.identify(evidence, model).collect()}
    assert all(got[i] == k for i, _, k in table[100:]) and 999 in got


def test_texts_in_no_known_language_are_rejected(spark):
    rng = random.Random(5)
    parts = {"xx": ["lo", "mi", "ra", "ne"], "yy": ["sch", "ung", "ein", "zu"]}
    table = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(40)), k, "s") for i in range(200) for k in [["xx", "yy"][i % 2]]]
    # Made-up texts in other languages and in none.
    others = ["今天天气很好，我们一起去公园散步，然后回家吃饭。", "Сегодня хорошая погода, и мы пошли гулять в парк.",
              base64.b64encode(rng.randbytes(300)).decode(), " ".join(str(rng.randrange(10**6)) for _ in range(50))]
    clean = spark.createDataFrame(table, "doc_id long, text string, lang string, source string")
    mixed = clean.union(spark.createDataFrame([(1000 + i, t, None, "s") for i, t in enumerate(others)], clean.schema))
    assert sorted(r.doc_id for r in language.identified_documents(mixed).collect()) == list(range(200))
    model = language.fit(clean.select("text", F.col("lang").alias("language")))
    pages = spark.createDataFrame([(i, "http://a.example/xx/", f'<html lang="xx">{t}</html>') for i, t in enumerate([*others, table[0][1]])],
                                  "page_id long, url string, html string")
    got = {r.id: (r.language, r.accepted) for r in language.identify(language.page_evidence(pages), model).collect()}
    assert got == {i: (language.UNKNOWN, False) for i in range(4)} | {4: ("xx", True)}


def test_compact_sequences():
    rng = np.random.default_rng(1)
    for n, top in ((1, 5), (10, 100), (1000, 2**40), (5000, 6000), (3000, 2**52)):
        values = np.unique(rng.integers(0, top, n, dtype=np.uint64))
        arrays, low_bits = ngram_trie.EliasFano.arrays(values)
        held = ngram_trie.EliasFano(*arrays, low_bits, len(values))
        asked = np.r_[values, rng.integers(0, top, 500, dtype=np.uint64), np.uint64(top + 5)]
        assert (held[np.arange(len(values))] == values).all() and (held.find(asked) == np.searchsorted(values, asked)).all()


def test_held_out_texts_score_better_than_single_words(spark):
    rng = random.Random(6)
    follows = {f"w{i}": [f"w{rng.randrange(50)}" for _ in range(3)] for i in range(50)}
    table = []
    for i in range(400):
        text = ["w1"]
        for _ in range(60):
            text.append(rng.choice(follows[text[-1]]))
        table.append((i, " ".join(text)))
    table += [(400, None), (401, "never seen before")]
    got = lm_scoring.score_texts(spark.createDataFrame(table, "doc_id long, text string"), tokens_per_task=5000).toPandas()
    held = got[got.held_out]
    assert len(got) == 402 and held.score.sum() > 0.8 * held.base_score.sum() > held.base_score.sum()
    assert got.set_index("doc_id").loc[400, ["n_tokens", "n_known"]].tolist() == [1, 1]


def test_language_model_equals_counted_words(spark):
    rng = random.Random(8)
    # "of the" is frequent enough to be spread over tasks.
    table = [(i, " ".join(rng.choice(["of the", "of", "a", "B", f"w{int(rng.paretovariate(0.7))}"]) for _ in range(rng.randrange(90)))) for i in range(300)]
    table += [(300, None), (301, ""), (302, "of  the\nnever seen"), (303, table[5][1]), (303, table[5][1])]
    tokens = [(i, ["<", "<", *(t or "").lower().split(), ">"]) for i, t in table]
    seen = Counter()
    for i, t in tokens:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            seen.update(tuple(t[j - n + 1 : j + 1]) for j in range(2, len(t)) for n in (1, 2, 3))
            seen.update([("<",), ("<", "<")])
    words = {k[0]: n for k, n in seen.items() if len(k) == 1 and k != ("<",)}
    total, k, m = sum(words.values()), lm_scoring.SHORTER, lm_scoring.PRIOR

    def log(t, j):
        alone = (words[t[j]] - 0.75 if t[j] in words else 0.75 * len(words)) / total
        above = seen[tuple(t[j - 2 : j + 1])] + k * (seen[tuple(t[j - 1 : j + 1])] + m * alone)
        return math.log10(above / (seen[tuple(t[j - 2 : j])] + k * (seen[(t[j - 1],)] + m)))

    want = sorted((i, len(t) - 2, sum(log(t, j) for j in range(2, len(t)))) for i, t in tokens)
    for tokens_per_task in (500, 10**6):
        got = lm_scoring.score_texts(spark.createDataFrame(table, "doc_id long, text string"), tokens_per_task)
        rows = sorted((r.doc_id, r.n_tokens, r.score) for r in got.collect())
        assert [r[:2] for r in rows] == [r[:2] for r in want]
        assert all(abs(a[2] - b[2]) < 2e-4 * a[1] for a, b in zip(rows, want))


def test_trie_finds_every_sequence_it_holds():
    rng = np.random.default_rng(4)
    words = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64))
    levels, above = [], len(words)
    for n in (2000, 9000):
        keys = np.unique(rng.integers(0, above, n).astype(np.uint64) << np.uint64(32) | rng.choice([0, 1, 7, 2**32 - 1, *range(50, 90)], n).astype(np.uint64))
        levels.append(((keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), -rng.random(len(keys))))
        above = len(keys)
    trie = ngram_trie.NgramTrie(words, -rng.random(len(words)), levels)
    assert trie.words(np.r_[words, np.uint64(2**63 + 5)]).tolist() == [*range(len(words)), -1]
    for level, (parent, before, logs) in enumerate(levels):
        held = {(int(p), int(b)): i for i, (p, b) in enumerate(zip(parent, before))}
        asked = [(p, b) for p in range(-1, int(parent.max()) + 1) for b in (0, 1, 2, 7, 60, 2**32 - 1)]
        got = trie.children(level, np.array([p for p, _ in asked]), np.array([b for _, b in asked], np.uint32))
        assert got.tolist() == [held.get(a, -1) for a in asked]
        assert np.abs(trie.log10(level + 1, np.arange(len(logs)), np.zeros(len(logs))) - logs).max() < 1e-4


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert sharding.hilbert_shards(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert minhash_dedup.near_duplicates(none).count() == 0
    assert packing.packed_documents(none, TOKENIZER).count() == 0
    assert personal_data.personal_data(none).count() == 0
    assert language.identified_documents(none).count() == 0
    assert lm_scoring.score_texts(none).count() == 0
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
