"""The columns that reports derive from the operators, against plain Python."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from cooccur.llm import queries

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def texts():
    """Invented texts; the addresses, numbers and cards in some of them are
    made up for the test."""
    rng = random.Random(11)
    parts = ["ana@mail.example", "x@y", "10.0.0.255", "10.0.0.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-567", "+1 22", "😀", "süß", "\n", "  "]
    found = [" ".join(rng.choice(parts) if rng.random() < 0.3 else f"w{rng.randrange(90)}" for _ in range(40)) for _ in range(240)]
    return dict(enumerate([*found, None, "", "😀 ana@mail.example", " ".join(f"long{i}" for i in range(3000))]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Source "a" has few texts, so its target stops at three times its size."""
    path = str(tmp_path_factory.mktemp("reports"))
    rows = [(i, t, "a" if i % 20 == 0 else [None, "b", "c"][i % 3], [None, "en"][i % 2], "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _id string").write.parquet(path + "/documents.parquet")
    return path


def test_personal_data_digests(spark, folder, texts):
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "") if valid(kind, m[0])]
        written = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert got[i].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest(), text
        assert set(written) <= set(got[i].spans.split(","))
        assert [got[i][f"n_{k}"] for k in FORMS] == [sum(s[2] == k for s in spans) for k in FORMS]


def test_shard_checksums(spark, folder, texts):
    got = {r.doc_id: (r["size"], r.text_crc32) for r in queries.curve_ordered_shards(spark, folder).collect()}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    assert got == {i: (len(b) + 1, zlib.crc32(b)) for i, b in raw.items()}


def test_packed_checksums(spark, folder, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    got = queries.packed_sequences(spark, folder, path).toPandas()
    for i, pieces in got.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert pieces.length.sum() == len(ids) and (pieces.doc_tokens == len(ids)).all()
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    assert set(got.doc_id) == texts.keys()


def test_taken_words_stop_at_three_times_a_source(spark, folder, texts):
    got = queries.source_mixture(spark, folder).toPandas()
    assert dict(zip(got.doc_id, got["size"])) == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    by = got.fillna({"source": "~"}).groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    capped, rest = 3 * by["size"]["a"], by["size"].sum() - 3 * by["size"]["a"]
    # Weights are 5, 2, 1 and again 5, for the missing source.
    expected = {"a": capped, "b": rest * 2 / 8, "c": rest / 8, "~": rest * 5 / 8}
    assert by.target.to_dict() == pytest.approx(expected)
    assert by.taken["a"] == capped and (got.taken <= 3 * got["size"]).all()
