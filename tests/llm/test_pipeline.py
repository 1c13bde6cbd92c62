"""The whole corpus pipeline on a small table with odd rows."""

import os
import random

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_documents_pass_all_stages(spark, scratch):
    pytest.importorskip("tokenizers")
    rng = random.Random(7)
    parts = {"xx": ["lo", "mi", "ra", "ne"], "yy": ["sch", "ung", "ein", "zu"]}

    def text(language, n=60):
        return " ".join("".join(rng.choices(parts[language], k=3)) for _ in range(n))

    rows = [(i, text(lang), lang, "ab"[i % 2]) for i in range(200) for lang in [["xx", "yy"][i % 2]]]
    long = text("xx", 200)
    # Copies, a near copy, a text in no known language, and missing values.
    rows += [(300, rows[4][1], "xx", "a"), (301, rows[4][1].replace(" ", "\n"), None, None), (302, long, "xx", "b"), (303, long + " lolomi", "xx", "b"),
             (304, "今天天气很好，我们一起去公园散步，然后回家吃饭。" * 3, None, "a"), (305, None, None, None), (306, "", "xx", "a")]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, lang string, source string, _id long, size string")
    table.write.parquet(scratch + "/documents.parquet")
    got = corpus_pipeline.run(spark, scratch).toPandas()
    ids = set(got.doc_id)
    assert ids.isdisjoint({300, 301, 303, 304}) and len(ids & set(range(200))) > 150
    pieces = got.groupby("sequence_id").length.sum()
    assert (pieces <= 1024).all() and got.length.sum() > 0.8 * 1024 * (len(pieces) - 8 * 4)
    assert all(len(i) == 4 * n for i, n in zip(got.ids, got.length))


def test_an_empty_table_gives_no_sequences(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(scratch + "/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
