import pytest
from pyspark.sql import functions as F

from cooccur.sources import exports as ex

T = "\t"


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_reader_cases(spark):
    users = ex.read_item_users(lines(spark, [f"0{T}3{{]3{{]7", f"1{T}3{{]7{{]{T}x", "0", f"0{T}", ""])).collect()
    assert [(r.item_idx, r.users) for r in users] == [(0, [3, 7]), (1, [3, 7])]
    d = ex.read_id_dictionary(lines(spark, [f"i_1{T}0", f"i_1{T}0{T}", "i_1", f"i_1{T}0{T}x", ""])).collect()
    assert [(r.key, r.idx) for r in d] == [("i_1", 0), ("i_1", 0)]
    s = ex.read_similarity(lines(spark, [f"a{T}b{T}5.0E-4", "", f"a{T}b{T}", f"a{T}b{T}0.5{T}x"])).collect()
    assert [(r.item_a, r.item_b, r.jaccard) for r in s] == [("a", "b", 0.0005)]


def test_rejects_complement_readers(spark):
    vals = [f"i_1{T}0", f"i_1{T}0{T}", "i_1", f"i_1{T}0{T}x", "", f"{T}{T}"]
    df = lines(spark, vals)
    rej = ex.reject_export_lines(df, "item_index_lines").collect()
    assert sorted(r.reason for r in rej) == ["blank", "too_few_fields", "too_few_fields", "too_many_fields"]
    assert len(rej) + ex.read_id_dictionary(df).count() == len(vals)
    sets = lines(spark, [f"0{T}1{T}x{T}y", "0", ""])
    assert sorted(r.reason for r in ex.reject_export_lines(sets, "user_set_lines").collect()) == ["blank", "too_few_fields"]


def test_score_text_layout(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 0.5, 1 / 3, 5e-4, 0.001, 1e7, 0.025)], "d double")
    got = [r.s for r in df.select(ex.score_text("d").alias("s")).collect()]
    assert got == ["1.0", "0.5", "0.3333333333333333", "5.0E-4", "0.001", "1.0E7", "0.025"]


def test_round_trips(spark, scratch):
    sims = spark.createDataFrame([("a", "b", 5e-4), ("b", "a", 1 / 3), ("a", "a", 1.0)], "item_a string, item_b string, jaccard double")
    ex.write_lines(ex.similarity_lines(sims), scratch + "/s")
    back = ex.read_similarity(spark.read.text(scratch + "/s"))
    assert sorted(back.collect()) == sorted(sims.collect())
    d = spark.createDataFrame([("u 1", 0), ("ü2", 1)], "key string, idx bigint")
    ex.write_lines(ex.id_dictionary_lines(d), scratch + "/d", single_file=True)
    assert sorted(ex.read_id_dictionary(spark.read.text(scratch + "/d")).collect()) == sorted(d.collect())
    sets = spark.createDataFrame([(0, [7, 3]), (1, [5])], "item_idx bigint, users array<bigint>")
    ex.write_lines(ex.item_users_lines(sets), scratch + "/u")
    back = sorted((r.item_idx, r.users) for r in ex.read_item_users(spark.read.text(scratch + "/u")).collect())
    assert back == [(0, [3, 7]), (1, [5])]


def test_writers_refuse_separators(spark, scratch):
    bad = spark.createDataFrame([("a\tb", 0)], "key string, idx bigint")
    with pytest.raises(Exception):
        ex.write_lines(ex.id_dictionary_lines(bad), scratch + "/bad")
    bad2 = spark.createDataFrame([("a\nb", "c", 0.5)], "item_a string, item_b string, jaccard double")
    with pytest.raises(Exception):
        ex.similarity_lines(bad2).collect()


def test_list_line_layout(spark):
    lists = spark.createDataFrame(
        [("i_1", [("i_1", 0.5), ("i_1", 1.0), ("i_2", 0.5)])],
        "item_id string, neighbors array<struct<item_id:string,jaccard:double>>",
    )
    assert ex.neighbor_list_lines(lists).first().value == "(i_1,i_1|0.5{]i_1|1.0{]i_2|0.5)"
    assert lists.select(F.size("neighbors")).first()[0] == 3
