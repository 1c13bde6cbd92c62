import datetime as dt

from pyspark.sql import functions as F

from cooccur.operators import interactions as inter
from cooccur.sources import catalog as cat
from cooccur.sources import read_log as rl
from tests.helpers import lines_df, log_line

# Event cases: params, field count, expected (user_id, item_id) or None.
CASES = [
    ("uid=7;gid=42", 23, ("7", "i_42")),
    ("uid=-1;appudid=d9;gid=42", 23, ("d9", "i_42")),
    ("uid=0;appudid=-1;gid=42", 23, None),
    ("uid=7;gid=0", 23, None),
    ("uid=7;gid=42", 22, None),
    ("uid=7;gid=42", 24, ("7", "i_42")),
    ("uid=7;uid=8;gid=42", 23, ("8", "i_42")),
    ("\tuid =7;gid=42=x", 23, ("7", "i_42")),
    ("uid;appudid=d9;gid=42", 23, ("d9", "i_42")),
    ("uid= 0;gid=42", 23, (" 0", "i_42")),
    ("uid=7;gid=42;os=ios;server_time=X", 23, ("7", "i_42")),
    ("", 23, None),
    ("uid=00;gid= 1000123", 23, ("00", "i_ 1000123")),
    ("uid=;appudid=DEV9;gid=42", 23, ("DEV9", "i_42")),
]


def test_interaction_cases(spark):
    rows = [(log_line(p, n), dt.date(2024, 1, 30)) for p, n, _ in CASES]
    got = inter.valid_interactions(lines_df(spark, rows)).collect()
    want = [e for _, _, e in CASES if e is not None]
    assert sorted((r.user_id, r.item_id) for r in got) == sorted(want)


def test_reject_reasons_partition_every_line(spark):
    rows = [(log_line(p, n), dt.date(2024, 1, 30)) for p, n, _ in CASES]
    df = lines_df(spark, rows)
    rejected = inter.reject_event_lines(df).collect()
    reasons = sorted(r.reason for r in rejected)
    assert reasons == ["no_item", "no_user", "no_user", "short_line"]
    assert len(rejected) + inter.valid_interactions(df).count() == len(rows)


def test_params_map_rules(spark):
    df = lines_df(spark, [log_line("uid=7;uid=8;\tk =v=x;bare;os=ios"), log_line("")])
    ev = rl.expand_event_params(rl.parse_event_log(df)).select("params").collect()
    assert ev[0].params == {"uid": "8", "k": "v", "bare": "", "os": "ios"}
    assert ev[1].params == {"": ""}


def test_select_event_fields_precedence(spark):
    line = log_line("uid=7;os=ios;type=;server_time=X", header={"os": "android", "type": "read"})
    df = rl.parse_event_log(lines_df(spark, [line]))
    row = rl.select_event_fields(df, ["uid", " os ", "type", "server_time", "missing", "phone_city"]).first()
    assert row.uid == "7"
    assert row.os == "ios"
    assert row.type == ""
    assert row.server_time == "T"
    assert row.missing == ""
    assert row.phone_city == "h16"


def test_parse_keeps_fields_exactly(spark):
    line = log_line("uid=7", header={"os": " iOS ", "phone_city": "Zürich"})
    row = rl.parse_event_log(lines_df(spark, [line, log_line("uid=7", 22)])).collect()
    assert len(row) == 1
    assert row[0].os == " iOS " and row[0].phone_city == "Zürich" and row[0].raw_params == "uid\x037"


def test_window_bounds(spark):
    days = [dt.date(2024, 1, 28), dt.date(2024, 1, 29), dt.date(2024, 1, 30)]
    df = lines_df(spark, [(log_line("uid=1;gid=2"), d) for d in days])
    got = sorted(r.ds for r in rl.scan_daily_window(df, "2024-01-30", 2).collect())
    assert got == days[1:]
    assert rl.scan_daily_window(df, "2024-01-30", 0).count() == 0
    assert rl.scan_daily_window(df, "2024-01-30", -3).count() == 0


def test_window_filter_reaches_scan(spark, scratch):
    df = lines_df(spark, [(log_line("uid=1;gid=2"), dt.date(2024, 1, d)) for d in (1, 2, 3)])
    df.write.mode("overwrite").partitionBy("ds").parquet(scratch + "/log")
    plan = rl.scan_daily_window(spark.read.parquet(scratch + "/log"), "2024-01-03", 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ds" in plan


def test_list_event_keys(spark):
    df = rl.parse_event_log(lines_df(spark, [log_line("uid=1;os=x;;k=1"), log_line("k=2;k=3")]))
    got = {r.key: r.n_lines for r in rl.list_event_keys(df).collect()}
    assert got["os"] == 2 and got["server_time"] == 2
    assert got["uid"] == 1 and got[""] == 1 and got["k"] == 2


# Catalog cases with a tab written as '→'.
CATALOG = [
    ("g1→name→A→cat→B", {"name": "A", "cat": "B"}),
    ("g2→ name → A →name2", {"name": " A "}),
    ("g3→k→1→k→2", {"k": "2"}),
    ("g4", {}),
    ("g5→k→", {"k": ""}),
    ("g6→name→a\\nb\r", {"name": "a\\nb\r"}),
]


def test_catalog_cases(spark):
    df = spark.createDataFrame([(line.replace("→", "\t"),) for line, _ in CATALOG], "value string")
    got = {r.item_id: r.attrs for r in cat.parse_item_catalog(df).collect()}
    assert got == {line.split("→")[0]: attrs for line, attrs in CATALOG}


def test_catalog_projection_and_titles(spark):
    lines = ["7\tname\t B \tauthor\tX", "7\tname\tA", "8\tauthor\tY", "9\tname\t"]
    df = cat.parse_item_catalog(spark.createDataFrame([(x,) for x in lines], "value string"))
    sel = cat.select_item_attributes(df, ["name", " author"]).collect()
    assert sel[0]["name"] == " B " and sel[0][" author"] == ""
    titles = {r.item_id: r.name for r in cat.item_titles(df).collect()}
    assert titles == {"i_7": " B "}
    keys = sorted((r.item_id, r.key) for r in cat.list_item_keys(df).collect())
    assert keys == [("7", "author"), ("7", "name"), ("8", "author"), ("9", "name")]


def test_catalog_lines_are_split_once_whatever_is_asked_of_them(spark):
    df = cat.parse_item_catalog(spark.createDataFrame([("7\tname\tA\tcategory\tB",)], "value string"))
    for report in (cat.item_titles(df), cat.item_genres(df), cat.select_item_attributes(df, ["category"]).where("category != ''")):
        assert report._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_control_trim_matches_rule(spark):
    from cooccur.functions.text import control_trim

    s = "\x00\t a b \x1f\x20"
    assert spark.range(1).select(control_trim(F.lit(s)).alias("t")).first().t == "a b"


def test_strict_window_and_set_columns(spark):
    import pytest

    from cooccur.functions.sets import with_set_jaccard

    df = lines_df(spark, [(log_line("uid=1;gid=2"), dt.date(2024, 1, d)) for d in (1, 3)])
    with pytest.raises(ValueError):
        rl.scan_daily_window(df, "2024-01-03", 3, strict=True)
    assert rl.scan_daily_window(df, "2024-01-03", 1, strict=True).count() == 1
    pairs = spark.createDataFrame([(["a", "b"], ["b", "c"]), ([], [])], "a array<string>, b array<string>")
    got = [(r.n_both, r.n_union, r.jaccard) for r in with_set_jaccard(pairs, "a", "b").collect()]
    assert got == [(1, 3, 1 / 3), (0, 0, 0.0)]


def test_run_date_from_partition_folders(spark, scratch):
    from cooccur.plans import window
    from cooccur.plans.common import newest_partition_day

    rows = [(log_line("uid=1;gid=2"), dt.date(2024, 1, d)) for d in (1, 2, 5)]
    lines_df(spark, rows).write.partitionBy("ds").parquet(scratch + "/read_log.parquet")
    assert newest_partition_day(spark, scratch + "/read_log.parquet") == dt.date(2024, 1, 5)
    got = window.valid_interactions(spark, scratch, days=4).collect()
    assert sorted(r.ds for r in got) == [dt.date(2024, 1, 2), dt.date(2024, 1, 5)]


def test_a_key_that_ends_in_a_line_separator_is_another_key(spark):
    events = spark.createDataFrame([("uid\x03123\x02uid\u0085",)], "raw string")
    assert events.select(rl.param_text("raw", "uid")).first()[0] == "123"


def test_neighbour_lists_refuse_line_breaks(spark):
    import pytest

    from cooccur.sources import exports as ex

    lists = spark.createDataFrame([("i_1\r", [("i_2", 0.5)])], "item_id string, neighbors array<struct<item_id:string,jaccard:double>>")
    with pytest.raises(Exception, match="separator"):
        ex.neighbor_list_lines(lists).collect()


def test_parameter_search_agrees_with_the_full_rule(spark):
    # Made-up parameter texts with repeated, padded, bare and missing keys.
    texts = [
        "uid=1;gid=2", "gid=2;uid=1;uid=3", "uid=1;uid", "uid;uid=1", " uid=1", "uid =1;gid=2", "uid=5;\tuid\n=1", "uid=1;uid ", "xuid=1;uidx=2",
        "uid=1=2;gid==3", "uid= 1 ;gid=2", "", "uid", "uid=", "=uid;gid=uid", "gid=uid;uid", "a=b c;uid=é 1", ";;uid=1;", None,
    ]
    raw = spark.createDataFrame([(t and t.replace("=", "\x03").replace(";", "\x02"),) for t in texts], "p string")
    got = rl.with_param_texts(raw, {"uid": "u", "gid": "g"}, "p")
    want = raw.select("p", rl.param_text("p", "uid").alias("u"), rl.param_text("p", "gid").alias("g"))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
