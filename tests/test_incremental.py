import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from cooccur.operators import similarity as sim
from cooccur.operators.interactions import valid_interactions
from cooccur.plans import daily, window
from cooccur.plans.common import read_log
from tests.conftest import tables
from tests.oracle import spark_rows


def test_daily_chain_resumes(spark, scratch):
    import pytest

    from cooccur.plans import fs

    d = tables("sf0.001")
    want = spark_rows(window.read_log_to_neighbor_lists(spark, d))
    with pytest.raises(RuntimeError):
        daily.resumable_daily_chain(spark, d, out_dir=scratch, max_launches=1)
    root = scratch + "/2026-04-14"
    assert fs.is_done(spark, root + "/stage1") and not fs.is_done(spark, root + "/stage2")
    marker = fs.read_text_file(spark, root + "/stage1/_COMPLETE")
    assert spark_rows(daily.resumable_daily_chain(spark, d, out_dir=scratch, max_launches=2)) == want
    assert fs.read_text_file(spark, root + "/stage1/_COMPLETE") == marker


def test_daily_chain_result(spark, scratch):
    d = tables("sf0.001")
    want = spark_rows(window.read_log_to_neighbor_lists(spark, d))
    assert spark_rows(daily.resumable_daily_chain(spark, d, out_dir=scratch)) == want


def test_backfill_runs_equal_single_runs(spark, scratch):
    d = tables("sf0.001")
    out = daily.backfill_daily_similarity(spark, d, first="2026-04-12", out_dir=scratch)
    for day in ("2026-04-12", "2026-04-14"):
        one = out.where(F.col("as_of") == F.lit(dt.date.fromisoformat(day))).drop("as_of")
        assert spark_rows(one) == spark_rows(window.item_jaccard(spark, d, as_of=day))


def test_read_log_to_user_sets_exports(spark, scratch):
    from cooccur.sources import exports as ex

    d = tables("sf0.001")
    rows = daily.read_log_to_user_sets(spark, d, out_dir=scratch).collect()
    assert sorted(r.item_idx for r in rows) == list(range(len(rows)))
    assert all(r.users == sorted(set(r.users)) and r.n_users == len(r.users) for r in rows)
    folder = scratch + "/2026-04-14"
    for name in ("user_dict", "item_dict", "item_users"):
        parts = [f for f in os.listdir(f"{folder}/{name}") if f.startswith("part-")]
        assert len(parts) == 1
    items = {r.key: r.idx for r in ex.read_id_dictionary(spark.read.text(folder + "/item_dict")).collect()}
    users = {r.idx: r.key for r in ex.read_id_dictionary(spark.read.text(folder + "/user_dict")).collect()}
    assert sorted(users) == list(range(len(users)))
    sets = {r.item_idx: r.users for r in ex.read_item_users(spark.read.text(folder + "/item_users")).collect()}
    for r in rows:
        assert items[r.item_id] == r.item_idx
        assert sorted(users[u] for u in sets[r.item_idx]) == r.users


def test_dictionary_and_encoding_laws(spark):
    d = tables("sf0.01")
    dic_rows = window.build_id_dictionary(spark, d).collect()
    for kind in ("user", "item"):
        idx = sorted(r.idx for r in dic_rows if r.kind == kind)
        assert idx == list(range(len(idx)))
    ids = {(r.kind, r.id) for r in window.distinct_ids(spark, d).collect()}
    assert {(r.kind, r.key) for r in dic_rows} == ids
    enc = window.encode_interactions(spark, d)
    users = {r.idx: r.key for r in dic_rows if r.kind == "user"}
    items = {r.idx: r.key for r in dic_rows if r.kind == "item"}
    from collections import Counter

    decoded = Counter((r.ds, users[r.user_idx], items[r.item_idx]) for r in enc.collect())
    assert decoded == Counter(tuple(r) for r in window.valid_interactions(spark, d).collect())


def _log(spark, folder, source, first, last):
    """Another copy of a log with the days from ``first`` to ``last``."""
    log = spark.read.parquet(source + "/read_log.parquet").where(F.col("ds").between(first, last))
    log.write.parquet(folder + "/read_log.parquet")
    return folder


def test_backfill_returns_only_the_requested_dates(spark, scratch):
    d = tables("sf0.001")
    daily.backfill_daily_similarity(spark, d, first="2026-04-11", last="2026-04-12", out_dir=scratch)
    out = daily.backfill_daily_similarity(spark, d, first="2026-04-13", out_dir=scratch)
    assert {r.as_of.day for r in out.select("as_of").distinct().collect()} <= {13, 14}


def test_chain_does_not_read_a_half_written_stage(spark, scratch):
    d = tables("sf0.01")
    left = scratch + "/2026-04-14/stage1/item_users"
    os.makedirs(left)
    with open(left + "/part-99999", "w") as f:
        f.write("0\t1{]2\n")  # made up: what a stopped run might leave
    got = daily.resumable_daily_chain(spark, d, out_dir=scratch)
    assert spark_rows(got) == spark_rows(window.read_log_to_neighbor_lists(spark, d))
    assert not os.path.exists(left + "/part-99999")


def test_jobs_without_rejects_or_rows(spark, scratch):
    from cooccur.plans import exports
    from tests.helpers import lines_df, log_line

    lines_df(spark, [log_line("uid=1;gid=2")]).write.parquet(scratch + "/clean/read_log.parquet")
    for name, line in (("item_index_lines", "i_1\t0"), ("user_set_lines", "0\t1"), ("score_lines", "i_1\ti_2\t0.5")):
        spark.createDataFrame([(line,)], "value string").write.parquet(f"{scratch}/clean/{name}.parquet")
    assert window.reject_event_lines(spark, scratch + "/clean").count() == 0
    assert exports.reject_export_lines(spark, scratch + "/clean").count() == 0
    lines_df(spark, []).write.parquet(scratch + "/empty/read_log.parquet")
    assert window.eligible_item_count(spark, scratch + "/empty").first()[0] == 0


def test_changed_pairs_of_a_heavy_reader(spark):
    edges = [("u", f"b{i:02}", i % 7 == 0) for i in range(40)] + [("v", "b00", False), ("v", "b01", True), ("w", "b00", False), ("w", "b03", False)]
    got = sim.changed_co_occurrence(spark.createDataFrame(edges, "user_id string, item_id string, new boolean"), "new", chunk=5)
    want = Counter()
    for user in "uvw":
        own = [(i, new) for u, i, new in edges if u == user]
        want.update((a, b) for a, x in own for b, y in own if a < b and (x or y))
    assert {(r.item_a, r.item_b): r.n_both for r in got.collect()} == want
