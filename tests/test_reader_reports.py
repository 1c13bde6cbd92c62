"""Reports on readers: against SQL, and on small cases worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cooccur.operators import evaluation, reading_order, segments, set_join, similarity
from cooccur.plans import readers, window
from tests.conftest import data_root
from tests.helpers import lines_df, log_line
from tests.oracle import assert_same, duck

JOBS = [
    "next_book_transitions", "link_guest_reads", "region_genre_report", "evaluate_recommendations", "score_genre_audiences", "similar_readers",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_report_matches_sql(spark, scale, name):
    d = os.path.join(data_root(), scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    assert_same(getattr(readers, name)(spark, d), duck(d), getattr(readers, name.upper() + "_SQL"))


def test_shelf_reads_match_sql(spark):
    """Means are compared to nine digits: their order of summation is free."""
    for scale in ("sf0.001", "odd", "sf0.01"):
        d = os.path.join(data_root(), scale)
        rows = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in readers.reads_from_shelf(spark, d).collect()]
        want = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in duck(d).execute(readers.READS_FROM_SHELF_SQL).fetchall()]
        assert sorted(rows, key=str) == sorted(want, key=str)


def test_reads_before_at_and_after_an_add(spark):
    reads = [("u", "b", t) for t in ("2026-01-01 00:00:00", "2026-01-02 00:00:00", "2026-01-02 12:00:00", "2026-02-30 00:00:00", "")]
    reads += [("v", "b", "2026-01-01 00:00:00"), ("w", "b", "2026-01-01 00:00:00")]
    adds = [("u", "b", dt.datetime(2026, 1, 2)), ("u", "b", dt.datetime(2026, 1, 2)), ("w", "b", None), ("w", "c", dt.datetime(2025, 1, 1))]
    got = reading_order.reads_from_shelf(
        spark.createDataFrame(reads, "user_id string, item_id string, server_time string"),
        spark.createDataFrame(adds, "user_id string, item_id string, added_at timestamp_ntz"),
    ).collect()
    assert [tuple(r) for r in got] == [("b", 7, 1, 2, 3, 1, 0.25)]


def test_transitions_follow_first_reads_across_hours(spark):
    day, later = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    # One reader reads a thousand books over two days, another goes a, c.
    reads = [(day if i < 600 else later, "heavy", f"b{i:04}", f"2026-01-0{1 + i // 600} {i % 600 // 30:02}:{i % 30:02}:00") for i in range(1000)]
    reads += [(later, "heavy", "b0000", "2026-01-02 23:00:00"), (day, "x", "a", "9"), (day, "x", "c", "9"), (day, "y", "a", ""), (later, "y", "b0000", "")]
    got = reading_order.next_item_transitions(spark.createDataFrame(reads, "ds date, user_id string, item_id string, server_time string"))
    rows = {(r.item_id, r.next_item_id): (r.n_readers, r.share) for r in got.collect()}
    assert rows == {(f"b{i:04}", f"b{i + 1:04}"): (1, 1.0) for i in range(999)} | {("a", "c"): (1, 0.5), ("a", "b0000"): (1, 0.5)}


def test_guests_are_linked_to_the_only_owner(spark, scratch):
    lines = [log_line(p) for p in (
        "uid=r1;appudid=d1;gid=0", "uid=;appudid=d1;gid=5", "uid=r1;appudid=;gid=5",  # d1 is r1's, seen on a line without a book
        "uid=r1;appudid=d2;gid=5", "uid=r2;appudid=d2;gid=5", "uid=0;appudid=d2;gid=5",  # d2 is shared
        "uid=-1;appudid=D1;gid=5",  # another device
    )]
    lines_df(spark, lines).write.parquet(scratch + "/read_log.parquet")
    got = readers.link_guest_reads(spark, scratch, out_dir=scratch + "/out")
    assert sorted(map(tuple, got.collect())) == [("D1", "i_5", 1, 1), ("d2", "i_5", 1, 1), ("r1", "i_5", 3, 1), ("r2", "i_5", 1, 0)]
    assert [tuple(r) for r in spark.read.parquet(scratch + "/out/device_owners").collect()] == [("d1", "r1")]


def test_report_has_a_total_without_reads(spark):
    reads = spark.createDataFrame([], "tier int, user_id string, item_id string")
    genres = spark.createDataFrame([("b", "g")], "item_id string, genre string")
    assert [tuple(r) for r in segments.tier_genre_report(reads, genres).collect()] == [("total", None, None, 0, 0, 0)]


def test_hits_by_cutoff(spark):
    def edges(rows):
        return spark.createDataFrame(rows, "user_id string, item_id string")

    recommended = spark.createDataFrame([("u", "a", 1), ("u", "b", 2), ("u", "c", 3), ("v", "a", 1), ("z", "a", 1)], "user_id string, item_id string, rank int")
    shelves = edges([("u", "s"), ("v", "s"), ("w", "s")])
    # u finds b, w has no list, v reads only what is on the shelf, z has no shelf.
    read = edges([("u", "b"), ("u", "s"), ("u", "x"), ("v", "s"), ("w", "y"), ("z", "a")])
    got = [tuple(r) for r in evaluation.recommendation_hits(recommended, read, shelves, 4).orderBy("k").collect()]
    assert got == [(1, 2, 3, 1, 0, 0.0, 0.0), (2, 2, 3, 2, 1, 1 / 2, 1 / 3), (3, 2, 3, 3, 1, 1 / 3, 1 / 3), (4, 2, 3, 3, 1, 1 / 3, 1 / 3)]
    nothing = [tuple(r) for r in evaluation.recommendation_hits(recommended, edges([]), shelves, 2).orderBy("k").collect()]
    assert nothing == [(1, 0, 0, 0, 0, None, None), (2, 0, 0, 0, 0, None, None)]


def test_only_readers_of_new_books_get_lists_to_judge(spark, scratch, monkeypatch):
    # v reads only the shelf's book again, w reads nothing, z has no shelf.
    lines = [(log_line(f"uid={u};gid={b}"), dt.date(2026, 1, 30)) for u, b in (("u11", "5"), ("v11", "1"), ("z11", "5"))]
    lines_df(spark, lines).write.parquet(scratch + "/read_log.parquet")
    entries = [(u, None, "1", dt.datetime(2025, 1, 1)) for u in ("u11", "v11", "w11")]
    spark.createDataFrame(entries, "uid string, appudid string, gid string, added_at timestamp_ntz").write.parquet(scratch + "/shelf_entries.parquet")
    given, recommend = [], readers.recommend.recommend_from_pairs
    monkeypatch.setattr(readers.recommend, "recommend_from_pairs", lambda shelves, *rest: given.append(shelves) or recommend(shelves, *rest))
    counts = {(r.n_readers, r.n_relevant) for r in readers.evaluate_recommendations(spark, scratch).collect()}
    assert counts == {(1, 1)} and [tuple(r) for r in given[0].collect()] == [("u11", "i_1")]


def test_probes_without_readers_score_zero(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PROBE_BLOCK", 1)
    probes = spark.createDataFrame([("p",), ("q",), ("empty",), ("p",), (None,)], "probe_id string")
    members = spark.createDataFrame([("p", "u"), ("p", "u"), ("p", "outside"), ("q", "v"), ("other", "u"), ("q", None)], "probe_id string, user_id string")
    edges = spark.createDataFrame([("u", "a"), ("v", "a"), ("v", "b")], "user_id string, item_id string")
    got = sorted(map(tuple, similarity.score_probe_table(probes, members, edges).collect()))
    assert got == [("empty", "a", 0, 2, 0.0), ("empty", "b", 0, 1, 0.0), ("p", "a", 1, 3, 1 / 3), ("p", "b", 0, 3, 0.0), ("q", "a", 1, 2, 0.5), ("q", "b", 1, 1, 1.0)]


def test_drift_compares_each_run_with_the_one_before(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = [tuple(r) for r in readers.daily_similarity_drift(spark, d, min_users=6).orderBy("as_of").collect()]
    days = [dt.date(2026, 4, 8) + dt.timedelta(days=i) for i in range(7)]
    runs = [{(r.item_a, r.item_b): r.jaccard for r in window.item_jaccard(spark, d, as_of=day, min_users=6).collect()} for day in days]
    want = []
    for day, before, now in zip(days[1:], runs, runs[1:]):
        items = sum(a == b for a, b in now)
        before, now = ({k: v for k, v in run.items() if k[0] != k[1]} for run in (before, now))
        moved = [abs(now[k] - before[k]) for k in now.keys() & before.keys()]
        want.append((day, items, len(now), len(now.keys() - before.keys()), len(before.keys() - now.keys()), sum(m > 0 for m in moved),
                     pytest.approx(sum(moved) / len(moved)) if moved else None))
    assert got == want and any(w[5] for w in want)


def test_runs_share_the_pairs_of_a_reader(spark, monkeypatch):
    days = [dt.date(2026, 4, d) for d in range(1, 8)]
    rows = [(day, f"u{u}", f"i_{b}") for day in days for u in range(4) for b in range(3) if (u + b + day.day) % 3]
    edges = spark.createDataFrame(rows, "ds date, user_id string, item_id string")
    paired, together = [], similarity.books_read_together
    monkeypatch.setattr(similarity, "books_read_together", lambda e, *a, **k: paired.append(e.count()) or together(e, *a, **k))
    got = {(r.as_of, r.item_a, r.item_b): (r.n_both, r.n_union) for r in similarity.similarity_by_run(edges, days[2:], days=3, min_users=2).collect()}
    assert paired == [12]
    monkeypatch.undo()
    wanted = {}
    for end in days[2:]:
        window = edges.where(F.col("ds").between(end - dt.timedelta(days=2), end))
        wanted |= {(end, r.item_a, r.item_b): (r.n_both, r.n_union) for r in similarity.item_jaccard(window, min_users=2).collect()}
    assert got == wanted


def test_drift_ignores_equal_ratios_and_empty_runs(spark):
    days = [dt.date(2026, 1, i) for i in (1, 2, 3)]
    runs = spark.createDataFrame([(days[0], "a", "b", 1 / 2), (days[1], "a", "b", 2 / 4), (days[1], "a", "a", 1.0)],
                                 "as_of date, item_a string, item_b string, jaccard double")
    got = [tuple(r) for r in evaluation.run_drift(runs, days).orderBy("as_of").collect()]
    assert got == [(days[1], 1, 1, 0, 0, 0, 0.0), (days[2], 0, 0, 0, 1, 0, None)]


def test_similar_readers_meet_at_the_limit_only(spark):
    def reader(name, *books):
        return [(name, f"b{i}") for i in books]

    rows = reader("a", *range(6)) + reader("b", 0, 1, 2, *range(20, 24)) + reader("c", 0, 1, 2, *range(30, 35)) + reader("d", 0, 1, 2, 3)
    edges = spark.createDataFrame(rows, "user_id string, item_id string")
    assert [tuple(r) for r in set_join.similar_readers(edges).collect()] == [("a", "b", 3, 10, 0.3)]
    common = spark.createDataFrame([(f"u{i}", b) for i in range(300) for b in ("hot", *(f"x{i}-{j}" for j in range(4)))], "user_id string, item_id string")
    rare = set_join.rare_members(common, 3, 10, 5)
    assert set_join.candidate_readers(rare, 3, 10).count() == 0 and rare.where("item_id = 'hot'").count() == 0
