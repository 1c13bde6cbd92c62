import datetime as dt
import os

from pyspark.sql import functions as F

from cooccur.operators import similarity as sim
from cooccur.operators.interactions import reject_event_lines, valid_interactions
from cooccur.operators.reading_order import reading_sessions
from cooccur.plans.common import read_log
from cooccur.sources.read_log import parse_event_log
from cooccur.streaming import read_log_stream as st
from tests.conftest import tables
from tests.oracle import duck, duck_rows, spark_rows


def _split_log(spark, src_dir, dest):
    """Copy the log into a table folder as several files, one per day
    range, so streams see several batches."""
    log = read_log(spark, src_dir)
    os.makedirs(dest + "/read_log.parquet", exist_ok=True)
    for k, (lo, hi) in enumerate([("2026-03-01", "2026-03-20"), ("2026-03-21", "2026-04-05"), ("2026-04-06", "2026-04-14")]):
        part = log.where(F.col("ds").between(lo, hi))
        part.coalesce(1).write.mode("overwrite").parquet(f"{dest}/_parts/p{k}")
        for f in os.listdir(f"{dest}/_parts/p{k}"):
            if f.endswith(".parquet"):
                os.link(f"{dest}/_parts/p{k}/{f}", f"{dest}/read_log.parquet/part{k}.parquet")
    return dest


def test_stream_parse_and_interactions(spark, scratch):
    d = tables("sf0.001")
    log = read_log(spark, d)
    events = st.stream_parse_read_log(spark, d, run_dir=scratch + "/p")
    assert spark_rows(events) == spark_rows(parse_event_log(log))
    inter = st.stream_valid_interactions(spark, d, run_dir=scratch + "/v")
    assert spark_rows(inter) == spark_rows(valid_interactions(log))
    quarantine = spark.read.parquet(scratch + "/v/quarantine").select("ds", "value", "reason")
    assert spark_rows(quarantine) == spark_rows(reject_event_lines(log))


def test_stream_counts_with_batches_and_restart(spark, scratch):
    d = tables("sf0.001")
    split = _split_log(spark, d, scratch + "/tables")
    inter = valid_interactions(read_log(spark, d))
    want = inter.groupBy("item_id").agg(F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_reads"))
    # one file per batch; a second run on the same folder resumes and adds nothing
    got = st.stream_item_readers(spark, split, run_dir=scratch + "/r", max_files_per_trigger=1)
    assert len(os.listdir(scratch + "/r/counts")) == 3
    assert spark_rows(got) == spark_rows(want)
    again = st.stream_item_readers(spark, split, run_dir=scratch + "/r")
    assert spark_rows(again) == spark_rows(want)
    one_batch = st.stream_item_readers(spark, split, run_dir=scratch + "/r1")
    assert spark_rows(one_batch) == spark_rows(want)
    daily = st.stream_daily_item_readers(spark, split, run_dir=scratch + "/dd", max_files_per_trigger=1)
    want_daily = inter.groupBy("ds", "item_id").agg(F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_reads"))
    assert spark_rows(daily) == spark_rows(want_daily)


def test_stream_item_jaccard_equals_batch(spark, scratch):
    d = tables("sf0.001")
    split = _split_log(spark, d, scratch + "/tables")
    got = st.stream_item_jaccard(spark, split, run_dir=scratch + "/j", max_files_per_trigger=1)
    want = sim.item_jaccard(valid_interactions(read_log(spark, d)), 10)
    assert spark_rows(got) == spark_rows(want)


def test_stream_resumes_with_new_files_exactly_once(spark, scratch):
    d = tables("sf0.001")
    split = _split_log(spark, d, scratch + "/all")
    # A table folder that first holds two of the three files.
    os.makedirs(scratch + "/live/read_log.parquet")
    for k in (0, 1):
        os.link(f"{split}/read_log.parquet/part{k}.parquet", f"{scratch}/live/read_log.parquet/part{k}.parquet")
    first = st.stream_valid_interactions(spark, scratch + "/live", run_dir=scratch + "/run")
    n_first = first.count()
    os.link(f"{split}/read_log.parquet/part2.parquet", f"{scratch}/live/read_log.parquet/part2.parquet")
    again = st.stream_valid_interactions(spark, scratch + "/live", run_dir=scratch + "/run")
    want = valid_interactions(read_log(spark, d))
    assert n_first < again.count()
    assert spark_rows(again) == spark_rows(want)
    counts = st.stream_item_readers(spark, scratch + "/live", run_dir=scratch + "/counts")
    # a third file lands after the counts have run once on the first two
    os.makedirs(scratch + "/late/read_log.parquet")
    for k in (0, 1):
        os.link(f"{split}/read_log.parquet/part{k}.parquet", f"{scratch}/late/read_log.parquet/part{k}.parquet")
    st.stream_item_readers(spark, scratch + "/late", run_dir=scratch + "/late_counts")
    os.link(f"{split}/read_log.parquet/part2.parquet", f"{scratch}/late/read_log.parquet/part2.parquet")
    late_counts = st.stream_item_readers(spark, scratch + "/late", run_dir=scratch + "/late_counts")
    want_counts = want.groupBy("item_id").agg(F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_reads"))
    assert spark_rows(counts) == spark_rows(want_counts)
    assert spark_rows(late_counts) == spark_rows(want_counts)


def test_parsed_events_are_stored_by_day(spark, scratch):
    import os

    out = st.stream_parse_read_log(spark, tables("sf0.001"), run_dir=scratch)
    assert out.columns[0] == "ds" and any(n.startswith("ds=") for n in os.listdir(scratch + "/events"))


def test_each_completed_day_is_published_once(spark, scratch):
    got = st.stream_daily_item_readers(spark, tables("sf0.001"), run_dir=scratch)
    assert spark_rows(st.completed_days(spark, scratch)) == spark_rows(got)


def test_totals_replace_earlier_additions(spark, scratch, monkeypatch):
    monkeypatch.setattr(st.SummedState, "TOTAL_EVERY", 2)
    state = st.SummedState(spark, scratch)
    for batch in (0, 1, 1, 2):  # batch 1 is replayed
        rows = spark.createDataFrame([("a", 1), (f"b{batch}", 10)], "k string, n bigint")
        state.add(rows, "counts", batch, ["k"])
    assert state.finished("counts_total") == [1]
    got = {r.k: r.n for r in state.read("counts", "k string, n bigint", ["k"]).collect()}
    assert got == {"a": 3, "b0": 10, "b1": 10, "b2": 10}


def test_late_days_are_published_again(spark, scratch):
    split = _split_log(spark, tables("sf0.001"), scratch + "/tables")
    os.makedirs(scratch + "/live/read_log.parquet")
    # The newest days arrive first, then the ones before them.
    for k in (2, 0, 1):
        os.link(f"{split}/read_log.parquet/part{k}.parquet", f"{scratch}/live/read_log.parquet/part{k}.parquet")
        got = st.stream_daily_item_readers(spark, scratch + "/live", run_dir=scratch + "/run")
        assert spark_rows(st.completed_days(spark, scratch + "/run")) == spark_rows(got)


def test_sessions_do_not_depend_on_batches(spark, scratch):
    split = _split_log(spark, tables("sf0.001"), scratch + "/tables")
    want = duck_rows(duck(tables("sf0.001")), st.STREAM_READING_SESSIONS_SQL)
    assert spark_rows(st.stream_reading_sessions(spark, split, run_dir=scratch + "/one")) == want
    os.makedirs(scratch + "/live/read_log.parquet")
    for k in (1, 2, 0):
        os.link(f"{split}/read_log.parquet/part{k}.parquet", f"{scratch}/live/read_log.parquet/part{k}.parquet")
        got = st.stream_reading_sessions(spark, scratch + "/live", run_dir=scratch + "/run")
    assert spark_rows(got) == want
    left = st.reads_left_out(spark, scratch + "/run")
    assert spark_rows(left) == spark_rows(st.reads_left_out(spark, scratch + "/one"))
    n_left, n_placed = left.agg(F.sum("n_reads")).first()[0], got.agg(F.sum("n_reads")).first()[0]
    assert n_left and n_left + n_placed == valid_interactions(read_log(spark, split)).count()
    assert {r.reason for r in left.collect()} <= {"unreadable", "late", "future"}


def test_sessions_join_through_reads_in_between(spark):
    def at(day, hour, minute, second=0):
        return dt.datetime(2026, 1, day, hour, minute, second)

    times = [at(1, 23, 20), at(1, 23, 50), at(2, 0, 20), at(2, 0, 50, 1), at(4, 1, 0), at(4, 1, 0)]
    reads = spark.createDataFrame([("u", t, f"b{i}", 2) for i, t in enumerate(times)], st.READ_SCHEMA)
    got = [tuple(r) for r in reading_sessions(reads).orderBy("session_start").collect()]
    assert got == [("u", times[0], times[2], 6, 3), ("u", times[3], times[3], 2, 1), ("u", times[4], times[4], 4, 2)]
