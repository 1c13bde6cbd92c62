"""Book lists, book sets and erasure against plain versions."""

import datetime as dt
import itertools
import os
import random
from collections import Counter

from cooccur.operators import bundles
from cooccur.operators.similarity import books_read_together
from cooccur.plans import readers, window
from cooccur.sources.catalog import item_genres, parse_item_catalog
from cooccur.sources.tables import read_table
from tests.conftest import data_root, tables
from tests.helpers import lines_df, log_line


def test_lists_are_filled_from_three_sources(spark):
    for d in (tables("sf0.001"), os.path.join(data_root(), "sf0.01")):
        sizes = {r.item_id: r.n_users for r in window.item_user_sets(spark, d).collect()}
        similar = {}
        for r in sorted(window.top_k_neighbors(spark, d, min_users=5).collect(), key=lambda r: r.rank):
            similar.setdefault(r.item_id, []).append(r.neighbor_id)
        catalog = parse_item_catalog(read_table(spark, d, "book_catalog"))
        genre = {r.item_id: r.genre for r in item_genres(catalog).collect()}
        books = sizes.keys() | {"i_" + r.item_id for r in catalog.collect() if r.item_id not in ("", "0", "-1")}
        popular = sorted(sizes, key=lambda i: (-sizes[i], i))
        want = []
        for book in books:
            own = [i for i in popular if book in genre and genre.get(i) == genre[book]]
            seen = {}
            for source, items in (("similar", similar.get(book, [])), ("genre", own), ("popular", popular)):
                for i in items:
                    if i != book and len(seen) < 20:
                        seen.setdefault(i, source)
            want += [(book, i, source, rank) for rank, (i, source) in enumerate(seen.items(), 1)]
        assert sorted(map(tuple, readers.complete_book_lists(spark, d, min_users=5).collect())) == sorted(want)


def test_all_frequent_sets_are_found(spark):
    rng = random.Random(4)
    books = {f"u{i}": set(rng.sample("abcdefgh", rng.randrange(1, 7))) for i in range(60)}
    edges = spark.createDataFrame([(u, b) for u, own in books.items() for b in own], "user_id string, item_id string")
    got = {tuple(r["items"]): r.n_readers for r in bundles.frequent_sets(edges, 10).collect()}
    counts = {s: sum(own >= set(s) for own in books.values()) for n in range(2, 9) for s in itertools.combinations("abcdefgh", n)}
    assert got == {s: n for s, n in counts.items() if n >= 10} and max(map(len, got)) > 2
    assert bundles.frequent_sets(edges.limit(0)).count() == 0


def test_sets_grow_from_what_each_reader_read_together(spark):
    books = {"u1": "abcdefg", "u2": "ab", "u3": "c"}
    edges = spark.createDataFrame([(u, b) for u, own in books.items() for b in own], "user_id string, item_id string")
    want = sorted((u, a, b) for u, own in books.items() for a, b in itertools.combinations(own, 2))
    # Readers of more than two books are split, and still have every pair once.
    for chunk in (2, 1000):
        assert sorted(tuple(r) for r in books_read_together(edges, chunk=chunk).select("_u", "item_a", "item_b").collect()) == want
    got = {tuple(r["items"]): r.n_readers for r in bundles.frequent_sets(edges, 1).collect()}
    assert got == {s: 1 + (s == ("a", "b")) for n in range(2, 8) for s in itertools.combinations("abcdefg", n)}


def test_readers_and_their_devices_are_erased(spark, scratch):
    # Made-up IDs: r1 asks to be erased; d1 is r1's alone, d2 is shared with r2.
    keep = [log_line("uid=r2;appudid=d2;gid=1"), log_line("appudid=d2;gid=1"), log_line("uid=R1;gid=1"), "short", "", log_line("uid=r2;appudid=d3;gid=1")]
    gone = [log_line("uid=r1;appudid=d2;gid=1"), log_line("appudid=d1;gid=1"), log_line("uid=r1;appudid=d1", n_fields=22),
            log_line("gid=1", header={"phone_udid": "d1"}), log_line("gid=1", header={"phone_udid2": "r1"}, n_fields=5)]
    day = dt.date(2026, 1, 1)
    lines_df(spark, [(v, day) for v in keep + keep[:1] + gone]).write.parquet(scratch + "/read_log.parquet")
    shelf = [("r1", None, "5", None), ("r2", "d2", "5", dt.datetime(2026, 1, 1)), (None, "d1", "5", dt.datetime(2026, 1, 1)), ("0", None, "5", None)]
    spark.createDataFrame(shelf, "uid string, appudid string, gid string, added_at timestamp_ntz").write.parquet(scratch + "/shelf_entries.parquet")
    got = readers.erase_readers(spark, scratch, out_dir=scratch + "/out")
    assert Counter(r.value for r in got.collect()) == Counter(keep + keep[:1]) and {r.ds for r in got.collect()} == {day}
    assert sorted(map(str, spark.read.parquet(scratch + "/out/shelf_entries").select("uid").toPandas().uid)) == ["0", "r2"]
    # Asking again changes nothing.
    os.rename(scratch + "/out/shelf_entries", scratch + "/out/shelf_entries.parquet")
    os.rename(scratch + "/out/read_log", scratch + "/out/read_log.parquet")
    again = readers.erase_readers(spark, scratch + "/out", requests=spark.createDataFrame([("r1",)], "uid string"), out_dir=scratch + "/again")
    assert again.count() == got.sparkSession.read.parquet(scratch + "/out/read_log.parquet").count() == 7
