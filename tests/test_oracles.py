"""Every job that has a DuckDB statement of its result is compared with it,
on the smallest scale and on the copy with nulls, repeats and odd rows."""

import os

import pytest

from cooccur.plans import exports, window
from tests.conftest import data_root
from tests.oracle import assert_same, duck

WRITERS = [
    (window, "reject_event_lines", "REJECT_EVENT_LINES_SQL"),
    (window, "read_log_to_neighbor_lists", "NEIGHBOR_LISTS_SQL"),
    (exports, "reject_export_lines", "REJECT_EXPORT_LINES_SQL"),
    (exports, "scores_to_neighbor_lists", "SCORES_TO_NEIGHBOR_LISTS_SQL"),
    (exports, "user_sets_to_similarity", "USER_SETS_TO_SIMILARITY_SQL"),
]

SCALES = ["sf0.001", "odd"]


def _dir(scale):
    d = os.path.join(data_root(), scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    return d


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("module,name,sql", WRITERS, ids=[n for _, n, _ in WRITERS])
def test_writing_job_matches_sql(spark, scratch, scale, module, name, sql):
    d = _dir(scale)
    fn = getattr(module, name)
    df = fn(spark, d, out_dir=scratch + "/out") if "out_dir" in fn.__code__.co_varnames else fn(spark, d)
    assert_same(df, duck(d), getattr(module, sql))


def test_union_daily_matches_sql(spark):
    d = _dir("sf0.001")
    assert_same(window.union_daily_interactions(spark, d), duck(d), window.UNION_DAILY_INTERACTIONS_SQL)
