"""Plan-level checks: Python code stays out of the data path, pairs never
come from a product, and the window filter reaches the scan."""

import pytest

from cooccur.plans import catalog, exports, sketches, window
from tests.conftest import tables

JOBS = [
    window.valid_interactions, window.item_user_sets, window.item_jaccard, window.neighbor_lists,
    window.top_k_neighbors, window.shelf_recommendations, window.set_jaccard, window.heaviest_readers,
    window.region_scoped_neighbor_lists, window.daily_ingest_summary, window.select_event_fields,
    exports.user_recommendations, exports.score_pairs, exports.decode_item_pairs,
    sketches.approx_item_readers, sketches.approx_item_jaccard, catalog.select_item_attributes,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_only_and_product_free(spark, job):
    plan = job(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_window_predicate_is_pushed(spark):
    plan = window.valid_interactions(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ds), GreaterThanOrEqual(ds," in plan
    assert "ReadSchema: struct<value:string,ds:date>" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = window.top_k_neighbors(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
