"""Verify that every deterministic query matches its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast import catalog
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    recorded_plans,
)

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.has_sql(name)]
UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
)
# Approximations, model output, free text, stored schemas and pipelines are tested elsewhere.
QUERIES_WITHOUT_SQL = {
    "approx_entity_counts",
    "approx_product_reach",
    "approx_sales_percentiles",
    "assistant_answer_texts",
    "assistant_evidence_rows",
    "basket_end_to_end",
    "demand_model_errors_by_risk",
    "demand_model_evaluate",
    "demand_model_score",
    "demand_model_train",
    "eval_week_scoring",
    "next_day_replenishment",
    "raw_schema_comparison",
    "replenishment_end_to_end",
    "warehouse_catalog_report",
    "warehouse_refresh",
}


def assert_scalable(plan):
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert not UNPARTITIONED_WINDOW_PATTERN.search(plan)


@pytest.fixture(scope="module")
def plans_behind_writes():
    with recorded_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def runs(request, spark, small, awkward, empty, plans_behind_writes):
    """Submit all selected cases to a thread pool up front, since small jobs mostly sit waiting."""
    source_dirs = {"small": small, "awkward": awkward, "empty": empty}

    def run_query(name: str, delivery: str):
        result_df = QUERIES[name](spark, source_dirs[delivery])
        return result_df.toArrow(), physical_plan(result_df), source_dirs[delivery]

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["delivery"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("delivery", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, name, delivery):
    actual, plan, source_dir = runs[name, delivery].result()
    assert_matches_sql(actual, catalog.sql(name), source_dir)
    assert delivery != "awkward" or actual.num_rows > 0
    assert_scalable(plan)


def test_write_plans_are_scalable(plans_behind_writes):
    for plan in plans_behind_writes:
        assert_scalable(plan)


def test_queries_without_sql_match_allowlist():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(
    "found",
    [
        [(1, 0.5)],
        [(1, 0.5), (2, 0.0)],
        [(1, 0.500001), (2, None)],
        [(1, 0.5), (1, 0.5)],
    ],
)
def test_assert_same_rows_detects_mismatches(found):
    with pytest.raises(AssertionError):
        assert_same_rows(found, [(2, None), (1, 0.5)])
