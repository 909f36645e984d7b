"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from shelfcast import catalog
from shelfcast.basket.queries import approx_product_reach
from shelfcast.quality.profile import ENTITY_KEYS, estimated_entities
from shelfcast.quality.queries import approx_entity_counts, approx_sales_percentiles
from shelfcast.sources.schemas import RAW_DATASETS
from shelfcast.star.tables import load_history
from tests.support import assert_same_rows, run_sql, collect_tuples


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_entity_counts_within_error_bounds(spark, folder):
    actual = collect_tuples(approx_entity_counts(spark, folder))
    assert len(actual) == 18
    for dataset, entity, non_null_count, estimate in actual:
        key_cols = ENTITY_KEYS[entity]
        not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
        count_exprs = f"count(*), count(DISTINCT ({', '.join(key_cols)}))"
        query = (
            f"SELECT {count_exprs} FROM {RAW_DATASETS[dataset]} WHERE {not_null_filter}"
        )
        ((row_count, distinct_count),) = collect_tuples(run_sql(query, folder))
        assert non_null_count == row_count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_entity_counts_ignore_duplicates_and_row_order(spark, medium):
    history_df = load_history(spark, medium)
    duplicated_df = history_df.union(
        history_df.filter("record_id % 3 = 0")
    ).repartition(5, F.hash("dt"))
    expected_df, actual_df = (
        estimated_entities(df).drop("filled_rows") for df in (history_df, duplicated_df)
    )
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_approx_sales_percentiles_within_error_bounds(spark, folder):
    select_exprs = "store_id, list(sale_amount ORDER BY sale_amount)"
    facts_sql = catalog.sql("fact_daily_build")
    query = f"SELECT {select_exprs} FROM ({facts_sql}) GROUP BY ROLLUP (store_id) HAVING count(*) > 0"
    sales_by_store = dict(collect_tuples(run_sql(query, folder)))
    actual = collect_tuples(approx_sales_percentiles(spark, folder))
    assert len(actual) == len(sales_by_store)
    for scope, store_id, row_count, *estimates, maximum in actual:
        values = sales_by_store[store_id]
        assert (scope == "network", row_count, maximum) == (
            store_id is None,
            len(values),
            values[-1],
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.95, 0.99, 0.999), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.0005) * row_count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.0005) * row_count - 1


def test_approx_product_reach_within_error_bounds(spark, folder):
    query = f"""
        SELECT level, entity_id, count(*), count(DISTINCT user_id)
        FROM ({catalog.sql("counted_lines")})
        UNPIVOT (entity_id FOR level IN (product_id, aisle_id, department_id))
        GROUP BY ALL
    """
    exact_counts = {
        (level, entity_id): counts
        for level, entity_id, *counts in collect_tuples(run_sql(query, folder))
    }
    actual = collect_tuples(approx_product_reach(spark, folder))
    assert len(actual) == len(exact_counts)
    for level, entity_id, purchases, shoppers in actual:
        exact_purchases, exact_shoppers = exact_counts[f"{level}_id", entity_id]
        assert purchases == exact_purchases
        assert abs(shoppers - exact_shoppers) <= max(2, 0.05 * exact_shoppers)
