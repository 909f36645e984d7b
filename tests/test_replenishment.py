"""Tests for reorder rule boundary cases, dashboard parameters and the daily alert."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.checks import VerificationError
from shelfcast.replenishment import boards, browse, daily_alert, jobs, tables
from shelfcast.replenishment.outlook import demand_outlook
from shelfcast.replenishment.recommendations import (
    with_recommendations,
    build_recommendation_table,
    violations,
)
from shelfcast.sources.csv_files import read_csv
from tests.builders import make_dimensions, june, make_predictions, make_recommendations
from tests.support import collect_dict, column, collect_tuples


@pytest.fixture(scope="module")
def recommendations(spark):
    return make_recommendations(spark)


def test_quantity_rounds_half_to_even_and_priority_depends_on_risk_and_demand(spark):
    cases = {
        (0.5, "MEDIUM"): (4, "LOW"),
        (1.5, "HIGH"): (10, "HIGH"),
        (1.4999, "HIGH"): (10, "LOW"),
        (1, "MEDIUM"): (7, "MEDIUM"),
        (9, "LOW"): (63, "LOW"),
        (-2, "LOW"): (1, "LOW"),
    }
    predictions_df = make_predictions(
        spark, [(0, 0, 20, 1, demand, risk) for demand, risk in cases]
    )
    for dtype in ("decimal(12,4)", "double"):
        result_df = with_recommendations(
            predictions_df.withColumn(
                "predicted_sales", F.col("predicted_sales").cast(dtype)
            )
        )
        actual_df = result_df.select(
            "recommended_reorder_qty", "replenishment_priority"
        )
        assert collect_tuples(actual_df) == list(cases.values())


def test_publish_exports_valid_recommendations_and_rejects_invalid(spark, warehouse):
    products_df = make_dimensions(spark).products
    valid_df, invalid_df = (
        make_predictions(spark, [(0, 0, 20, 1, 2, risk)]) for risk in ("HIGH", "high")
    )
    outcome = jobs.publish_recommendations(valid_df, products_df, warehouse)
    exported_df = read_csv(
        spark, outcome.exports[tables.RECOMMENDATIONS], outcome.result.schema
    )
    assert collect_tuples(exported_df) == collect_tuples(outcome.result)
    assert outcome.reports["largest urgent predictions"].count() == 1
    with pytest.raises(VerificationError, match="unknown_risk"):
        jobs.publish_recommendations(invalid_df, products_df, warehouse)
    assert column(warehouse.read(tables.RECOMMENDATIONS), "stockout_risk") == ["HIGH"]


def test_violations_are_counted_per_rule(spark):
    predictions_df = make_predictions(spark, [(0, 0, 20, 1, None, "LOW")])
    invalid_df = build_recommendation_table(
        predictions_df, make_dimensions(spark).products
    ).withColumns(
        {"replenishment_priority": F.lit("HIGH"), "recommended_reorder_qty": F.lit(0)}
    )
    assert collect_tuples(violations(invalid_df)) == [(1, 0, 0, 1, 1, 1)]


def test_summaries_are_published_with_rankings(recommendations, warehouse):
    reports = jobs.publish_summaries(recommendations, warehouse).reports
    assert column(reports["leading stores"], "store_id") == [0, 1]
    assert column(reports["leading products"], "product_id") == [0, 1, 2]
    assert column(reports["leading categories"], "management_group_id") == [0, 2, 1]
    assert warehouse.read(tables.TOP_URGENT_REORDERS).count() == 2


@pytest.mark.parametrize(
    ("filters", "quantities"),
    [
        ({}, [63, 35, 21, 14, 7]),
        ({"store_id": 0, "product_id": 0}, [21, 14]),
        ({"group_id": 1, "priorities": ["MEDIUM"]}, [35]),
        (
            {"risks": ["HIGH", "LOW"], "priorities": [], "latest_only": True},
            [63, 14, 7],
        ),
        ({"day": june(23)}, [21]),
        ({"store_id": 9}, []),
    ],
)
def test_search_filters(recommendations, filters, quantities):
    page_df = browse.paginate_recommendations(
        browse.filter_recommendations(recommendations, **filters)
    )
    assert column(page_df, "recommended_reorder_qty") == quantities


def test_pagination(recommendations):
    page_df = browse.paginate_recommendations(
        recommendations, "stockout_risk", limit=4, page_size=2, page=2
    )
    assert collect_dict(page_df, "position", "recommended_reorder_qty") == {3: 7, 4: 35}
    with pytest.raises(ValueError):
        browse.paginate_recommendations(recommendations, "dt")


def test_daily_prediction_error_for_store_product(recommendations):
    store_product_df = browse.filter_recommendations(
        recommendations, store_id=0, product_id=0
    )
    assert collect_dict(
        browse.with_prediction_error(store_product_df), "dt", "difference"
    ) == {june(23): 2, june(24): 1}


def test_product_search(recommendations):
    dashboard_df = boards.build_product_dashboard(recommendations)

    def search_product_ids(**filters):
        return sorted(
            column(boards.search_products(dashboard_df, **filters), "product_id")
        )

    assert search_product_ids(keyword=" VEGETABLES ") == [0, 1]
    assert (
        search_product_ids(keyword="2")
        == search_product_ids(department="Fresh Fruits & Berries")
        == [2]
    )
    assert search_product_ids(
        status="Action Required", priority="HIGH", keyword=" "
    ) == [0, 2]
    assert search_product_ids(keyword="%") == []
    advice_df = boards.build_product_advice(
        make_recommendations(dashboard_df.sparkSession)
    )
    assert "100%" in collect_dict(advice_df, "product_id", "advice")[0]


def test_outlook_labels_use_exact_values_at_thresholds(spark):
    def make_series(store_id, sales, last_prediction):
        predictions = (Decimal("0.6"), 9, last_prediction)
        return [
            (store_id, 0, day, *values, "LOW")
            for day, values in enumerate(zip(sales, predictions))
        ]

    rows = [
        *make_series(0, (0.7, 1, 1.3), 0.63),
        *make_series(1, (0.7001, 1, 1.3), 0.6301),
        *make_series(2, (0, 0.03, 0.06), 0.57),
        *make_series(3, (0, 0, 0), 0.5699),
        *make_series(4, (1,), None),
    ]
    outlook_df = demand_outlook(make_predictions(spark, rows)).orderBy("store_id")
    assert collect_tuples(outlook_df.select("demand_pattern", "demand_change")) == [
        ("Changing", "Stable"),
        ("Stable", "Increasing"),
        ("Changing", "Stable"),
        ("Stable", "Decreasing"),
        ("Changing", "Stable"),
    ]


def test_daily_alert_is_idempotent_and_skipped_when_no_products_qualify(
    recommendations, warehouse
):
    for _ in range(2):
        daily_alert.publish_alert(recommendations, warehouse, june(25))
    daily_alert.publish_alert(
        recommendations.filter("product_id > 0"), warehouse, june(26)
    )
    (message,) = warehouse.read(daily_alert.ALERT_MESSAGES).collect()
    assert (message.run_date, message.product_count) == (june(25), 1)
    assert "2024-06-25" in message.subject
    assert "Product 0: high risk on 2 store-days, 2.50 units" in message.body
    status_by_date = collect_dict(
        warehouse.read(daily_alert.ALERT_RUNS), "run_date", "status"
    )
    assert status_by_date == {june(25): "prepared", june(26): "skipped"}
