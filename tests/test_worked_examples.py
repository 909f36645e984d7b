"""Test queries, profiles and recommendations against hand-computed values, with ties and thresholds."""

from decimal import Decimal

import pytest

from shelfcast import catalog
from shelfcast.basket.summaries import department_signals
from shelfcast.insights.unified import build_product_intelligence
from shelfcast.quality.profile import dataset_profile
from shelfcast.sources.schemas import CATEGORY_HIERARCHY, RAW_EVALUATION, RAW_HISTORY
from tests.builders import (
    write_source_tables,
    make_source_df,
    june,
    make_report,
    make_df,
)
from tests.support import assert_same_rows, collect_tuples

# Eight fact rows totalling 16 units sold and 45 stockout hours. 17 June 2024 is a Monday.
FIELDS = (
    "store_id product_id dt sale_amount out_for discount precpt avg_temperature".split()
)
FACTS = [
    (0, 0, june(17), 0, 0, 1, 0, 17.9999),
    (1, 0, june(17), 2, 6, 1, 2, 18),
    (0, 1, june(17), 1, 7, 0.9, 2.0001, 23),
    (0, 2, june(18), 1, 0, 0, 5, 27),
    (0, 3, june(18), -1, 13, -0.1, 5.0001, 27),
    (1, 4, june(23), 3, 19, 1.2, 0, 18),
    (1, 5, june(18), 4.995, 0, 1.2, 0, 18),
    (1, 5, june(23), 5.005, 0, 1, 0, 18),
]
EXPECTED = {
    "kpi_overall": [(8, 2, 6, 7, 3, 16.0, 2.0, 45, 50.0, 1)],
    "daily_sales_trend": [
        (june(17), 3, 3.0, 1.0, 13, 2, 66.67, 1),
        (june(18), 3, 5.0, 1.665, 13, 1, 33.33, 0),
        (june(23), 2, 8.01, 4.0025, 19, 1, 50.0, 0),
    ],
    "store_performance": [
        (0, 4, 4, 1.0, 0.25, 20, 2, 50.0, 1),
        (1, 4, 3, 15.0, 3.75, 25, 2, 50.0, 0),
    ],
    "product_performance": [
        (0, 2, 2, 2.0, 1.0, 6, 1, 50.0, 1),
        (1, 1, 1, 1.0, 1.0, 7, 1, 100.0, 0),
        (2, 1, 1, 1.0, 1.0, 0, 0, 0.0, 0),
        (3, 1, 1, -1.0, -1.0, 13, 1, 100.0, 0),
        (4, 1, 1, 3.0, 3.0, 19, 1, 100.0, 0),
        (5, 2, 1, 10.0, 5.0, 0, 0, 0.0, 0),
    ],
    # Product 0's latest report assigns it to group 1, so both its fact rows count under that group.
    "category_performance": [
        ("management_group", 0, 3, 1, 1.0, 0.3333, 20, 66.67, 0),
        ("management_group", 1, 3, 2, 15.0, 3.0, 25, 40.0, 1),
        *(
            (f"{n}_category", 0, 6, 2, 16.0, 2.0, 45, 50.0, 1)
            for n in ("first", "second", "third")
        ),
    ],
    "sales_driver_impact": [
        ("discount", "No Discount", 3, 2.335, 7.01, 33.33),
        ("discount", "Discount Applied", 3, 0.3333, 1.0, 0.0),
        ("discount", "Above 1", 2, 3.9975, 8.0, 0.0),
        ("holiday", "0", 8, 2.0, 16.0, 12.5),
        ("activity", "0", 8, 2.0, 16.0, 12.5),
        ("rain", "No Rain", 4, 3.25, 13.0, 25.0),
        ("rain", "Light Rain", 1, 2.0, 2.0, 0.0),
        ("rain", "Moderate Rain", 2, 1.0, 2.0, 0.0),
        ("rain", "Heavy Rain", 1, -1.0, -1.0, 0.0),
        ("temperature", "Cool", 1, 0.0, 0.0, 100.0),
        ("temperature", "Moderate", 4, 3.75, 15.0, 0.0),
        ("temperature", "Warm", 1, 1.0, 1.0, 0.0),
        ("temperature", "Hot", 2, 0.0, 0.0, 0.0),
        ("stockout", "true", 4, 1.25, 5.0, 0.0),
        ("stockout", "false", 4, 2.75, 11.0, 25.0),
    ],
    # Humidity decreases and wind increases linearly with sales; the first two values are from NumPy.
    "weather_correlation": [(-0.6519, -0.6395, -1.0, 1.0)],
    "stockout_calendar_pattern": [
        ("weekday", "Monday", 1, 3, 13, 4.3333, 66.67, 1.0),
        ("weekday", "Tuesday", 2, 3, 13, 4.3333, 33.33, 1.665),
        ("weekday", "Sunday", 7, 2, 19, 9.5, 50.0, 4.0025),
        ("holiday", "0", None, 8, 45, 5.625, 50.0, 2.0),
    ],
    "stockout_severity": [
        ("No Stockout", 4, 50.0, 2.75),
        ("Low (1-6h)", 1, 12.5, 2.0),
        ("Medium (7-12h)", 1, 12.5, 1.0),
        ("High (13-18h)", 1, 12.5, -1.0),
        ("Severe (19-24h)", 1, 12.5, 3.0),
    ],
    # Products 0, 1 and 2 tie on demand, with id as tie-breaker. The correlation is -14 / sqrt(928).
    "demand_stockout_quintiles": [
        (1, 2, 0.0, 75.0, -0.4596),
        (2, 1, 1.0, 100.0, -0.4596),
        (3, 1, 1.0, 0.0, -0.4596),
        (4, 1, 3.0, 100.0, -0.4596),
        (5, 1, 5.0, 0.0, -0.4596),
    ],
    "replenishment_risk_top20": [
        (4, 1, 3.0, 3.0, 19, 100.0, 0.0, 0.72),
        (5, 2, 5.0, 10.0, 0, 0.0, 0.0, 0.6),
        (0, 2, 1.0, 2.0, 6, 50.0, 50.0, 0.36),
        (1, 1, 1.0, 1.0, 7, 100.0, 0.0, 0.36),
        (3, 1, -1.0, -1.0, 13, 100.0, 0.0, 0.24),
        (2, 1, 1.0, 1.0, 0, 0.0, 0.0, 0.12),
    ],
    "discount_audit": [
        ("all", Decimal("-0.1"), Decimal("1.2"), 0.775, 8, 100.0),
        ("negative", Decimal("-0.1"), Decimal("-0.1"), -0.1, 1, 12.5),
        ("zero", 0, 0, 0.0, 1, 12.5),
        ("normal", Decimal("0.9"), 1, 0.975, 4, 50.0),
        ("above_one", Decimal("1.2"), Decimal("1.2"), 1.2, 2, 25.0),
        ("value", Decimal("1.2"), Decimal("1.2"), 1.2, 2, 25.0),
    ],
    # The evaluation week starts on the last history date, so it is not strictly after the history.
    "train_eval_consistency": [
        (5, june(23), june(25), 2, 2, 2, 1, 1, 2, 1, 2, 1.5, 1, june(23), False)
    ],
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    history_rows = []
    for index, values in enumerate(FACTS):
        fact = dict(zip(FIELDS, values))
        sales = Decimal(str(fact["sale_amount"]))
        weather = {"avg_humidity": 60 - sales, "avg_wind_level": 1 + sales}
        history_rows.append(
            make_report(index, **fact, **weather, management_group_id=fact["store_id"])
        )
    evaluation_rows = [
        *[make_report(1, dt=june(23))] * 2,
        make_report(2, dt=june(25), first_category_id=9),
        make_report(3, dt=june(25), store_id=7),
        make_report(4, dt=None, store_id=None, product_id=8),
    ]
    superseded_row = make_report(-1, dt=june(17), sale_amount=99, out_for=24)
    tables = {
        RAW_HISTORY: [*history_rows, history_rows[1], superseded_row],
        RAW_EVALUATION: evaluation_rows,
    }
    return write_source_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, delivery, name):
    assert_same_rows(
        collect_tuples(catalog.queries()[name](spark, delivery)), EXPECTED[name]
    )


def test_hourly_stock_profile_returns_expected_rows(spark, delivery):
    profile_df = catalog.queries()["hourly_stock_profile"](spark, delivery)
    assert_same_rows(
        collect_tuples(profile_df.filter("store_id = 0 AND hour_of_day IN (6, 7, 23)")),
        [(0, 6, 4, 2, 50.0, 0.0), (0, 7, 4, 1, 25.0, 0.0), (0, 23, 4, 0, 0.0, 4.0)],
    )


def test_reports_with_different_null_positions_are_not_duplicates(spark):
    variants = [
        {"holiday_flag": None},
        {"activity_flag": None},
        {"hours_sale": None},
        {"hours_sale": []},
        {"hours_sale": [None, 1.0]},
        {"hours_sale": [1.0, None]},
        {"hours_sale": [1.0, None]},
        {"dt": june(23), "sale_amount": 0, "hours_stock_status": [7, None]},
        {"dt": None, "sale_amount": None},
        {"dt": june(24), "sale_amount": -1},
    ]
    reports_df = make_source_df(
        spark,
        RAW_HISTORY,
        [make_report(i, **overrides) for i, overrides in enumerate(variants)],
    )
    assert collect_tuples(dataset_profile(reports_df)) == [
        (10, 1, 5, 1, june(20), june(24), 3, 3, 1, 1, 7, 10.0, [0, 7])
    ]


def test_department_signals_use_the_unrounded_mean(spark):
    products_df = make_df(
        spark,
        "product_id long, product_name string, department string, purchase_count long, "
        "reorder_rate_pct double, popularity_rank long",
        [
            (1, "b", "just under", 2, 54.99, 2),
            (2, "a", "just under", 3, 55.0, 1),
            (3, None, "on the line", 2, 55.0, 2),
            (4, "c", "low", 1, 34.99, 4),
        ],
    )
    assert_same_rows(
        collect_tuples(department_signals(products_df)),
        [
            ("just under", 2, 3, 55.0, 3, "MEDIUM", "a, b"),
            ("on the line", 1, 2, 55.0, 2, "HIGH", None),
            ("low", 1, 1, 34.99, 1, "LOW", None),
        ],
    )


@pytest.mark.parametrize(
    ("signal", "at_high_risk", "at_medium_risk"),
    [
        ("HIGH", "URGENT", "MEDIUM PRIORITY"),
        ("MEDIUM", "HIGH PRIORITY", "REVIEW"),
        ("LOW", "REVIEW", "REVIEW"),
    ],
)
def test_recommendations_at_threshold_boundaries(
    spark, signal, at_high_risk, at_medium_risk
):
    expected = [
        (50.0, 5, "HIGH", "HIGH", at_high_risk),
        (50.0, 4, "HIGH", "MEDIUM", at_high_risk),
        (49.99, 5, "MEDIUM", "MEDIUM", at_medium_risk),
        (20.0, 0, "MEDIUM", "MEDIUM", at_medium_risk),
        (19.99, 2, "LOW", "MEDIUM", "REVIEW"),
        (10.0, 0, "LOW", "LOW", "REVIEW"),
        (9.99, 1, "LOW", "LOW", "REVIEW"),
        (9.99, 0, "LOW", "LOW", "LOW PRIORITY"),
    ]
    input_df = make_df(
        spark,
        "high_risk_pct double, urgent_reorders long",
        [row[:2] for row in expected],
    )
    placeholder_cols = (
        "product_id",
        *CATEGORY_HIERARCHY,
        "total_sales",
        "predicted_sales",
        "high_risk_days",
    )
    products_df = input_df.selectExpr(
        "*", "2.25D AS avg_reorder_qty", *(f"0 AS {name}" for name in placeholder_cols)
    )
    signals_df = make_df(
        spark,
        "department string, avg_reorder_rate double, dept_reorder_signal string, "
        "top_products_example string",
        [("produce", 1.0, signal, None), ("Produce", 1.0, "HIGH", None)],
    )
    recommendations_df = build_product_intelligence(products_df, signals_df).filter(
        "avg_reorder_qty = 2.3D"
    )
    output_cols = ("inventory_risk_level", "replenishment_priority", "recommendation")
    assert_same_rows(
        collect_tuples(recommendations_df.select(*input_df.columns, *output_cols)),
        expected,
    )
