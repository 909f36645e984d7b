"""Recommendation, summary and dashboard queries over a data folder.

Queries use the folder's published predictions, falling back to a three-record moving average.
Queries that publish a table write it to ``output``, if provided.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.predictions import extend_history
from shelfcast.forecasting.saved import load_model_and_facts
from shelfcast.forecasting.tables import load_predictions
from shelfcast.functions.bands import HIGH, MEDIUM
from shelfcast.operators.checks import build_check_report
from shelfcast.operators.filters import filter_by_values
from shelfcast.operators.reshape import union_with_label
from shelfcast.periods import CUTOFFS, EVALUATION_WEEK, HISTORY
from shelfcast.replenishment import boards, browse, jobs, outlook, recommendations
from shelfcast.replenishment.daily_alert import publish_alert
from shelfcast.replenishment.next_day import publish_next_day
from shelfcast.replenishment.tables import (
    load_product_summary,
    load_recommendations,
    load_store_summary,
)
from shelfcast.session import materialize
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import load_evaluation_facts, load_products, load_stores


def forecast_recommendations(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish a reorder quantity, priority and explanation per store, product and test day."""
    predictions_df = load_predictions(spark, folder)
    products_df = load_products(spark, folder)
    warehouse = Warehouse.at(spark, output)
    return jobs.publish_recommendations(
        predictions_df, products_df, warehouse
    ).reported()


def next_day_replenishment(
    spark: SparkSession,
    folder: str,
    *,
    closing_day: date = EVALUATION_WEEK.last,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish reorder recommendations for the day after ``closing_day`` using the saved model."""
    evaluation_df = load_evaluation_facts(spark, folder)
    forest, history_df = load_model_and_facts(spark, folder, model)
    facts_df = extend_history(history_df, evaluation_df)
    return publish_next_day(
        forest, facts_df, Warehouse.at(spark, output), closing_day
    ).reported()


def recommendation_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run pass/fail checks on recommendation labels, quantities and priorities."""
    return build_check_report(
        recommendations.violations(load_recommendations(spark, folder))
    )


def priority_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts by risk and total units per priority, exposing unprioritized risk."""
    return recommendations.summarize_by_priority(load_recommendations(spark, folder))


def business_kpis(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish the single-row executive summary of the recommendations."""
    recommendations_df = load_recommendations(spark, folder)
    return jobs.publish_overall_summary(
        recommendations_df, Warehouse.at(spark, output)
    ).reported()


def store_recommendations(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish demand, risk and urgent reorders per store."""
    recommendations_df = load_recommendations(spark, folder)
    return jobs.publish_store_summary(
        recommendations_df, Warehouse.at(spark, output)
    ).reported()


def product_recommendations(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish demand, risk and urgent reorders per product."""
    recommendations_df = load_recommendations(spark, folder, categories=True)
    return jobs.publish_product_summary(
        recommendations_df, Warehouse.at(spark, output)
    ).reported()


def category_summary(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish the product summary rolled up to category paths."""
    product_summary_df = load_product_summary(spark, folder)
    return jobs.publish_category_summary(
        product_summary_df, Warehouse.at(spark, output)
    ).reported()


def dashboard_top20(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish the top twenty urgent recommendations by predicted demand."""
    recommendations_df = load_recommendations(spark, folder, categories=True)
    return jobs.publish_top_urgent_reorders(
        recommendations_df, Warehouse.at(spark, output)
    ).reported()


def daily_alert(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date = HISTORY.last,
    output: str | None = None,
) -> DataFrame:
    """Publish the daily alert message and return the top ten products it lists."""
    recommendations_df = load_recommendations(spark, folder)
    return publish_alert(
        recommendations_df, Warehouse.at(spark, output), run_date
    ).reported()


def urgent_actions(spark: SparkSession, folder: str, *, count: int = 10) -> DataFrame:
    """Return the largest high-risk, high-priority reorders for the dashboard home page."""
    return browse.get_urgent_reorders(load_recommendations(spark, folder), count)


def recommendation_search(
    spark: SparkSession,
    folder: str,
    *,
    store_id: int | None = None,
    product_id: int | None = None,
    group_id: int | None = None,
    risks: Sequence[str] = (HIGH, MEDIUM),
    priorities: Sequence[str] = (),
    day: date = CUTOFFS.test_end,
    latest_only: bool = False,
    all_days: bool = False,
    orders: Sequence[str] = browse.SORT_ORDERS,
    limit: int = 500,
    page_size: int = 50,
) -> DataFrame:
    """Filter recommendations for one date or all dates and paginate them in each sort order."""
    recommendations_df = load_recommendations(spark, folder, categories=True).drop(
        "risk_explanation"
    )
    filters = (
        store_id,
        product_id,
        group_id,
        risks,
        priorities,
        None if all_days else day,
    )
    filtered_df = materialize(
        browse.filter_recommendations(recommendations_df, *filters, latest_only)
    )
    results_by_sort = {
        sort_by: browse.paginate_recommendations(filtered_df, sort_by, limit, page_size)
        for sort_by in orders
    }
    combined_df = union_with_label(results_by_sort, "sort_by")
    return combined_df if all_days else combined_df.drop("dt")


def latest_risk_counts(
    spark: SparkSession,
    folder: str,
    *,
    store_id: int | None = None,
    group_id: int | None = None,
    day: date = CUTOFFS.test_end,
    latest_only: bool = False,
) -> DataFrame:
    """Count one day's recommendations per risk level by store, product group, both and overall."""
    recommendations_df = load_recommendations(spark, folder, categories=True)
    filters = {"store_id": store_id, "group_id": group_id}
    filtered_df = browse.filter_recommendations(
        recommendations_df, **filters, day=day, latest_only=latest_only
    )
    return filter_by_values(
        browse.count_by_risk(filtered_df),
        store_id=store_id,
        management_group_id=group_id,
    )


def forecast_trends(
    spark: SparkSession,
    folder: str,
    *,
    store_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Compare daily actual and predicted sales per product and per store, with optional ID filters."""
    filtered_df = browse.filter_recommendations(
        load_recommendations(spark, folder), store_id, product_id
    )
    ids_by_scope = {"store": store_id, "product": product_id}
    scopes = [
        scope for scope, entity_id in ids_by_scope.items() if entity_id is not None
    ]
    return filter_by_values(
        browse.get_daily_sales_trends(filtered_df), scope=scopes or None
    )


def product_store_list(
    spark: SparkSession, folder: str, *, product_id: int | None = None
) -> DataFrame:
    """Return the latest recommendation per store-product pair, optionally for a single product."""
    filtered_df = filter_by_values(
        load_recommendations(spark, folder), product_id=product_id
    )
    stores_df = browse.get_stores_per_product(filtered_df)
    return stores_df if product_id is None else stores_df.orderBy("store_id")


def pair_forecast_days(
    spark: SparkSession,
    folder: str,
    *,
    store_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Return daily predictions and prediction errors for each store-product pair."""
    recommendations_df = load_recommendations(spark, folder)
    return browse.with_prediction_error(
        browse.filter_recommendations(recommendations_df, store_id, product_id)
    )


def store_top_products(
    spark: SparkSession, folder: str, *, count: int = 5
) -> DataFrame:
    """Return each store's top ``count`` products by recommended reorder quantity."""
    return browse.top_products_per_store(load_recommendations(spark, folder), count)


def worst_risk_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-risk recommendation for each product and each store."""
    return browse.get_highest_risk_recommendations(load_recommendations(spark, folder))


def store_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's status, advice and ranks by risk and predicted demand."""
    return boards.build_store_dashboard(
        load_store_summary(spark, folder), load_stores(spark, folder)
    )


def product_status_board(
    spark: SparkSession,
    folder: str,
    *,
    department: str | None = None,
    status: str | None = None,
    priority: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Search products and return their department, status, risk rank and stores."""
    dashboard_df = boards.build_product_dashboard(
        load_recommendations(spark, folder, categories=True)
    )
    return boards.search_products(dashboard_df, department, status, priority, keyword)


def product_status_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's status with an explanation and a recommended action."""
    return boards.build_product_advice(
        load_recommendations(spark, folder, categories=True)
    )


def pair_demand_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted demand, demand trend and sales variability per store-product pair."""
    return outlook.demand_outlook(load_recommendations(spark, folder))
