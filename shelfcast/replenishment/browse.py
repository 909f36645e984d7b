"""Filter, paginate, rank and aggregate recommendations for dashboard views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import exact
from shelfcast.functions.bands import HIGH, LEVELS, level_order
from shelfcast.operators.filters import filter_by_values
from shelfcast.operators.joins import with_group_size
from shelfcast.operators.ranking import (
    SortOrder,
    first_per_group,
    top_n,
    top_n_per_group,
)
from shelfcast.operators.reshape import rollup_by_scope, explode_records
from shelfcast.session import materialize
from shelfcast.sources.schemas import DAILY_KEY, STORE_PRODUCT_KEY

SORT_ORDERS = ("recommended_reorder_qty", "predicted_sales", "stockout_risk")
RECOMMENDATION_COLUMNS = (
    "predicted_sales",
    "stockout_risk",
    "replenishment_priority",
    "recommended_reorder_qty",
)


def quantity_sort_order() -> SortOrder:
    """Order by reorder quantity and date descending, breaking ties by store and product."""
    return [F.desc("recommended_reorder_qty"), F.desc("dt"), *STORE_PRODUCT_KEY]


def risk_sort_order() -> SortOrder:
    """Order by stockout risk, then by ``quantity_sort_order``."""
    return [level_order("stockout_risk"), *quantity_sort_order()]


def filter_recommendations(
    recommendations: DataFrame,
    store_id: int | None = None,
    product_id: int | None = None,
    group_id: int | None = None,
    risks: Sequence[str] | None = None,
    priorities: Sequence[str] | None = None,
    day: date | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Return recommendations matching all given filters. Empty level lists are ignored.

    ``latest_only`` overrides ``day`` with the latest date in the unfiltered input.
    """
    filtered_df = filter_by_values(
        recommendations,
        store_id=store_id,
        product_id=product_id,
        management_group_id=group_id,
        stockout_risk=risks or None,
        replenishment_priority=priorities or None,
        dt=None if latest_only else day,
    )
    if latest_only:
        return filtered_df.filter(
            F.col("dt") == recommendations.agg(F.max("dt")).scalar()
        )
    return filtered_df


def paginate_recommendations(
    recommendations: DataFrame,
    sort_by: str = "recommended_reorder_qty",
    limit: int = 500,
    page_size: int = 50,
    page: int | None = None,
) -> DataFrame:
    """Rank and paginate the top ``limit`` rows by one of ``SORT_ORDERS``; ``page`` selects a page."""
    if sort_by not in SORT_ORDERS:
        raise ValueError(f"sort_by must be one of {SORT_ORDERS}")
    primary_sort = [F.desc(sort_by)]
    if sort_by == "stockout_risk":
        primary_sort = [level_order(sort_by), F.desc("recommended_reorder_qty")]
    paginated_df = top_n(
        recommendations, [*primary_sort, *STORE_PRODUCT_KEY, F.desc("dt")], limit
    ).select(
        "position",
        F.ceil(F.col("position") / page_size).cast("int").alias("page"),
        *DAILY_KEY,
        "management_group_id",
        "actual_sales",
        *RECOMMENDATION_COLUMNS,
    )
    return filter_by_values(paginated_df, page=page)


def get_urgent_reorders(recommendations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top high-risk, high-priority reorders by quantity."""
    urgent_df = filter_by_values(
        recommendations, stockout_risk=HIGH, replenishment_priority=HIGH
    )
    return top_n(urgent_df, quantity_sort_order(), limit).select(
        "position",
        *DAILY_KEY,
        exact.rounded("predicted_sales", 2).alias("expected_demand"),
        "recommended_reorder_qty",
        "risk_explanation",
    )


def count_by_risk(recommendations: DataFrame) -> DataFrame:
    """Roll up risk counts, urgent orders and units by store, product group, both and overall."""
    aggregations = {
        **{
            f"{name.lower()}_count": F.count_if(F.col("stockout_risk") == name)
            for name in LEVELS
        },
        "total_count": F.count("*"),
        "urgent_orders": F.count_if(F.col("replenishment_priority") == HIGH),
        "total_units": F.sum("recommended_reorder_qty"),
    }
    store_key = "store_id"
    group_key = "management_group_id"
    store_group_df = recommendations.groupBy(store_key, group_key).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    scopes = {
        "store_group": [store_key, group_key],
        "store": [store_key],
        "group": [group_key],
        "network": [],
    }
    return rollup_by_scope(
        store_group_df,
        scopes,
        [F.zeroifnull(F.sum(name)).alias(name) for name in aggregations],
    )


def get_daily_sales_trends(recommendations: DataFrame) -> DataFrame:
    """Compare daily actual and predicted sales for each product and each store."""
    return (
        recommendations.select("*", _explode_entity_scopes())
        .groupBy("scope", "entity_id", "dt")
        .agg(
            exact.total("actual_sales", 1).alias("actual_sales"),
            exact.total("predicted_sales", 1).alias("predicted_sales"),
            exact.rounded(F.sum("predicted_sales") - F.sum("actual_sales"), 1).alias(
                "difference"
            ),
            F.sum("recommended_reorder_qty").alias("recommended_reorder_qty"),
        )
    )


def with_prediction_error(recommendations: DataFrame) -> DataFrame:
    """Return each recommendation with its prediction error (predicted minus actual sales)."""
    prediction_error = F.col("predicted_sales") - F.col("actual_sales")
    return recommendations.select(
        *DAILY_KEY,
        "actual_sales",
        *RECOMMENDATION_COLUMNS,
        prediction_error.alias("difference"),
    )


def get_stores_per_product(recommendations: DataFrame) -> DataFrame:
    """Return the latest recommendation per store-product pair, with the product's store count."""
    latest_df = first_per_group(
        recommendations.select(*DAILY_KEY, *RECOMMENDATION_COLUMNS),
        STORE_PRODUCT_KEY,
        [F.desc("dt")],
    )
    return with_group_size(
        materialize(latest_df), "product_id", "stores_carrying"
    ).select(
        "product_id",
        "store_id",
        "stores_carrying",
        F.col("dt").alias("latest_dt"),
        *RECOMMENDATION_COLUMNS,
    )


def top_products_per_store(recommendations: DataFrame, limit: int = 5) -> DataFrame:
    """Return each store's top products by reorder quantity, using each product's peak day."""
    peak_reorders_df = first_per_group(
        recommendations.select(*DAILY_KEY, *RECOMMENDATION_COLUMNS),
        STORE_PRODUCT_KEY,
        quantity_sort_order(),
    )
    sort_order = [F.desc("recommended_reorder_qty"), "product_id"]
    return top_n_per_group(peak_reorders_df, ["store_id"], sort_order, limit).select(
        "store_id", "position", "product_id", "dt", *RECOMMENDATION_COLUMNS
    )


def get_highest_risk_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return the highest-risk recommendation for each product and each store."""
    candidates_df = recommendations.select(
        _explode_entity_scopes(), *DAILY_KEY, *RECOMMENDATION_COLUMNS
    )
    return first_per_group(candidates_df, ["scope", "entity_id"], risk_sort_order())


def _explode_entity_scopes() -> Column:
    scopes = ("product", "store")
    return explode_records(
        {"scope": name, "entity_id": F.col(f"{name}_id")} for name in scopes
    )
