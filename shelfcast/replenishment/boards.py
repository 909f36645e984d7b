"""Status dashboards that classify and rank stores and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bands import HIGH, LOW, MEDIUM, level, relabel
from shelfcast.operators.filters import filter_by_values
from shelfcast.operators.joins import lookup_join, with_group_size
from shelfcast.operators.ranking import with_row_number
from shelfcast.replenishment.summaries import product_aggregates

STATUSES = {HIGH: "Action Required", MEDIUM: "Attention", LOW: "Good"}
STORE_ADVICE = {
    "Action Required": "Shelves run empty often here. Settle the high-risk reorders today.",
    "Attention": "Some lines are running short. Check them before the next delivery.",
    "Good": "Stock keeps up with demand. Stay with the usual delivery plan.",
}
PRODUCT_ADVICE = {
    "Action Required": "Raise its orders across the network.",
    "Attention": "Check the affected stores before their next delivery.",
    "Good": "No change is needed.",
}
# Display names keyed by management group ID.
DEPARTMENT_NAMES = {
    0: "Leafy & Green Vegetables",
    1: "Root Vegetables & Tubers",
    2: "Fresh Fruits & Berries",
    3: "Herbs & Seasonings",
    4: "Specialty & Organic Produce",
    5: "Pre-cut & Packaged Fresh",
    6: "General Perishable Produce",
}


def build_store_dashboard(store_summary: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each store's status, advice and ranks by risk and predicted demand."""
    dashboard_df = store_summary.select("store_id", "high_risk_pct", "predicted_sales")
    dashboard_df = with_row_number(
        dashboard_df, [F.desc("high_risk_pct"), "store_id"], "risk_position"
    )
    dashboard_df = with_row_number(
        dashboard_df, [F.desc("predicted_sales"), "store_id"], "demand_position"
    )
    status = relabel(
        level(F.col("high_risk_pct"), high_from=15, medium_from=10), STATUSES
    )
    dashboard_df = with_group_size(
        dashboard_df.withColumn("status", status), "status", "stores_in_status"
    )
    return lookup_join(dashboard_df, stores, ["store_id"], "left").select(
        "store_id",
        "city_id",
        "high_risk_pct",
        "predicted_sales",
        "status",
        "stores_in_status",
        "risk_position",
        "demand_position",
        relabel(F.col("status"), STORE_ADVICE).alias("advice"),
    )


def product_risk_level() -> Column:
    """Classify a product's risk level by its percentage of high-risk store-days."""
    return level(F.col("high_risk_pct"), high_from=50, medium_from=20)


def build_product_dashboard(recommendations: DataFrame) -> DataFrame:
    """Return each product's department, status, risk rank and the stores that carry it.

    ``store_ids`` is deduplicated across dates and duplicate rows.
    """
    return _rank_products(
        recommendations, "store_ids", F.sort_array(F.collect_set("store_id"))
    )


def search_products(
    board: DataFrame,
    department: str | None = None,
    status: str | None = None,
    priority: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Filter the product dashboard. ``keyword`` searches department and ID, case-insensitively."""
    filtered_df = filter_by_values(
        board, department=department, status=status, priority=priority
    )
    if not (keyword and keyword.strip()):
        return filtered_df
    search_term = keyword.strip().lower()
    matches_id = F.col("product_id").cast("string").contains(search_term)
    return filtered_df.filter(F.lower("department").contains(search_term) | matches_id)


def build_product_advice(recommendations: DataFrame) -> DataFrame:
    """Return each product's status with an explanation and a recommended action."""
    ranked_df = _rank_products(
        recommendations, "stores", F.count_distinct("store_id").cast("int")
    )
    advice = F.format_string(
        "At high risk on %d%% of its store-days. %s",
        F.round("high_risk_pct").cast("int"),
        relabel(F.col("status"), PRODUCT_ADVICE),
    )
    columns = ("attention_position", "product_id", "department", "status")
    return ranked_df.select(*columns, "stores", advice.alias("advice"))


def _rank_products(
    recommendations: DataFrame, store_agg_name: str, store_agg: Column
) -> DataFrame:
    group_id = F.col("management_group_id")
    products_df = recommendations.groupBy("product_id", group_id).agg(
        *product_aggregates(), store_agg.alias(store_agg_name)
    )
    fallback_department = F.concat(F.lit("Category "), group_id.cast("string"))
    dashboard_df = products_df.select(
        "product_id",
        F.coalesce(relabel(group_id, DEPARTMENT_NAMES), fallback_department).alias(
            "department"
        ),
        "high_risk_pct",
        "predicted_sales",
        relabel(product_risk_level(), STATUSES).alias("status"),
        product_risk_level().alias("priority"),
        store_agg_name,
    )
    sort_order = [F.desc("high_risk_pct"), F.desc("predicted_sales"), "product_id"]
    ranked_df = with_row_number(dashboard_df, sort_order, "attention_position")
    return with_group_size(ranked_df, "status", "products_in_status").select(
        *dashboard_df.drop(store_agg_name).columns,
        "products_in_status",
        "attention_position",
        store_agg_name,
    )
