"""The five recommendation summary tables, and top-N rankings for three of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import exact
from shelfcast.functions.bands import HIGH, LEVELS
from shelfcast.operators.ranking import top_n
from shelfcast.sources.schemas import DAILY_KEY, CATEGORY_HIERARCHY


def overall(recommendations: DataFrame) -> DataFrame:
    """Build the single-row executive summary. Risk and priority metrics are row counts."""
    risk = F.col("stockout_risk")
    priority = F.col("replenishment_priority")
    return recommendations.agg(
        F.count("*").alias("total_predictions"),
        F.count_distinct("store_id").alias("total_stores"),
        F.count_distinct("product_id").alias("total_products"),
        exact.total("actual_sales").alias("total_actual_sales"),
        exact.total("predicted_sales").alias("total_predicted_sales"),
        exact.mean("actual_sales", 4).alias("avg_actual_sales"),
        exact.mean("predicted_sales", 4).alias("avg_predicted_sales"),
        *(
            F.count_if(risk == level).alias(f"{level.lower()}_risk_products")
            for level in LEVELS
        ),
        *(
            F.count_if(priority == level).alias(f"{level.lower()}_priority_reorders")
            for level in LEVELS
        ),
        exact.mean("recommended_reorder_qty", 2).alias("avg_reorder_qty"),
    )


def summarize_by_store(recommendations: DataFrame) -> DataFrame:
    """Aggregate demand, risk and urgent reorders per store; ``products`` counts product-days."""
    return recommendations.groupBy("store_id").agg(
        *_figures("products", "high_risk_products")
    )


def summarize_by_product(recommendations: DataFrame) -> DataFrame:
    """Aggregate demand, risk and urgent reorders per product, across all stores and days."""
    return recommendations.groupBy("product_id", *CATEGORY_HIERARCHY).agg(
        *product_aggregates()
    )


def product_aggregates() -> list[Column]:
    """Return the aggregate expressions used by ``summarize_by_product``."""
    return _figures("observations", "high_risk_days")


def summarize_by_category(product_summary: DataFrame) -> DataFrame:
    """Roll up the published ``summarize_by_product`` metrics to full category paths."""
    return product_summary.groupBy(*CATEGORY_HIERARCHY).agg(
        F.count("*").alias("products"),
        exact.total(exact.as_decimal("total_sales", 2)).alias("total_sales"),
        exact.total(exact.as_decimal("predicted_sales", 2)).alias("predicted_sales"),
        F.sum("high_risk_days").alias("high_risk_days"),
        F.sum("urgent_reorders").alias("urgent_reorders"),
        exact.mean(exact.as_decimal("avg_reorder_qty", 2), 2).alias("avg_reorder_qty"),
        exact.percentage(F.sum("high_risk_days"), F.sum("observations")).alias(
            "high_risk_pct"
        ),
    )


def get_top_urgent_reorders(recommendations: DataFrame, limit: int = 20) -> DataFrame:
    """Return the HIGH priority recommendations with the highest predicted demand."""
    urgent_df = recommendations.filter(F.col("replenishment_priority") == HIGH).select(
        *DAILY_KEY,
        *CATEGORY_HIERARCHY,
        "actual_sales",
        "predicted_sales",
        "stockout_risk",
        "recommended_reorder_qty",
        "replenishment_priority",
    )
    order_by = (
        F.desc("predicted_sales"),
        F.desc("recommended_reorder_qty"),
        *DAILY_KEY,
    )
    return top_n(urgent_df, order_by, limit)


def get_top_stores(store_summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top stores by high-risk row count, then by predicted sales."""
    return top_n(
        store_summary,
        (F.desc("high_risk_products"), F.desc("predicted_sales"), "store_id"),
        limit,
    )


def get_top_products(product_summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by urgent reorder count, then by predicted sales."""
    order_by = (F.desc("urgent_reorders"), F.desc("predicted_sales"), "product_id")
    return top_n(product_summary, order_by, limit)


def get_top_categories(category_summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top category paths by urgent reorder count, then by high-risk percentage."""
    return top_n(
        category_summary,
        (F.desc("urgent_reorders"), F.desc("high_risk_pct"), *CATEGORY_HIERARCHY),
        limit,
    )


def _figures(row_count_alias: str, high_risk_count_alias: str) -> list[Column]:
    is_high_risk = F.col("stockout_risk") == HIGH
    return [
        F.count("*").alias(row_count_alias),
        exact.total("actual_sales").alias("total_sales"),
        exact.total("predicted_sales").alias("predicted_sales"),
        F.count_if(is_high_risk).alias(high_risk_count_alias),
        F.count_if(F.col("replenishment_priority") == HIGH).alias("urgent_reorders"),
        exact.mean("recommended_reorder_qty", 2).alias("avg_reorder_qty"),
        exact.percent_matching(is_high_risk).alias("high_risk_pct"),
    ]
