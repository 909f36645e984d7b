"""Load recommendation tables from ``data_dir``, recomputing them if they are missing or stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.tables import (
    PREDICTION_SOURCES,
    PREDICTIONS,
    load_predictions,
)
from shelfcast.replenishment import summaries
from shelfcast.replenishment.recommendations import (
    with_recommendations,
    build_recommendation_table,
)
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import PRODUCTS, load_products

RECOMMENDATIONS = "forecast_recommendations"
OVERALL_SUMMARY = "business_kpis"
STORE_SUMMARY = "store_recommendations"
PRODUCT_SUMMARY = "product_recommendations"
CATEGORY_SUMMARY = "category_summary"
TOP_URGENT_REORDERS = "dashboard_top20"
RECOMMENDATION_SOURCES = (*PREDICTION_SOURCES, PREDICTIONS, PRODUCTS)
SUMMARY_SOURCES = (*RECOMMENDATION_SOURCES, RECOMMENDATIONS)


def load_recommendations(
    spark: SparkSession, data_dir: str, categories: bool = False
) -> DataFrame:
    """Load the recommendations. When recomputed, category paths need a join and so are opt-in."""

    def compute_recommendations() -> DataFrame:
        predictions = load_predictions(spark, data_dir)
        if categories:
            return build_recommendation_table(
                predictions, load_products(spark, data_dir)
            )
        return with_recommendations(predictions)

    return Warehouse(spark, data_dir).read_or(RECOMMENDATIONS, compute_recommendations)


def load_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recommendations aggregated by store."""
    return Warehouse(spark, data_dir).read_or(
        STORE_SUMMARY,
        lambda: summaries.summarize_by_store(load_recommendations(spark, data_dir)),
    )


def load_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recommendations aggregated by product."""
    return Warehouse(spark, data_dir).read_or(
        PRODUCT_SUMMARY,
        lambda: summaries.summarize_by_product(
            load_recommendations(spark, data_dir, categories=True)
        ),
    )
