"""Query entry points for unified insights. Published tables are written to ``output``, if set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.basket.tables import load_department_signals
from shelfcast.insights import jobs, unified
from shelfcast.replenishment.tables import load_product_summary
from shelfcast.sources.warehouse import Warehouse


def unified_product_intelligence(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish one recommendation per product from its risk and the produce reorder signal."""
    products_df = load_product_summary(spark, folder)
    signals_df = load_department_signals(spark, folder)
    return jobs.publish_intelligence(
        products_df, signals_df, Warehouse.at(spark, output)
    ).reported()


def unified_product_search(
    spark: SparkSession, folder: str, *, risk_level: str | None = None, count: int = 100
) -> DataFrame:
    """Return unified recommendations for the top products by high-risk percentage."""
    products_df = load_product_summary(spark, folder)
    signals_df = load_department_signals(spark, folder)
    return unified.riskiest(
        unified.build_product_intelligence(products_df, signals_df), risk_level, count
    )


def bi_report_extracts(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the four BI extracts and return their summary metrics."""
    return jobs.refresh_extracts(folder, Warehouse.at(spark, output)).reported()
