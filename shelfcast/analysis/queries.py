"""Query entry points that run the business analyses on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analysis import influences, jobs, performance, stockouts
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import load_facts, load_history, load_products


def kpi_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return network-wide size, sales and stockout KPIs in one row."""
    return performance.network(load_facts(spark, folder))


def daily_sales_trend(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Return daily sales and stockouts, publishing a new trend table if it is missing or stale."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.is_current(jobs.DAILY_TREND):
        warehouse = Warehouse.at(spark, output)
        jobs.publish_daily_trend(folder, warehouse)
    return jobs.load_daily_trend(folder, warehouse)


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, product count and stockouts per store over the full history."""
    return performance.build_store_scorecard(load_facts(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, store count and stockouts per product over the full history."""
    return performance.build_product_scorecard(load_facts(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and stockouts per category at all four levels of the hierarchy."""
    return performance.build_category_scorecard(
        load_facts(spark, folder), load_products(spark, folder)
    )


def hourly_stock_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's sales and stockout rate by hour of day."""
    return performance.aggregate_by_store_hour(load_history(spark, folder))


def sales_driver_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by discount, holiday, promotion, rain, temperature and stockout."""
    return influences.aggregate_sales_by_factor(load_facts(spark, folder))


def weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation of daily sales with rain, temperature, humidity and wind."""
    return influences.compute_weather_correlations(load_facts(spark, folder))


def stockout_calendar_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Return stockouts and sales by weekday and by holiday flag."""
    return stockouts.aggregate_by_calendar(load_facts(spark, folder))


def stockout_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of store-product days and their average sales by stockout duration."""
    return stockouts.aggregate_by_severity(load_facts(spark, folder))


def demand_stockout_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return stockout rates by demand quintile, with the overall demand-stockout correlation."""
    return stockouts.aggregate_by_demand_group(load_facts(spark, folder))


def replenishment_risk_top20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 products by combined rank of demand, stockout rate and sales volume."""
    return stockouts.get_highest_risk_products(load_facts(spark, folder))
