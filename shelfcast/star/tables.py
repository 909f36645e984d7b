"""Read star schema tables from ``folder`` if up to date, otherwise derive them from its raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.delivery import read_table, table_path
from shelfcast.sources.schemas import RAW_EVALUATION, RAW_HISTORY
from shelfcast.sources.warehouse import Warehouse, visible
from shelfcast.star import dimensions
from shelfcast.star.facts import build_daily_facts

FACTS = "fact_daily_sales"
STORES = "dim_store"
PRODUCTS = "dim_product"
REJECTED_REPORTS = "quarantine/daily_reports"


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load all raw historical daily reports."""
    return read_table(spark, folder, RAW_HISTORY)


def load_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table: one row per store, product and day."""
    return Warehouse(spark, folder).read_or(
        FACTS, lambda: build_daily_facts(load_history(spark, folder))
    )


def load_evaluation_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the evaluation week's facts, or all facts if the warehouse has no evaluation table."""
    if Warehouse(spark, folder).has(FACTS):
        if not files.exists(spark, table_path(spark, folder, RAW_EVALUATION)):
            return load_facts(spark, folder)
    return build_daily_facts(read_table(spark, folder, RAW_EVALUATION))


def load_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Load the store dimension: each store with its city."""
    return Warehouse(spark, folder).read_or(
        STORES,
        lambda: visible(dimensions.build_store_dimension(load_history(spark, folder))),
    )


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product dimension: each product with its category hierarchy."""
    return Warehouse(spark, folder).read_or(
        PRODUCTS,
        lambda: visible(
            dimensions.build_product_dimension(load_history(spark, folder))
        ),
    )


def load_dimensions(spark: SparkSession, folder: str) -> dimensions.Dimensions:
    """Load the store and product dimensions, deriving both in one scan if either is missing."""
    warehouse = Warehouse(spark, folder)
    if warehouse.has(STORES) and warehouse.has(PRODUCTS):
        return dimensions.Dimensions(warehouse.read(STORES), warehouse.read(PRODUCTS))
    derived = dimensions.build_dimensions(load_history(spark, folder))
    return dimensions.Dimensions(*map(visible, derived))
