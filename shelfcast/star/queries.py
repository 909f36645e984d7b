"""Query entry points for the raw load and star schema jobs. They write to ``output``, if given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.periods import HISTORY
from shelfcast.session import run_in_parallel
from shelfcast.sources.delivery import delivered_path
from shelfcast.sources.schemas import RAW_EVALUATION, RAW_HISTORY
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star import dimensions, jobs
from shelfcast.star.raw_load import compare_columns, load_raw
from shelfcast.star.tables import PRODUCTS, STORES, load_history


def raw_retail_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load the history and the evaluation week unchanged and summarize the verified tables."""
    return load_raw(folder, Warehouse.at(spark, output)).reported()


def raw_schema_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the source schemas of the history and the evaluation week, column by column."""
    paths = (delivered_path(folder, table) for table in (RAW_HISTORY, RAW_EVALUATION))
    return compare_columns(spark, *paths)


def dim_store_build(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the store dimension and list each store with its city and that city's store count."""
    stores = dimensions.build_store_dimension(load_history(spark, folder))
    published_df = jobs.publish_dimension(STORES, stores, Warehouse.at(spark, output))
    return dimensions.with_stores_in_city(published_df)


def dim_product_build(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the product dimension: one row per product with its latest category hierarchy."""
    products = dimensions.build_product_dimension(load_history(spark, folder))
    return jobs.publish_dimension(PRODUCTS, products, Warehouse.at(spark, output))


def fact_daily_build(
    spark: SparkSession,
    folder: str,
    *,
    trial_rows: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the fact table: one row per store, product and day, with its stockout hours."""
    return jobs.build_star(folder, Warehouse.at(spark, output), trial_rows).reported()


def warehouse_catalog_report(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """List the star schema's columns and row counts, building it first if any table is missing."""
    warehouse = Warehouse(spark, folder)
    if not all(map(warehouse.has, jobs.STAR_TABLES)):
        warehouse = Warehouse.at(spark, output)
        run_in_parallel(
            spark,
            lambda: load_raw(folder, warehouse, {"train": HISTORY}),
            lambda: jobs.build_star(folder, warehouse),
        )
    return jobs.catalog_report(warehouse)
