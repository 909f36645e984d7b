"""Query entry points that stream all available files and write to ``output``, if given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operations.inventory import INVENTORY
from shelfcast.operations.records import AUDIT_COLUMNS
from shelfcast.sources.schemas import DAILY_KEY
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import FACTS, load_dimensions
from shelfcast.streaming import forms, reports
from shelfcast.streaming.feed import FileStreamSource


def stream_inventory_intake(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Validate and merge all streamed forms, then return the inventory table."""
    feed, warehouse = _init_source_and_warehouse(folder, Warehouse.at(spark, output))
    records = forms.ingest_forms(feed, load_dimensions(spark, folder), warehouse)
    return records.drop(INVENTORY.id_column, *AUDIT_COLUMNS)


def stream_inventory_summary(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Stream all forms and return the inventory table's running totals."""
    feed, warehouse = _init_source_and_warehouse(folder, Warehouse.at(spark, output))
    totals = forms.maintain_inventory_totals(
        feed, load_dimensions(spark, folder), warehouse
    )
    return totals.drop("records_version")


def stream_inventory_hourly(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Count streamed inventory forms by submission hour and stock status."""
    feed, warehouse = _init_source_and_warehouse(folder, Warehouse.at(spark, output))
    return forms.count_forms_hourly(feed, load_dimensions(spark, folder), warehouse)


def stream_fact_merge(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Stream the history and the evaluation week, then return the merged fact table."""
    feed, warehouse = _init_source_and_warehouse(folder, Warehouse.at(spark, output))
    reports.merge_reports(feed, warehouse)
    facts = warehouse.read(FACTS, bookkeeping=True).withColumnRenamed(
        "_record_id", "record_id"
    )
    return facts.select(
        *DAILY_KEY,
        "record_id",
        "sale_amount",
        "discount",
        "total_stockout_hours",
        "stockout_flag",
    )


def stream_stockout_risk(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Stream the history and return the current stockout risk per store-product pair."""
    return reports.track_stockout_risk(
        *_init_source_and_warehouse(folder, Warehouse.at(spark, output))
    )


def _init_source_and_warehouse(
    folder: str, warehouse: Warehouse
) -> tuple[FileStreamSource, Warehouse]:
    return FileStreamSource(folder, f"{warehouse.root}/restart"), warehouse
