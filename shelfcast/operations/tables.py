"""Load operational tables from ``folder`` if up to date, or derive them from its source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operations.records import RecordTable
from shelfcast.sources.delivery import read_table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.dimensions import Dimensions
from shelfcast.star.tables import load_dimensions


def load_validated_forms(
    spark: SparkSession,
    folder: str,
    table: RecordTable,
    catalog: Dimensions | None = None,
) -> DataFrame:
    """Load the table's forms with their rejection ``reason``. Pass ``catalog`` to reuse it."""
    forms = read_table(spark, folder, table.forms)
    return table.check(forms, catalog or load_dimensions(spark, folder))


def load_records(
    spark: SparkSession,
    folder: str,
    table: RecordTable,
    catalog: Dimensions | None = None,
) -> DataFrame:
    """Load the current records, falling back to rebuilding them from all forms."""
    return Warehouse(spark, folder).read_or(
        table.name,
        lambda: table.fold(
            table.as_records(load_validated_forms(spark, folder, table, catalog))
        ),
    )
