"""Validate and deduplicate daily reports to build the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import hourly
from shelfcast.operators.checks import any_null
from shelfcast.operators.latest import latest_per_key
from shelfcast.sources.schemas import (
    CONTEXT_COLUMNS,
    DAILY_KEY,
    STORE_PRODUCT_KEY,
    RAW_HISTORY,
    SCHEMAS,
)

REQUIRED_COLUMNS = tuple(
    name for name in SCHEMAS[RAW_HISTORY].names if name != hourly.SALES
)
FACT_COLUMNS = (
    *DAILY_KEY,
    "sale_amount",
    "stock_hour6_22_cnt",
    "total_stockout_hours",
    "stockout_flag",
    *CONTEXT_COLUMNS,
)
# Stored on every fact and dimension row to identify its source report.
LINEAGE_COLUMNS = ("_delivery", "_record_id")
HISTORY_DELIVERY_NUMBER = 0


def complete_reports(reports: DataFrame) -> DataFrame:
    """Return reports with no nulls in required columns; only the hourly sales may be null."""
    return reports.filter(~any_null(REQUIRED_COLUMNS))


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return incomplete reports with an added ``reason`` listing their null required columns."""
    missing_columns = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in REQUIRED_COLUMNS)
    )
    reason = F.concat(F.lit("missing "), missing_columns)
    return reports.filter(any_null(REQUIRED_COLUMNS)).withColumn("reason", reason)


def build_fact_candidates(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert complete reports to fact rows plus ``extra_columns``, without deduplicating.

    The hourly arrays are reduced to scalars here, so they are never shuffled.
    """
    derived_columns = {
        "total_stockout_hours": hourly.stockout_hours(),
        "stockout_flag": F.array_position(hourly.STATUS, hourly.OUT_OF_STOCK) > 0,
    }
    return (
        complete_reports(reports)
        .withColumns(derived_columns)
        .select(*FACT_COLUMNS, *extra_columns)
    )


def standing_reports(reports: DataFrame) -> DataFrame:
    """Return the latest complete report per store, product and day as a fact with ``record_id``.

    Incomplete reports are dropped first, so an invalid correction never replaces an earlier report.
    """
    return latest_per_key(
        build_fact_candidates(reports, "record_id"), DAILY_KEY, "record_id"
    )


def build_daily_facts(reports: DataFrame) -> DataFrame:
    """Build the fact table from ``reports``, with one row per store, product and day."""
    return standing_reports(reports).drop("record_id")


def with_lineage(
    df: DataFrame, delivery_number: Column | int = HISTORY_DELIVERY_NUMBER
) -> DataFrame:
    """Replace ``record_id`` with the lineage columns needed to merge in later reports."""
    return df.withColumns(
        dict(zip(LINEAGE_COLUMNS, (F.lit(delivery_number), df.record_id)))
    ).drop("record_id")


def get_earliest_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by date, store and product, for previews and trial loads."""
    return df.orderBy(
        *(F.asc_nulls_last(name) for name in ("dt", *STORE_PRODUCT_KEY))
    ).limit(limit)
