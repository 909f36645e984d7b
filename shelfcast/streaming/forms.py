"""Streaming jobs for manager-submitted forms: ingestion, running totals and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import utc_date
from shelfcast.operations import inventory
from shelfcast.operations.inventory import INVENTORY
from shelfcast.operations.jobs import merge_validated
from shelfcast.operations.records import FORM_ORDER, RecordTable
from shelfcast.operators.latest import latest_per_key
from shelfcast.session import materialize
from shelfcast.sources.merge import merge_by_day
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.dimensions import Dimensions
from shelfcast.streaming.feed import FileStreamSource

INVENTORY_SUBTOTALS = "inventory_subtotals"
INVENTORY_TOTALS = "inventory_totals"
COUNTED_FORMS = "inventory_forms_counted"
HOURLY_FORMS = "inventory_forms_hourly"
HOURLY_ON_TIME_FORMS = "inventory_forms_hourly_punctual"


def ingest_forms(
    feed: FileStreamSource,
    dimensions: Dimensions,
    warehouse: Warehouse,
    table: RecordTable = INVENTORY,
) -> DataFrame:
    """Validate incoming forms, quarantine invalid ones and merge the rest into ``table``."""

    def process_batch(forms: DataFrame) -> None:
        merge_validated(table, materialize(table.check(forms, dimensions)), warehouse)

    return feed.maintain(
        warehouse, table.name, feed.read(warehouse.spark, table.forms), process_batch
    )


def maintain_inventory_totals(
    feed: FileStreamSource, dimensions: Dimensions, warehouse: Warehouse
) -> DataFrame:
    """Ingest inventory forms and publish the table's totals after each batch.

    A revision must replace its record's earlier contribution, so daily subtotals are recomputed
    for the affected days and then summed. All days are recomputed only if the totals are missing
    or their ``records_version`` does not match the inventory table's version.
    """

    def totals_are_current() -> bool:
        if not warehouse.has(INVENTORY_TOTALS):
            return False
        aggregated_version = warehouse.read(INVENTORY_TOTALS).first().records_version
        return aggregated_version == warehouse.version(INVENTORY.name)

    def process_batch(forms: DataFrame) -> None:
        incremental = totals_are_current()
        merged_df = merge_validated(
            INVENTORY, materialize(INVENTORY.check(forms, dimensions)), warehouse
        )
        records = merged_df if incremental else warehouse.read(INVENTORY.name)
        warehouse.replace_days(
            INVENTORY_SUBTOTALS, inventory.compute_daily_subtotals(records), F.col("dt")
        )
        totals = inventory.totals(warehouse.read(INVENTORY_SUBTOTALS))
        version = F.lit(warehouse.version(INVENTORY.name))
        warehouse.replace(
            INVENTORY_TOTALS, totals.withColumn("records_version", version)
        )

    stream_df = feed.read(warehouse.spark, INVENTORY.forms)
    return feed.maintain(warehouse, INVENTORY_TOTALS, stream_df, process_batch)


def count_forms_hourly(
    feed: FileStreamSource, dimensions: Dimensions, warehouse: Warehouse
) -> DataFrame:
    """Count valid inventory forms by hour and stock status, including arbitrarily late ones.

    Duplicates share a submission timestamp, so deduplication only needs the affected date
    partitions of a narrow state table.
    """

    def process_batch(forms: DataFrame) -> None:
        valid_df = INVENTORY.accepted(INVENTORY.check(forms, dimensions))
        submissions = materialize(
            valid_df.select(*FORM_ORDER, "stock_status", "sale_amount")
        )
        submission_date = utc_date("submitted_at")
        deduplicated_df = merge_by_day(
            warehouse, COUNTED_FORMS, submissions, DataFrame.distinct, submission_date
        )
        hourly_counts = inventory.aggregate_forms_by_hour(deduplicated_df)
        warehouse.replace_days(HOURLY_FORMS, hourly_counts, utc_date("window_start"))

    stream_df = feed.read(warehouse.spark, INVENTORY.forms)
    return feed.maintain(warehouse, HOURLY_FORMS, stream_df, process_batch)


def count_on_time_forms_hourly(
    feed: FileStreamSource, dimensions: Dimensions, warehouse: Warehouse, max_delay: str
) -> DataFrame:
    """Like ``count_forms_hourly``, for forms at most ``max_delay`` late, such as "3 days".

    A watermark bounds Spark's state store, so no deduplication table is rewritten and frequent
    small batches are cheap. Forms that arrive later than ``max_delay`` may be dropped.
    """
    stream_df = INVENTORY.check(feed.read(warehouse.spark, INVENTORY.forms), dimensions)
    deduplicated_df = (
        INVENTORY.accepted(stream_df)
        .select(*FORM_ORDER, "stock_status", "sale_amount")
        .withWatermark("submitted_at", max_delay)
        .dropDuplicatesWithinWatermark(["submission_id"])
    )

    def keep_max_counts(counts: DataFrame) -> DataFrame:
        return latest_per_key(
            counts, ["window_start", "window_end", "stock_status"], "forms"
        )

    def process_batch(updated_counts: DataFrame) -> None:
        hourly_counts = materialize(updated_counts)
        day = utc_date("window_start")
        merge_by_day(
            warehouse, HOURLY_ON_TIME_FORMS, hourly_counts, keep_max_counts, day
        )

    counts = inventory.aggregate_forms_by_hour(deduplicated_df)
    return feed.maintain(warehouse, HOURLY_ON_TIME_FORMS, counts, process_batch)
