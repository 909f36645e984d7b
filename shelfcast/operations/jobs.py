"""Jobs that merge batches of forms into the operational tables and export the decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import utc_date
from shelfcast.operations import inventory
from shelfcast.operations.inventory import INVENTORY
from shelfcast.operations.records import AUDIT_COLUMNS, RecordTable
from shelfcast.operators.ranking import first_per_group
from shelfcast.outcome import JobResult
from shelfcast.session import run_in_parallel, materialize
from shelfcast.sources.merge import merge_by_day, merge_by_key
from shelfcast.sources.warehouse import Warehouse, collect_day_partitions
from shelfcast.star.dimensions import Dimensions

DECISION_HISTORY = "decision_history"
BLOCKED_FORMS = f"blocked/{INVENTORY.forms}"


def quarantine_table_name(table: RecordTable) -> str:
    """Return the name of the table that stores raw rejected forms with their ``reason``."""
    return f"quarantine/{table.forms}"


def receipts_table_name(table: RecordTable) -> str:
    """Return the name of the table where ``save_with_receipts`` stores one receipt per form."""
    return f"receipts/{table.forms}"


def quarantine_rejected(
    table: RecordTable, validated: DataFrame, warehouse: Warehouse
) -> None:
    """Merge rejected forms into the quarantine table, deduplicated by submission ID."""
    _store_forms(warehouse, quarantine_table_name(table), table.rejected(validated))


def merge_validated(
    table: RecordTable, validated: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge accepted forms into the target table and rejected forms into its quarantine table.

    Returns the written records, which are whole partitions if the table is partitioned by day.
    Both merges are idempotent, so the batch can be retried if either fails.
    """
    written, _ = run_in_parallel(
        warehouse.spark,
        lambda: _merge_records(table, table.as_records(validated), warehouse),
        lambda: quarantine_rejected(table, validated, warehouse),
    )
    return written


def upsert_forms(
    table: RecordTable, forms: DataFrame, catalog: Dimensions, warehouse: Warehouse
) -> JobResult:
    """Validate and upsert a batch of forms, and return the full updated table.

    The result includes a report of each record in the batch and whether the batch created it.
    """
    validated = materialize(table.check(forms, catalog))
    receipts = table.receipts(validated, merge_validated(table, validated, warehouse))
    by_record = receipts.filter("saved").groupBy(table.id_column, *table.key)
    reports = {
        f"{table.name} new and updated": by_record.agg(F.max("is_new").alias("is_new"))
    }
    return JobResult(warehouse.read(table.name).drop(*AUDIT_COLUMNS), reports).filed_in(
        warehouse
    )


def save_with_receipts(
    table: RecordTable, forms: DataFrame, catalog: Dimensions, warehouse: Warehouse
) -> JobResult:
    """Merge a batch of forms, write a receipt for each, and return the receipts of all batches.

    Receipts are written after the merge, so a form is only marked saved once its record is stored.
    """
    validated = materialize(table.check(forms, catalog))
    receipts = materialize(
        table.receipts(validated, merge_validated(table, validated, warehouse))
    )

    def dedupe(df: DataFrame) -> DataFrame:
        return first_per_group(df, ["submission_id"], [F.desc("saved")])

    merge_by_day(
        warehouse,
        receipts_table_name(table),
        receipts,
        dedupe,
        utc_date("submitted_at"),
    )
    return JobResult(warehouse.read(receipts_table_name(table)))


def merge_with_overwrite_check(
    forms: DataFrame, catalog: Dimensions, warehouse: Warehouse
) -> JobResult:
    """Merge inventory forms, overwriting a record only if the form sets ``update_existing``.

    The batch is compared with the existing records in its day partitions; earlier forms aren't
    needed. Blocked forms are stored as submitted. Returns the full updated table.
    """
    validated = materialize(INVENTORY.check(forms, catalog))
    accepted = INVENTORY.accepted(validated)
    existing = INVENTORY.as_records(validated).limit(0)
    if warehouse.has(INVENTORY.name):
        existing = warehouse.read(
            INVENTORY.name, collect_day_partitions(accepted, F.col(INVENTORY.day))
        )
    outcomes = materialize(inventory.classify_upserts(accepted, existing))
    conflicts = outcomes.filter("outcome = 'blocked'")
    blocked, allowed = (
        validated.join(conflicts, "submission_id", how) for how in ("semi", "anti")
    )
    duplicates = INVENTORY.rejected(blocked.withColumn("reason", F.lit("duplicate")))
    records = inventory.preserve_creation_metadata(
        INVENTORY.as_records(allowed), existing
    )
    run_in_parallel(
        warehouse.spark,
        lambda: _merge_records(INVENTORY, records, warehouse),
        lambda: _store_forms(warehouse, BLOCKED_FORMS, duplicates),
        lambda: quarantine_rejected(INVENTORY, validated, warehouse),
    )
    merged = inventory.with_current_submission_id(warehouse.read(INVENTORY.name))
    return JobResult(merged, {"guarded forms": outcomes}).filed_in(warehouse)


def export_decision_history(history: DataFrame, warehouse: Warehouse) -> JobResult:
    """Export the output of ``decisions.history`` as CSV, preserving row order across files."""
    folder = warehouse.export_csv(DECISION_HISTORY, history)
    return JobResult(history, exports={DECISION_HISTORY: folder})


def _merge_records(
    table: RecordTable, records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    if table.day:
        return merge_by_day(
            warehouse, table.name, records, table.fold, F.col(table.day)
        )
    return merge_by_key(warehouse, table.name, records, table.fold, table.key)


def _store_forms(warehouse: Warehouse, table: str, forms: DataFrame) -> None:
    def dedupe(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["submission_id"])

    merge_by_day(warehouse, table, forms, dedupe, utc_date("submitted_at"))
