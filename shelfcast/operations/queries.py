"""Queries over forms, records and alerts. Queries that write data use ``output`` if provided."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operations import alerts, decisions, inventory, jobs
from shelfcast.operations.alerts import ALERT_ACTIONS
from shelfcast.operations.decisions import DECISIONS
from shelfcast.operations.inventory import INVENTORY
from shelfcast.operations.records import RecordTable
from shelfcast.operations.tables import load_validated_forms, load_records
from shelfcast.operators.reshape import union_with_label
from shelfcast.periods import CUTOFFS, EVALUATION_WEEK, HISTORY
from shelfcast.replenishment.browse import filter_recommendations
from shelfcast.replenishment.tables import load_recommendations
from shelfcast.session import run_in_parallel, materialize
from shelfcast.sources.delivery import read_table
from shelfcast.sources.schemas import STORE_PRODUCT_KEY
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import load_dimensions

SECOND_RUN_FROM = datetime(2024, 6, 25, 12, tzinfo=timezone.utc)


def inventory_update_validation(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Validate inventory forms and quarantine rejected ones with the first rule they failed."""
    validated = materialize(load_validated_forms(spark, folder, INVENTORY))
    jobs.quarantine_rejected(INVENTORY, validated, Warehouse.at(spark, output))
    return inventory.get_validation_results(validated)


def inventory_update_upsert(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Upsert valid inventory forms into one record per day, store and product."""
    return _upsert_forms(folder, INVENTORY, Warehouse.at(spark, output))


def inventory_duplicate_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each valid form as an insert, an update or a blocked duplicate."""
    accepted = INVENTORY.accepted(load_validated_forms(spark, folder, INVENTORY))
    return inventory.classify_upserts(accepted)


def inventory_guarded_merge(
    spark: SparkSession,
    folder: str,
    *,
    cut: datetime = SECOND_RUN_FROM,
    output: str | None = None,
) -> DataFrame:
    """Merge forms in two batches split at ``cut``; overwrites require ``update_existing``."""
    forms = read_table(spark, folder, INVENTORY.forms)
    catalog = load_dimensions(spark, folder)
    warehouse = Warehouse.at(spark, output)
    before_cutoff = F.col("submitted_at") < cut
    jobs.merge_with_overwrite_check(forms.filter(before_cutoff), catalog, warehouse)
    return jobs.merge_with_overwrite_check(
        forms.filter(~before_cutoff), catalog, warehouse
    ).reported()


def recent_inventory_updates(
    spark: SparkSession, folder: str, *, count: int = 10
) -> DataFrame:
    """Return the most recently updated inventory records with their city and product group."""
    catalog = load_dimensions(spark, folder)
    records = load_records(spark, folder, INVENTORY, catalog)
    return inventory.get_recently_updated(records, catalog, count)


def inventory_update_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise inventory records, stores, products, sales and stock statuses in one row."""
    return inventory.totals(
        inventory.compute_daily_subtotals(load_records(spark, folder, INVENTORY))
    )


def decision_upsert(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Upsert valid decisions by day, store and product, keeping the first ``recommended_qty``."""
    return _upsert_forms(folder, DECISIONS, Warehouse.at(spark, output))


def decision_history_export(
    spark: SparkSession,
    folder: str,
    *,
    today: date = EVALUATION_WEEK.last,
    days: int | None = 7,
    store_id: int | None = None,
    product_id: int | None = None,
    status: str | None = None,
    newest_first: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Export and return recent decisions with catalog details and the final order quantity."""
    catalog = load_dimensions(spark, folder)
    records = load_records(spark, folder, DECISIONS, catalog)
    history = decisions.history(
        records, catalog, today, days, store_id, product_id, status, newest_first
    )
    return jobs.export_decision_history(history, Warehouse.at(spark, output)).reported()


def decision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count decisions by status and sum approved units: overall, per store and per product."""
    return decisions.summarise_decisions(load_records(spark, folder, DECISIONS))


def form_save_receipts(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Save inventory and decision forms and return a receipt for each.

    A receipt shows whether the form created a record, matched an existing one or was rejected.
    """
    catalog = load_dimensions(spark, folder)
    warehouse = Warehouse.at(spark, output)

    def save_forms(table: RecordTable) -> DataFrame:
        forms = read_table(spark, folder, table.forms)
        receipts = jobs.save_with_receipts(table, forms, catalog, warehouse).reported()
        key_cols = (F.col(table.day).alias("record_date"), *STORE_PRODUCT_KEY)
        stored_id = F.col(table.id_column).alias("stored_id")
        return receipts.select(
            "submission_id", "saved", "is_new", "reason", *key_cols, stored_id
        )

    results = run_in_parallel(
        spark, lambda: save_forms(INVENTORY), lambda: save_forms(DECISIONS)
    )
    return union_with_label(dict(zip(("inventory", "decision"), results)), "form_type")


def replenishment_worklist(
    spark: SparkSession,
    folder: str,
    *,
    day: date = CUTOFFS.test_end,
    latest_only: bool = False,
    today: date = HISTORY.last,
) -> DataFrame:
    """Return one day's or the latest recommendations with today's decision or a pending status."""
    recommendations = load_recommendations(spark, folder)
    filtered = filter_recommendations(recommendations, day=day, latest_only=latest_only)
    return decisions.build_worklist(
        filtered, load_records(spark, folder, DECISIONS), today
    )


def alert_action_upsert(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Upsert valid alert forms into one current status per store and product."""
    return _upsert_forms(folder, ALERT_ACTIONS, Warehouse.at(spark, output)).drop(
        "created_at"
    )


def actionable_alerts(
    spark: SparkSession,
    folder: str,
    *,
    status: str | None = None,
    risk: str | None = None,
    priority: str | None = None,
    store_id: int | None = None,
    product_id: int | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return the most urgent open, reviewed and resolved stockout alerts."""
    recommendations = load_recommendations(spark, folder)
    actions = load_records(spark, folder, ALERT_ACTIONS)
    return alerts.get_actionable_alerts(
        recommendations, actions, status, risk, priority, store_id, product_id, limit
    )


def alerts_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row counting open, high-risk, medium-risk, resolved and reviewed alerts."""
    actions = load_records(spark, folder, ALERT_ACTIONS)
    return alerts.summarise_alerts(load_recommendations(spark, folder), actions)


def _upsert_forms(folder: str, table: RecordTable, warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    forms = read_table(spark, folder, table.forms)
    catalog = load_dimensions(spark, folder)
    return jobs.upsert_forms(table, forms, catalog, warehouse).reported()
