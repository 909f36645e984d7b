"""Validation and reporting for inventory forms: manager-reported daily sales and stock status."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bands import first_match
from shelfcast.functions.dates import utc_date
from shelfcast.functions.text import is_null_or_not_in, parse_iso_date, parse_number
from shelfcast.operations.records import (
    AUDIT_COLUMNS,
    FORM_ORDER,
    RecordTable,
    clean_note,
)
from shelfcast.operators.checks import any_null
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ranking import top_n
from shelfcast.operators.running import (
    running_max,
    running_min,
    with_running_aggregates,
)
from shelfcast.sources.schemas import INVENTORY_FORMS, STORE_PRODUCT_KEY
from shelfcast.star.dimensions import Dimensions

RECORD_KEY = ("dt", *STORE_PRODUCT_KEY)
MAX_NUMERIC_VALUE = Decimal("99999999.99")
# Valid stock statuses, keyed by the name of their count column.
STOCK_STATUSES = {
    "out_of_stock_count": "Out of Stock",
    "low_stock_count": "Low Stock",
    "in_stock_count": "In Stock",
}
_TRUE_VALUES = ("1", "Yes")


def _parsed_columns() -> dict[str, Column]:
    return {
        "day": parse_iso_date("dt"),
        "sales": parse_number("sale_amount"),
        "percent_off": parse_number("discount"),
    }


def _rejection_rules() -> dict[str, Column]:
    day = F.col("day")
    sales = F.col("sales")
    discount = F.col("percent_off")
    return {
        "date_required": F.isnull("dt"),
        "date_invalid": day.isNull(),
        "date_future": day > utc_date("submitted_at"),
        "id_required": any_null(STORE_PRODUCT_KEY),
        "sales_not_number": _is_invalid_number(sales),
        "sales_negative": sales < 0,
        "status_invalid": is_null_or_not_in(
            F.col("stock_status"), STOCK_STATUSES.values()
        ),
        "discount_not_number": _is_invalid_number(discount),
        "discount_range": ~discount.between(0, 100),
    }


def _is_invalid_number(number: Column) -> Column:
    return F.coalesce(F.abs(number) > MAX_NUMERIC_VALUE, F.lit(True))


def _cleaned_columns() -> dict[str, Column]:
    flags = ("holiday_flag", "activity_flag")
    return {
        "dt": F.col("day"),
        "sale_amount": F.bround("sales", 2).try_cast("decimal(10,2)"),
        "discount": F.bround("percent_off", 2).try_cast("decimal(5,2)"),
        **{
            name: F.when(F.col(name).isin(*_TRUE_VALUES), 1).otherwise(0)
            for name in flags
        },
        "notes": clean_note(),
    }


INVENTORY = RecordTable(
    name="inventory_updates",
    forms=INVENTORY_FORMS,
    id_column="update_id",
    key=RECORD_KEY,
    parsed=_parsed_columns,
    faults=_rejection_rules,
    cleaned=_cleaned_columns,
    revised=(
        "sale_amount",
        "stock_status",
        "discount",
        "holiday_flag",
        "activity_flag",
        "notes",
    ),
    day="dt",
)


def get_validation_results(validated: DataFrame) -> DataFrame:
    """Return one row per form with its ``accepted`` flag and rejection reason, if any."""
    is_accepted = F.isnull("reason").alias("accepted")
    return validated.select("submission_id", is_accepted, "reason").distinct()


def classify_upserts(
    accepted: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Classify each form's upsert, allowing an overwrite only if ``update_existing`` is set.

    Forms apply in submission order, on top of any ``existing`` records. ``outcome`` is inserted,
    updated or blocked; ``standing_submission_id`` identifies the form whose values the record
    holds afterwards. Replaying the form that created a record classifies it as inserted again.
    Forms with the same key may be spread across any number of tasks.
    """
    overwrite = F.coalesce("update_existing", F.lit(False))
    forms = accepted.select(
        *RECORD_KEY, *FORM_ORDER, overwrite.alias("consent")
    ).distinct()
    sort_key = F.struct(*FORM_ORDER)
    history = with_running_aggregates(
        forms,
        RECORD_KEY,
        FORM_ORDER,
        first=running_min(sort_key),
        consenting=running_max(F.when(F.col("consent"), sort_key)),
    )
    previous_id_cols = ["consenting_before.submission_id", "first_before.submission_id"]
    is_replay = F.lit(False)
    if existing is not None:
        history = lookup_join(
            history, existing.select(*RECORD_KEY, *AUDIT_COLUMNS), RECORD_KEY, "left"
        )
        previous_id_cols.insert(1, "last_submission_id")
        is_replay = F.col("submission_id") == F.col("first_submission_id")
    previous_id = F.coalesce(*previous_id_cols)
    outcome_rules = {
        "inserted": previous_id.isNull() | is_replay,
        "updated": F.col("consent"),
    }
    outcome = first_match(outcome_rules, "blocked")
    current_id = F.when(outcome == "blocked", previous_id).otherwise(
        F.col("submission_id")
    )
    return history.select(
        "submission_id",
        *RECORD_KEY,
        outcome.alias("outcome"),
        current_id.alias("standing_submission_id"),
    )


def preserve_creation_metadata(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Carry over ``created_at`` and ``first_submission_id`` from matching ``existing`` records."""
    creation_cols = ("created_at", "first_submission_id")
    metadata = existing.select(*RECORD_KEY, F.struct(*creation_cols).alias("stored"))
    preserved = {name: F.coalesce(f"stored.{name}", name) for name in creation_cols}
    return (
        lookup_join(records, metadata, RECORD_KEY, "left")
        .withColumns(preserved)
        .drop("stored")
    )


def with_current_submission_id(records: DataFrame) -> DataFrame:
    """Return each record with the ID of the submission that supplied its current values."""
    current_id = F.col("last_submission_id").alias("standing_submission_id")
    data_cols = (*RECORD_KEY, *INVENTORY.revised)
    return records.select(
        INVENTORY.id_column, *data_cols, current_id, "created_at", "updated_at"
    )


def get_recently_updated(
    records: DataFrame, catalog: Dimensions, count: int = 10
) -> DataFrame:
    """Return the most recently updated records with their city and product group."""
    latest = top_n(
        records, [F.desc("updated_at"), F.desc("created_at"), *RECORD_KEY], count
    )
    return catalog.describe(latest).select(
        "position",
        "city_id",
        "management_group_id",
        *RECORD_KEY,
        *INVENTORY.revised,
        "created_at",
        "updated_at",
    )


def compute_daily_subtotals(records: DataFrame) -> DataFrame:
    """Aggregate each day's records separately by store and by product; the other ID is null.

    This grain lets ``totals`` compute exact distinct counts, and each day can be recomputed
    independently.
    """
    status_col = F.col("stock_status")
    return records.groupingSets(
        [["dt", name] for name in STORE_PRODUCT_KEY], *RECORD_KEY
    ).agg(
        F.count("*").alias("records"),
        F.sum("sale_amount").alias("sales"),
        *(
            F.count_if(status_col == status).alias(name)
            for name, status in STOCK_STATUSES.items()
        ),
    )


def totals(subtotals: DataFrame) -> DataFrame:
    """Roll up the output of ``compute_daily_subtotals`` into a single row.

    Includes record, store and product counts, total sales, and record counts per stock status.
    """

    def sum_store_subtotals(name: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.isnotnull("store_id"), F.col(name))))

    return subtotals.agg(
        sum_store_subtotals("records").alias("total_records"),
        F.count_distinct("store_id").alias("stores_covered"),
        F.count_distinct("product_id").alias("products_covered"),
        sum_store_subtotals("sales")
        .cast("decimal(20,2)")
        .alias("total_sales_recorded"),
        *(sum_store_subtotals(name).alias(name) for name in STOCK_STATUSES),
    )


def aggregate_forms_by_hour(accepted: DataFrame) -> DataFrame:
    """Count forms and sum their sales by hourly submission window and stock status."""
    hourly_totals = accepted.groupBy(
        F.window("submitted_at", "1 hour"), "stock_status"
    ).agg(
        F.count("*").alias("forms"),
        F.sum("sale_amount").cast("decimal(20,2)").alias("sales_reported"),
    )
    return hourly_totals.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "stock_status",
        "forms",
        "sales_reported",
    )
