"""Validation and reporting for managers' decisions on reorder recommendations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bands import relabel
from shelfcast.functions.dates import utc_date
from shelfcast.functions.text import is_null_or_not_in, null_if_empty, strip
from shelfcast.operations.records import RecordTable, clean_note
from shelfcast.operators.checks import any_null
from shelfcast.operators.filters import filter_by_values
from shelfcast.operators.ranking import with_row_number
from shelfcast.operators.reshape import rollup_by_scope
from shelfcast.replenishment.browse import RECOMMENDATION_COLUMNS
from shelfcast.sources.schemas import DECISION_FORMS, STORE_PRODUCT_KEY
from shelfcast.star.dimensions import Dimensions

STATUSES = ("APPROVED", "MODIFIED", "REJECTED", "DEFERRED")
DEFAULT_DECIDER = "Store Operations"
PENDING_STATUS = "Pending Review"
_QUANTITIES = ("recommended_qty", "approved_qty")
_QUANTITY_TYPE = "decimal(10,2)"


def _rejection_rules() -> dict[str, Column]:
    return {
        "value_required": any_null((*STORE_PRODUCT_KEY, *_QUANTITIES)),
        "status_invalid": is_null_or_not_in(F.col("status"), STATUSES),
    }


def _cleaned_columns() -> dict[str, Column]:
    return {
        "decision_date": F.coalesce("decision_date", utc_date("submitted_at")),
        **{
            name: F.greatest(name, F.lit(0).cast(_QUANTITY_TYPE))
            for name in _QUANTITIES
        },
        "decision_status": F.col("status"),
        "decision_notes": clean_note(),
        "decided_by": F.coalesce(
            null_if_empty(strip("decided_by")), F.lit(DEFAULT_DECIDER)
        ),
    }


DECISIONS = RecordTable(
    name="replenishment_decisions",
    forms=DECISION_FORMS,
    id_column="decision_id",
    key=("decision_date", *STORE_PRODUCT_KEY),
    parsed=lambda: {"status": F.upper(strip("decision_status"))},
    faults=_rejection_rules,
    cleaned=_cleaned_columns,
    kept=("recommended_qty",),
    revised=("approved_qty", "decision_status", "decision_notes", "decided_by"),
    day="decision_date",
)


def history(
    decisions: DataFrame,
    catalog: Dimensions,
    today: date,
    days: int | None = 7,
    store_id: int | None = None,
    product_id: int | None = None,
    status: str | None = None,
    newest_first: bool = True,
) -> DataFrame:
    """Return decisions dated on or after ``today - days``, numbered by update time.

    ``days=0`` starts today and ``None`` removes the lower bound. ``final_qty`` is the quantity
    to order.
    """
    status_filter = status.strip().upper() if status else None
    filtered = filter_by_values(
        decisions,
        store_id=store_id,
        product_id=product_id,
        decision_status=status_filter,
    )
    if days is not None:
        filtered = filtered.filter(F.col("decision_date") >= today - timedelta(days))
    sort_order = F.desc("updated_at") if newest_first else F.asc("updated_at")
    is_rejected = F.col("decision_status") == "REJECTED"
    final_quantity = (
        F.when(is_rejected, 0).otherwise(F.col("approved_qty")).cast(_QUANTITY_TYPE)
    )
    enriched = catalog.describe(filtered).select(
        "decision_date",
        "store_id",
        "city_id",
        "product_id",
        "management_group_id",
        *_QUANTITIES,
        final_quantity.alias("final_qty"),
        "decision_status",
        "decision_notes",
        "decided_by",
        "created_at",
        "updated_at",
    )
    numbered = with_row_number(enriched, [sort_order, *DECISIONS.key], "position")
    return numbered.select("position", *enriched.columns)


def summarise_decisions(decisions: DataFrame) -> DataFrame:
    """Count decisions by status and sum approved units: overall, per store and per product."""
    status = F.col("decision_status")
    counts = {
        "total_decisions": F.count("*"),
        **{f"{name.lower()}_count": F.count_if(status == name) for name in STATUSES},
    }
    store_product_totals = decisions.groupBy(*STORE_PRODUCT_KEY).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum("approved_qty").alias("units"),
    )
    rollup = rollup_by_scope(
        store_product_totals,
        {"all": [], "store": ["store_id"], "product": ["product_id"]},
        [
            *(F.zeroifnull(F.sum(name)).alias(name) for name in counts),
            F.zeroifnull(F.sum("units"))
            .cast("decimal(20,2)")
            .alias("total_approved_units"),
            F.count_distinct("store_id").alias("stores_covered"),
            F.count_distinct("product_id").alias("products_covered"),
        ],
    )
    metric_cols = rollup.drop("scope", *STORE_PRODUCT_KEY).columns
    return rollup.select(
        "scope", F.coalesce(*STORE_PRODUCT_KEY).alias("entity_id"), *metric_cols
    )


def build_worklist(
    recommendations: DataFrame, decisions: DataFrame, today: date
) -> DataFrame:
    """Left-join one day's recommendations to today's decisions on store and product."""
    todays_decisions = filter_by_values(decisions, decision_date=today)
    label = relabel(
        F.col("decision_status"), {status: status.title() for status in STATUSES}
    )
    return recommendations.join(
        todays_decisions, list(STORE_PRODUCT_KEY), "left"
    ).select(
        *STORE_PRODUCT_KEY,
        *RECOMMENDATION_COLUMNS,
        F.coalesce(label, F.lit(PENDING_STATUS)).alias("decision_label"),
        "approved_qty",
        F.col("updated_at").alias("decided_at"),
    )
