"""Stockout alerts and the forms managers use to review and resolve them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bands import HIGH, MEDIUM, relabel
from shelfcast.functions.text import is_null_or_not_in, strip
from shelfcast.operations.records import RecordTable, clean_note
from shelfcast.operators.checks import any_null
from shelfcast.operators.filters import filter_by_values
from shelfcast.operators.ranking import top_n_per_group
from shelfcast.operators.reshape import cross_join_summaries
from shelfcast.replenishment.browse import RECOMMENDATION_COLUMNS, risk_sort_order
from shelfcast.replenishment.recommendations import PRIORITY_NAMES
from shelfcast.sources.schemas import ALERT_FORMS, STORE_PRODUCT_KEY

# Maps each valid form status to its status group.
STATUS_GROUPS = {
    "OPEN": "OPEN",
    "REVIEWED": "REVIEWED",
    "ACKNOWLEDGED": "REVIEWED",
    "RESOLVED": "RESOLVED",
}
MAX_SEVERITY_LENGTH = 15
_PRIORITY_BY_NAME = {
    name.upper(): priority for priority, name in PRIORITY_NAMES.items()
}


def _rejection_rules() -> dict[str, Column]:
    return {
        "status_invalid": is_null_or_not_in(F.col("status"), STATUS_GROUPS),
        "severity_required": F.isnull("alert_severity"),
        "severity_too_long": F.length("alert_severity") > MAX_SEVERITY_LENGTH,
        "id_required": any_null(STORE_PRODUCT_KEY),
    }


ALERT_ACTIONS = RecordTable(
    name="alert_actions",
    forms=ALERT_FORMS,
    id_column="action_id",
    key=STORE_PRODUCT_KEY,
    parsed=lambda: {"status": F.upper(strip("action_status"))},
    faults=_rejection_rules,
    cleaned=lambda: {
        "action_status": F.col("status"),
        "resolution_notes": clean_note(),
    },
    revised=("alert_severity", "action_status", "resolution_notes"),
)


def get_actionable_alerts(
    recommendations: DataFrame,
    actions: DataFrame,
    status: str | None = None,
    risk: str | None = None,
    priority: str | None = None,
    store_id: int | None = None,
    product_id: int | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return the highest-risk alerts per status group; alerts without an action default to OPEN.

    Alerts are the recommendations at HIGH or MEDIUM risk unless ``risk`` specifies a level.
    ``priority`` also accepts URGENT, MONITOR or NORMAL. String filters are case-insensitive.
    """
    alerts = filter_by_values(
        recommendations,
        stockout_risk=_normalise_choice(risk, {}) or (HIGH, MEDIUM),
        replenishment_priority=_normalise_choice(priority, _PRIORITY_BY_NAME),
        store_id=store_id,
        product_id=product_id,
    )
    action_status = F.coalesce("action_status", F.lit("OPEN"))
    alerts_with_status = alerts.join(actions, list(STORE_PRODUCT_KEY), "left").select(
        relabel(action_status, STATUS_GROUPS).alias("status_group"),
        "dt",
        *STORE_PRODUCT_KEY,
        "actual_sales",
        *RECOMMENDATION_COLUMNS,
        action_status.alias("action_status"),
        "resolution_notes",
        F.col("updated_at").alias("action_updated_at"),
    )
    filtered = filter_by_values(
        alerts_with_status, status_group=_normalise_choice(status, STATUS_GROUPS)
    )
    return top_n_per_group(filtered, ["status_group"], risk_sort_order(), limit).select(
        "status_group", "position", *alerts_with_status.drop("status_group").columns
    )


def summarise_alerts(recommendations: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row with counts of open alerts, alerts by risk and actions by status group."""
    risk = F.col("stockout_risk")
    status_group = relabel(F.col("action_status"), STATUS_GROUPS)
    counts = cross_join_summaries(
        recommendations.agg(
            F.count_if(risk == HIGH).alias("high_risk"),
            F.count_if(risk == MEDIUM).alias("medium_risk"),
        ),
        actions.agg(
            F.count_if(status_group == "RESOLVED").alias("resolved"),
            F.count_if(status_group == "REVIEWED").alias("reviewed"),
        ),
    )
    open_count = F.expr("greatest(high_risk + medium_risk - resolved - reviewed, 0)")
    return counts.select(open_count.alias("open_alerts"), "*")


def _normalise_choice(choice: str | None, aliases: dict[str, str]) -> str | None:
    if not choice:
        return None
    normalised = choice.strip().upper()
    return aliases.get(normalised, normalised)
