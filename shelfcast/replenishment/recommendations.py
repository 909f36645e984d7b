"""Derive reorder quantities and priorities from any table of next-day predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bands import HIGH, LEVELS, LOW, MEDIUM, first_match
from shelfcast.functions.text import is_null_or_not_in
from shelfcast.operators.checks import count_violations
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.schemas import DAILY_KEY, CATEGORY_HIERARCHY

DAYS_OF_COVER = 7
RECOMMENDATION_COLUMNS = (
    *DAILY_KEY,
    "actual_sales",
    "predicted_sales",
    "stockout_risk",
    *CATEGORY_HIERARCHY,
    "recommended_reorder_qty",
    "replenishment_priority",
    "risk_explanation",
)
# Priority display names shown to managers.
PRIORITY_NAMES = {HIGH: "Urgent", MEDIUM: "Monitor", LOW: "Normal"}


def with_recommendations(predictions: DataFrame) -> DataFrame:
    """Add a reorder quantity covering one week of demand (minimum 1) and a priority.

    HIGH and MEDIUM priority require both the matching risk level and a minimum demand, so a
    slow-moving product at HIGH risk still gets LOW priority.
    """
    risk = F.col("stockout_risk")
    demand = F.col("predicted_sales")
    priority_conditions = {
        HIGH: (risk == HIGH) & (demand >= 1.5),
        MEDIUM: (risk == MEDIUM) & (demand >= 1),
    }
    quantity = F.bround(demand * DAYS_OF_COVER).cast("bigint")
    return predictions.withColumns(
        {
            "recommended_reorder_qty": F.greatest(quantity, F.lit(1)),
            "replenishment_priority": first_match(priority_conditions, LOW),
        }
    )


def build_recommendation_table(
    predictions: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the recommendation output table, enriched with each product's category hierarchy."""
    return lookup_join(
        with_recommendations(predictions), products, ["product_id"]
    ).select(*RECOMMENDATION_COLUMNS)


def violations(recommendations: DataFrame) -> DataFrame:
    """Return one row of violation counts for the rules that downstream consumers rely on."""
    risk = F.col("stockout_risk")
    priority = F.col("replenishment_priority")
    rules = {
        "unknown_risk": is_null_or_not_in(risk, LEVELS),
        "unknown_priority": is_null_or_not_in(priority, LEVELS),
        "quantity_not_positive": F.zeroifnull("recommended_reorder_qty") <= 0,
        "high_priority_at_low_risk": (priority == HIGH) & (risk == LOW),
        "missing_prediction": F.isnull("predicted_sales"),
    }
    return count_violations(recommendations, rules)


def summarize_by_priority(recommendations: DataFrame) -> DataFrame:
    """Return the row count, counts by risk level and total reorder units for each priority."""
    risk = F.col("stockout_risk")
    return recommendations.groupBy("replenishment_priority").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(risk == level).alias(f"{level.lower()}_risk_rows")
            for level in LEVELS
        ),
        F.sum("recommended_reorder_qty").alias("total_units"),
    )
