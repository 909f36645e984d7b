"""The four flat tables exported to the BI tool, and their summary metrics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.basket.summaries import aggregate_by_department_and_aisle
from shelfcast.functions import exact
from shelfcast.functions.bands import HIGH
from shelfcast.operators.reshape import cross_join_summaries
from shelfcast.sources.schemas import CATEGORY_HIERARCHY

_RULE_DECIMAL_PLACES = {"support": 4, "confidence": 3, "lift": 3}


class Extracts(NamedTuple):
    product_reorder: DataFrame
    basket_rules: DataFrame
    departments: DataFrame
    unified_products: DataFrame


def build_extracts(
    behaviour_df: DataFrame, rules_df: DataFrame, unified_df: DataFrame
) -> Extracts:
    """Project and round the published results to match what the reports display."""
    rounded_metrics = {
        name: exact.rounded(exact.as_decimal(name, 6), scale)
        for name, scale in _RULE_DECIMAL_PLACES.items()
    }
    departments_df = aggregate_by_department_and_aisle(behaviour_df).filter(
        "level = 'department'"
    )
    return Extracts(
        product_reorder=behaviour_df,
        basket_rules=rules_df.withColumns(rounded_metrics).drop(
            "leverage", "conviction"
        ),
        departments=departments_df.drop("level").withColumnRenamed(
            "name", "department"
        ),
        unified_products=unified_df.drop(
            *CATEGORY_HIERARCHY, "basket_example_products"
        ),
    )


def summarize_extracts(extracts: Extracts) -> DataFrame:
    """Return one row of extract row counts, lift, high-reorder count and high-risk percentage."""
    row_count = F.count("*")
    high_risk_count = F.count_if(F.col("inventory_risk_level") == HIGH)
    count_columns = ("product_rows", "total_rules", "department_rows", "unified_rows")
    metrics_df = cross_join_summaries(
        extracts.basket_rules.agg(
            row_count.alias("total_rules"),
            F.avg("lift").alias("avg_lift"),
            F.max("lift").alias("max_lift"),
        ),
        extracts.product_reorder.agg(
            row_count.alias("product_rows"),
            F.count_if(F.col("reorder_signal") == HIGH).alias("high_reorder_products"),
        ),
        extracts.departments.agg(row_count.alias("department_rows")),
        extracts.unified_products.agg(
            row_count.alias("unified_rows"),
            F.try_divide(100.0 * high_risk_count, row_count).alias("pct_high_risk"),
        ),
    )
    return metrics_df.select(*count_columns, *metrics_df.drop(*count_columns).columns)
