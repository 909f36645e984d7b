"""Combine each store network product's inventory risk with one basket department's reorder signal.

The two sources share no join key. The department is only a proxy for reorders of similar goods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import exact
from shelfcast.functions.bands import HIGH, LOW, MEDIUM, first_match
from shelfcast.operators.filters import filter_by_values
from shelfcast.operators.ranking import top_n
from shelfcast.replenishment.boards import product_risk_level
from shelfcast.sources.schemas import CATEGORY_HIERARCHY

PROXY_DEPARTMENT = "produce"
# Maps each output column name to its source column in the department signals.
_BASKET_COLUMNS = {
    "basket_reorder_rate": "avg_reorder_rate",
    "basket_reorder_signal": "dept_reorder_signal",
    "basket_example_products": "top_products_example",
}


def build_product_intelligence(
    products_df: DataFrame, signals_df: DataFrame, department: str = PROXY_DEPARTMENT
) -> DataFrame:
    """Return one recommendation per product, or no rows if ``signals_df`` lacks the department."""
    proxy_df = filter_by_values(signals_df, department=department).select(
        F.struct(*_BASKET_COLUMNS.values())
    )
    risk = product_risk_level()
    signal = F.col("proxy.dept_reorder_signal")
    urgent = F.col("urgent_reorders")
    priorities = {
        HIGH: (urgent >= 5) & (risk == HIGH),
        MEDIUM: (urgent >= 2) | (risk != LOW),
    }
    recommendations = {
        "URGENT": (risk == HIGH) & (signal == HIGH),
        "HIGH PRIORITY": (risk == HIGH) & (signal == MEDIUM),
        "MEDIUM PRIORITY": (risk == MEDIUM) & (signal == HIGH),
        "LOW PRIORITY": (urgent == 0) & (F.col("high_risk_pct") < 10),
    }
    note = (
        f"The basket signal is only a proxy: it describes the {department} department of "
        "unrelated grocery orders, not this product."
    )
    return (
        products_df.withColumn("proxy", proxy_df.scalar())
        .filter(F.isnotnull("proxy"))
        .select(
            "product_id",
            *CATEGORY_HIERARCHY,
            "total_sales",
            "predicted_sales",
            "high_risk_days",
            "urgent_reorders",
            exact.rounded(exact.as_decimal("avg_reorder_qty", 2), 1).alias(
                "avg_reorder_qty"
            ),
            "high_risk_pct",
            risk.alias("inventory_risk_level"),
            first_match(priorities, LOW).alias("replenishment_priority"),
            *(
                F.col("proxy")[source].alias(name)
                for name, source in _BASKET_COLUMNS.items()
            ),
            first_match(recommendations, "REVIEW").alias("recommendation"),
            F.lit(note).alias("integration_note"),
        )
    )


def riskiest(
    unified_df: DataFrame, risk_level: str | None = None, count: int = 100
) -> DataFrame:
    """Return the top products by high-risk percentage, optionally filtered by risk level."""
    order_by = [F.desc("high_risk_pct"), F.desc("urgent_reorders"), "product_id"]
    return top_n(
        filter_by_values(unified_df, inventory_risk_level=risk_level), order_by, count
    )
