"""Demand trend and variability metrics for each store-product pair."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bands import first_match
from shelfcast.functions.exact import (
    SALES_SCALE_FACTOR,
    to_scaled_sales,
    as_wide_integer,
)
from shelfcast.sources.schemas import STORE_PRODUCT_KEY

# Lower bound on denominators, to avoid inflated ratios for pairs with near-zero sales.
MIN_DENOMINATOR = Decimal("0.1")
TREND_THRESHOLD_PERCENT = 5
STABILITY_THRESHOLD_PERCENT = 30


def demand_outlook(recommendations: DataFrame) -> DataFrame:
    """Compute predicted demand, its first-to-last-day change and sales variability per pair."""
    first_prediction = F.min_by("predicted_sales", "dt")
    last_prediction = F.max_by("predicted_sales", "dt")
    scaled_change = 100 * (last_prediction - first_prediction)
    baseline = F.greatest(first_prediction, F.lit(MIN_DENOMINATOR))
    trend_conditions = {
        "Increasing": scaled_change > TREND_THRESHOLD_PERCENT * baseline,
        "Decreasing": scaled_change < -TREND_THRESHOLD_PERCENT * baseline,
    }
    day_count = F.count("*")
    total_sales = F.sum("actual_sales").cast("double")
    clamped_mean_sales = F.greatest(
        total_sales / day_count, F.lit(float(MIN_DENOMINATOR))
    )
    return recommendations.groupBy(*STORE_PRODUCT_KEY).agg(
        F.bround(last_prediction).cast("bigint").alias("next_day_demand"),
        (F.sum("predicted_sales").cast("double") / day_count).alias("avg_demand"),
        total_sales.alias("total_sales"),
        (scaled_change.cast("double") / baseline).alias("pct_change"),
        first_match(trend_conditions, "Stable").alias("demand_change"),
        (F.stddev_samp("actual_sales") / clamped_mean_sales).alias("variation"),
        first_match({"Stable": _is_stable()}, "Changing").alias("demand_pattern"),
    )


def _is_stable() -> Column:
    """Check whether the coefficient of variation of sales is strictly below the threshold.

    Comparing squared integers avoids square root and division rounding errors at the threshold.
    """
    scaled_sales = as_wide_integer(to_scaled_sales(F.col("actual_sales")))
    day_count = F.count("*")
    total = F.sum(scaled_sales)
    sum_of_squares = F.sum(scaled_sales * scaled_sales)
    clamped_total = F.greatest(
        total, as_wide_integer(day_count * int(MIN_DENOMINATOR * SALES_SCALE_FACTOR))
    )
    scaled_variance = (sum_of_squares * day_count - total * total) * day_count
    return (
        scaled_variance * 100**2
        < clamped_total
        * clamped_total
        * (day_count - 1)
        * STABILITY_THRESHOLD_PERCENT**2
    )
