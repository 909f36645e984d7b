"""Fact table audits: validation rules, date coverage, outliers, discounts and weather."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import exact
from shelfcast.functions.bands import first_match
from shelfcast.functions.dates import days_since_previous
from shelfcast.functions.hourly import HOURS_PER_DAY
from shelfcast.operators import checks
from shelfcast.operators.quantiles import describe
from shelfcast.operators.reshape import cross_join_summaries, explode_records
from shelfcast.periods import HISTORY
from shelfcast.sources.schemas import STORE_PRODUCT_KEY, WEATHER_COLUMNS
from shelfcast.star.dimensions import Dimensions
from shelfcast.star.facts import FACT_COLUMNS
from shelfcast.star.jobs import count_key_violations

MAX_PLAUSIBLE_PRICE_FACTOR = Decimal("1.1")
UPPER_PERCENTILES = {"p95": "0.95", "p99": "0.99", "p999": "0.999"}
INVALID_WEATHER_CONDITIONS = {
    "precpt": "precpt < 0",
    "avg_humidity": "avg_humidity NOT BETWEEN 0 AND 100",
    "avg_wind_level": "avg_wind_level < 0",
}


def run_baseline_checks(facts_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the violation count and status of ten baseline checks. Failed checks do not raise."""
    stockout_hours = F.col("total_stockout_hours")
    rules = {
        "negative_sales": F.col("sale_amount") < 0,
        "stockout_hours_range": ~stockout_hours.between(0, HOURS_PER_DAY),
        "discount_range": ~F.col("discount").between(0, MAX_PLAUSIBLE_PRICE_FACTOR),
        "holiday_flag_domain": ~F.col("holiday_flag").isin(0, 1),
        "activity_flag_domain": ~F.col("activity_flag").isin(0, 1),
        "missing_values": checks.any_null(FACT_COLUMNS),
        "stockout_flag_consistency": F.col("stockout_flag") != (stockout_hours > 0),
    }
    return checks.build_check_report(
        cross_join_summaries(
            checks.count_violations(facts_df, rules),
            count_key_violations(facts_df, dimensions),
        )
    )


def compute_coverage(
    facts_df: DataFrame, expected_days: int = HISTORY.days
) -> DataFrame:
    """Return the date count and longest gap per store-product pair. Lags silently skip such gaps."""
    return (
        facts_df.withColumn("gap", days_since_previous("dt", *STORE_PRODUCT_KEY))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.count("*").alias("date_count"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.max("gap").alias("largest_gap_days"),
            (F.count("*") != expected_days).alias("incomplete"),
        )
    )


def summarise_coverage(coverage_df: DataFrame) -> DataFrame:
    """Summarise the output of ``compute_coverage`` in one row."""
    return coverage_df.agg(
        F.count("*").alias("pairs"),
        F.count_if("incomplete").alias("incomplete_pairs"),
        F.min("date_count").alias("min_dates"),
        F.max("date_count").alias("max_dates"),
        F.avg("date_count").alias("avg_dates"),
    )


def compute_outlier_thresholds(facts_df: DataFrame) -> DataFrame:
    """Return one row with exact upper sales percentiles and row counts strictly above p99 and p999."""
    return describe(facts_df, ["sale_amount"], UPPER_PERCENTILES).select(
        F.col("value_count").alias("total_rows"),
        *(exact.rounded(name, 4).alias(f"{name}_sales") for name in UPPER_PERCENTILES),
        F.col("max_value").cast("decimal(12,4)").alias("maximum_sales"),
        "above_p99",
        "above_p999",
    )


def estimate_outlier_thresholds(
    facts_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate upper sales percentiles overall and per store, within a rank error of 1/accuracy."""
    fractions = [float(fraction) for fraction in UPPER_PERCENTILES.values()]
    estimates = F.percentile_approx("sale_amount", fractions, accuracy)
    rollup_df = facts_df.rollup("store_id").agg(
        F.count("*").alias("observations"),
        *(
            estimates[index].alias(f"{name}_sales")
            for index, name in enumerate(UPPER_PERCENTILES)
        ),
        F.max("sale_amount").alias("maximum_sales"),
    )
    scope = first_match({"network": F.isnull("store_id")}, "store")
    return rollup_df.select(scope.alias("scope"), "*")


def discounts(facts_df: DataFrame) -> DataFrame:
    """Summarise price factors overall, by band, and for each distinct value above full price."""
    price_factor = F.col("discount")
    weight = F.col("count")
    histogram_df = facts_df.groupBy("discount").count()
    band = first_match(
        {
            "negative": price_factor < 0,
            "zero": price_factor == 0,
            "normal": price_factor <= 1,
        },
        "above_one",
    )
    exploded_bands = explode_records(
        [
            {"band": "all", "value": None},
            {"band": band, "value": None},
            {"band": F.when(price_factor > 1, "value"), "value": price_factor},
        ]
    )
    total_rows = histogram_df.agg(F.sum(weight)).scalar()
    mean_factor = exact.safe_divide(F.sum(price_factor * weight), F.sum(weight))
    return (
        histogram_df.select("*", exploded_bands)
        .dropna(subset="band")
        .groupBy("band", "value")
        .agg(
            F.min(price_factor).alias("min_discount"),
            F.max(price_factor).alias("max_discount"),
            exact.rounded(mean_factor, 4).alias("avg_discount"),
            F.sum(weight).alias("row_count"),
        )
        .drop("value")
        .withColumn("share_pct", exact.percentage(F.col("row_count"), total_rows))
    )


def audit_weather_ranges(facts_df: DataFrame) -> DataFrame:
    """Return the min, max and count of physically impossible readings, one row per weather column."""
    ranges_df = facts_df.agg(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("total_rows"),
                F.min(name).alias("min_value"),
                F.max(name).alias("max_value"),
                F.count_if(F.expr(INVALID_WEATHER_CONDITIONS.get(name, "false"))).alias(
                    "invalid_rows"
                ),
            ).alias(f"{name}_range")
            for name in WEATHER_COLUMNS
        )
    )
    return ranges_df.select(F.inline(F.array(*ranges_df.columns)))
