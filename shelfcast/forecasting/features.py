"""Build the feature table: facts with calendar, lag, rolling and weather features and a target."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions import bands, exact
from shelfcast.functions.dates import iso_weekday
from shelfcast.sources.schemas import STORE_PRODUCT_KEY

TARGET = "target_next_day_sales"
SALES_LAGS = {"lag_1_sales": 1, "lag_3_sales": 3, "lag_7_sales": 7}
ROLLING_SALES = ("rolling_3_mean", "rolling_7_mean", "rolling_7_std")
WEATHER_BANDS = ("rain_category", "temperature_category", "humidity_level")
_SATURDAY = 6
# No feature looks further back than the longest lag.
_LOOKBACK_ROWS = max(SALES_LAGS.values())


def feature_table(facts: DataFrame) -> DataFrame:
    """Add all features in one shuffle and one sort.

    Windows count rows, not days, so date gaps are not filled. A store-product pair has at most one
    fact per day, so the date range bounds each window partition. Only the target looks ahead.
    """
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("dt")
    window_3 = window.rowsBetween(-2, 0)
    window_7 = window.rowsBetween(-6, 0)
    sales = F.col("sale_amount")
    scaled_sales = exact.to_scaled_sales(sales)
    return facts.withColumns(
        {
            "day_of_week": iso_weekday("dt"),
            "week_of_year": F.weekofyear("dt"),
            "month": F.month("dt"),
            "is_weekend": iso_weekday("dt") >= _SATURDAY,
            **{
                name: F.lag(sales, offset).over(window)
                for name, offset in SALES_LAGS.items()
            },
            "rolling_3_mean": _rolling_mean(scaled_sales, window_3),
            "rolling_7_mean": _rolling_mean(scaled_sales, window_7),
            "rolling_7_std": F.stddev_pop(scaled_sales).over(window_7)
            / exact.SALES_SCALE_FACTOR,
            "lag_1_stockout": F.lag("stockout_flag").over(window),
            "rolling_7_stockout_hours": F.sum("total_stockout_hours")
            .over(window_7)
            .cast("int"),
            "rolling_7_stockout_days": F.count_if("stockout_flag")
            .over(window_7)
            .cast("int"),
            "rain_category": bands.rain_band(F.col("precpt")),
            "temperature_category": bands.temperature_band(F.col("avg_temperature")),
            "humidity_level": bands.humidity_band(F.col("avg_humidity")),
            TARGET: F.lead(sales).over(window),
        }
    )


def get_facts_with_lookback(facts: DataFrame, start_date: date) -> DataFrame:
    """Return the facts from ``start_date`` on, plus their lookback rows regardless of age."""
    # A pair's earlier facts share one window partition; each later date gets its own (rank 1).
    date_partition = F.when(F.col("dt") >= start_date, F.col("dt"))
    newest_first = Window.partitionBy(*STORE_PRODUCT_KEY, date_partition).orderBy(
        F.desc("dt")
    )
    ranked = facts.withColumn("_back", F.rank().over(newest_first))
    return ranked.filter(F.col("_back") <= _LOOKBACK_ROWS).drop("_back")


def get_affected_facts(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the facts whose features may depend on ``changes``, plus their lookback rows.

    For each store-product pair, this includes all facts from the first changed date on, the
    preceding row (whose target comes from that date) and that row's lookback rows. The features
    of the lookback rows themselves cannot change.
    """
    first_changes = changes.groupBy(*STORE_PRODUCT_KEY).agg(F.min("dt").alias("_since"))
    lead_date = F.lead("dt", _LOOKBACK_ROWS + 1).over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("dt")
    )
    return (
        facts.join(first_changes, list(STORE_PRODUCT_KEY))
        .withColumn("_reach", lead_date)
        .filter(F.isnull("_reach") | (F.col("_reach") >= F.col("_since")))
        .select(*facts.columns)
    )


def summarize_feature_coverage(features: DataFrame) -> DataFrame:
    """Summarise row and pair counts, date range and non-null feature counts in one row."""
    nullable_columns = (*SALES_LAGS, *ROLLING_SALES, "lag_1_stockout", TARGET)
    return features.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*STORE_PRODUCT_KEY).alias("pairs"),
        F.min("dt").alias("min_dt"),
        F.max("dt").alias("max_dt"),
        F.count_if("is_weekend").alias("weekend_rows"),
        *(F.count(name).alias(f"filled_{name}") for name in nullable_columns),
    )


def count_by_weather_band(features: DataFrame) -> DataFrame:
    """Count the rows in each rain, temperature and humidity band."""
    unpivoted = features.unpivot([], list(WEATHER_BANDS), "feature", "band")
    return unpivoted.groupBy("feature", "band").agg(F.count("*").alias("row_count"))


def _rolling_mean(scaled_sales: Column, window: WindowSpec) -> Column:
    # Sum exactly and divide once, so rounding error cannot move a mean off a risk threshold.
    return F.sum(scaled_sales).over(window) / (
        F.count("*").over(window) * exact.SALES_SCALE_FACTOR
    )
