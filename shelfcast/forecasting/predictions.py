"""Prediction tables and error metrics for the demand model and a moving-average baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.forecasting import risk
from shelfcast.forecasting.features import (
    TARGET,
    get_facts_with_lookback,
    feature_table,
)
from shelfcast.forecasting.forest_format import Forest
from shelfcast.forecasting.model import predict
from shelfcast.periods import HISTORY
from shelfcast.sources.schemas import DAILY_KEY, STORE_PRODUCT_KEY

MODEL_METRICS = ("mae", "rmse", "r2", "mape")


def predict_with_model(model: Forest, test_set: DataFrame) -> DataFrame:
    """Build the prediction table using the demand model."""
    return build_prediction_table(predict(model, test_set))


def predict_with_moving_average(test_set: DataFrame) -> DataFrame:
    """Build the prediction table using a three-row moving average, which needs no training."""
    # Six decimal places are enough to distinguish exact halves from thirds when rounding to four.
    forecast = F.col("rolling_3_mean").cast("decimal(14,6)").cast("decimal(12,4)")
    return build_prediction_table(test_set.withColumn("predicted_sales", forecast))


def compute_error_metrics(scored: DataFrame, *group_columns: str) -> DataFrame:
    """Compute error metrics for ``predicted_sales`` on feature rows, overall or per group.

    The result includes the MAE of two baselines: same-day sales and the seven-row rolling mean.
    """
    actual = F.col(TARGET).cast("double")

    def absolute_error(forecast_column: str) -> Column:
        return F.abs(actual - F.col(forecast_column))

    model_error = absolute_error("predicted_sales")
    mean_squared_error = F.avg(model_error * model_error)
    variance = F.when(F.min(actual) < F.max(actual), F.var_pop(actual))
    return scored.groupBy(*group_columns).agg(
        F.count("*").alias("test_rows"),
        F.avg(model_error).alias("mae"),
        F.sqrt(mean_squared_error).alias("rmse"),
        (1 - mean_squared_error / variance).alias("r2"),
        (100 * F.avg(F.try_divide(model_error, F.abs(actual)))).alias("mape"),
        F.avg(absolute_error("sale_amount")).alias("naive_mae"),
        F.avg(absolute_error("rolling_7_mean")).alias("average_mae"),
    )


def extend_history(
    history: DataFrame, new_facts: DataFrame, history_end: date = HISTORY.last
) -> DataFrame:
    """Union the historical facts through ``history_end`` with the new facts after it."""
    day = F.col("dt")
    return history.filter(day <= history_end).unionByName(
        new_facts.filter(day > history_end)
    )


def build_extended_features(
    history: DataFrame, new_facts: DataFrame, history_end: date = HISTORY.last
) -> DataFrame:
    """Build labelled feature rows from ``history_end`` on, with windows spanning both inputs.

    ``new_pair`` flags store-product pairs that don't appear in the history.
    """
    day = F.col("dt")
    first_day = F.first(day).over(Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(day))
    return (
        feature_table(
            get_facts_with_lookback(
                extend_history(history, new_facts, history_end), history_end
            )
        )
        .withColumn("new_pair", first_day > history_end)
        .filter((day >= history_end) & F.isnotnull(TARGET))
    )


def predict_unseen_days(model: Forest, extended_features: DataFrame) -> DataFrame:
    """Score the output of ``build_extended_features`` and include the naive baseline."""
    return predict(model, extended_features).select(
        *DAILY_KEY,
        F.col(TARGET).alias("actual_sales"),
        F.col("sale_amount").alias("naive_sales"),
        "predicted_sales",
        "new_pair",
    )


def build_prediction_table(scored: DataFrame) -> DataFrame:
    """Select the published columns from test rows that have ``predicted_sales``."""
    return scored.select(
        *DAILY_KEY,
        F.col(TARGET).alias("actual_sales"),
        "predicted_sales",
        "stockout_risk",
        risk.format_risk_explanation().alias("risk_explanation"),
    )
