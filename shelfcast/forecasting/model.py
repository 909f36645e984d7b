"""The next-day demand model: a random forest over nineteen numeric features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.forecasting.features import ROLLING_SALES, SALES_LAGS, TARGET
from shelfcast.forecasting.forest import ForestSettings, train_trees
from shelfcast.forecasting.forest_format import Forest
from shelfcast.functions import exact
from shelfcast.operators.reshape import create_literal_df
from shelfcast.sources.schemas import CONTEXT_COLUMNS, DAILY_KEY

SALES_FEATURES = ("sale_amount", *SALES_LAGS, *ROLLING_SALES)
MODEL_FEATURES = (
    *SALES_FEATURES,
    "stock_hour6_22_cnt",
    "total_stockout_hours",
    *CONTEXT_COLUMNS,
    "day_of_week",
    "week_of_year",
    "month",
)

# Sales use an asinh scale: linear below about half a unit, logarithmic in 10% steps above.
_LINEAR_SALES_LIMIT = 0.5
_SALES_STEP = 0.1
# Quantization step sizes. Finer steps would only add more ways to split on noise.
_CONTEXT_STEPS = {
    "discount": 0.05,
    "precpt": 1,
    "avg_temperature": 2,
    "avg_humidity": 5,
    "avg_wind_level": 0.5,
}


def train(training: DataFrame, settings: ForestSettings = ForestSettings()) -> Forest:
    """Fit the forest to all rows of a stored training set, deterministically on any cluster.

    Bootstrap samples are derived from the hash of each row's key. Targets are scaled to integers,
    so summation order across tasks cannot affect the choice between equally good splits.
    """
    rows = training.select(
        F.array(*_build_model_inputs()).alias("inputs"),
        exact.to_scaled_sales(F.col(TARGET)).cast("double").alias("target"),
        F.xxhash64(*DAILY_KEY).alias("row_hash"),
    )
    row_count, variance = rows.agg(
        F.count("*"), F.var_pop("target").cast("float")
    ).first()
    if row_count == 0:
        raise ValueError("The training set is empty.")
    return Forest.of(train_trees(rows, settings, row_count, variance))


def predict(model: Forest, features: DataFrame) -> DataFrame:
    """Add ``predicted_sales`` to feature rows."""
    scaled_prediction = model.prediction(*_build_model_inputs())
    return features.withColumn(
        "predicted_sales", scaled_prediction / exact.SALES_SCALE_FACTOR
    )


def importances(spark: SparkSession, model: Forest) -> DataFrame:
    """Rank the features by their share of the forest's squared-error reduction."""
    shares_by_index = model.importances()
    shares = {
        name: shares_by_index.get(index, 0.0)
        for index, name in enumerate(MODEL_FEATURES)
    }
    ranked = sorted(shares, key=lambda name: (-shares[name], name))
    return create_literal_df(
        spark,
        (
            {"feature": name, "importance": shares[name], "importance_rank": rank}
            for rank, name in enumerate(ranked, start=1)
        ),
    )


def _build_model_inputs() -> list[Column]:
    """Build the model's input columns, replacing nulls with 0.

    Values are quantized coarsely enough that each can have its own bin, even for best sellers.
    """
    inputs = {name: F.zeroifnull(F.col(name).cast("double")) for name in MODEL_FEATURES}
    for name in SALES_FEATURES:
        inputs[name] = F.rint(F.asinh(inputs[name] / _LINEAR_SALES_LIMIT) / _SALES_STEP)
    for name, step in _CONTEXT_STEPS.items():
        inputs[name] = F.rint(inputs[name] / step)
    return list(inputs.values())
