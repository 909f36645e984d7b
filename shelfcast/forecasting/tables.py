"""Forecasting table loaders: read from ``folder`` if up to date, else derive from its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.forecasting import predictions, split
from shelfcast.forecasting.features import feature_table
from shelfcast.forecasting.forest_format import Forest
from shelfcast.periods import CUTOFFS, Cutoffs
from shelfcast.session import materialize_parquet
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import FACTS, load_facts

FEATURES = "features_daily"
TRAINING_SET = "train_dataset"
TEST_SET = "test_dataset"
MODEL = "demand_model"
METRICS = "model_metrics"
IMPORTANCES = "feature_importance"
PREDICTIONS = "demand_predictions"
UNSEEN_PREDICTIONS = "evaluation_week_predictions"
PREDICTION_SOURCES = (FACTS, TEST_SET, MODEL)


def load_features(spark: SparkSession, folder: str, stored: bool = False) -> DataFrame:
    """Load facts with their features and target. Set ``stored`` to materialize them for reuse."""

    def derive() -> DataFrame:
        features_df = feature_table(load_facts(spark, folder))
        return materialize_parquet(features_df) if stored else features_df

    return Warehouse(spark, folder).read_or(FEATURES, derive)


def load_test_set(
    spark: SparkSession, folder: str, features_df: DataFrame | None = None
) -> DataFrame:
    """Load the test set with its stockout risk. A stale set is rebuilt over the same date range.

    Pass the folder's ``features_df``, if already available, to avoid recomputing it.
    """
    warehouse = Warehouse(spark, folder)

    def derive() -> DataFrame:
        cutoffs = CUTOFFS
        if warehouse.has(TEST_SET):
            bounds = (
                warehouse.read(TEST_SET)
                .agg(F.date_sub(F.min("dt"), 1), F.max("dt"))
                .first()
            )
            cutoffs = Cutoffs(*bounds) if all(bounds) else CUTOFFS
        source_df = load_features(spark, folder) if features_df is None else features_df
        return split.select_test_rows(source_df, cutoffs)

    return warehouse.read_or(TEST_SET, derive)


def load_model(warehouse: Warehouse) -> Forest:
    """Load the most recently saved model from the warehouse."""
    return Forest.load(warehouse.spark, warehouse.location(MODEL))


def load_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's predictions, falling back to the moving average if it has no model."""
    warehouse = Warehouse(spark, folder)

    def derive() -> DataFrame:
        test_df = load_test_set(spark, folder)
        if warehouse.has(MODEL):
            return predictions.predict_with_model(load_model(warehouse), test_df)
        return predictions.predict_with_moving_average(test_df)

    return warehouse.read_or(PREDICTIONS, derive)
