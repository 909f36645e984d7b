"""Query entry points for feature and model jobs. ``model`` is the model's warehouse location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting import features, jobs, predictions, risk
from shelfcast.forecasting.model import predict
from shelfcast.forecasting.saved import (
    load_model_and_facts,
    load_model_and_test_set,
    train_and_save,
)
from shelfcast.forecasting.tables import load_features, load_test_set
from shelfcast.periods import CUTOFFS, Cutoffs
from shelfcast.sources.schemas import DAILY_KEY
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import load_facts


def feature_table_build(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the feature table: calendar, lags, rolling aggregates, weather bands and the target."""
    return jobs.publish_features(
        load_facts(spark, folder), Warehouse.at(spark, output)
    ).reported()


def feature_population(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-null values of each lag, rolling feature and target; short series leave nulls."""
    return features.summarize_feature_coverage(load_features(spark, folder))


def feature_weather_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count feature rows per rain, temperature and humidity band."""
    return features.count_by_weather_band(load_features(spark, folder))


def train_test_split(
    spark: SparkSession,
    folder: str,
    *,
    train_end: date = CUTOFFS.train_end,
    test_end: date = CUTOFFS.test_end,
    output: str | None = None,
) -> DataFrame:
    """Write the training and test sets, split by date, and return their sizes."""
    features_df = load_features(spark, folder, stored=True)
    cutoffs = Cutoffs(train_end, test_end)
    return jobs.publish_split(
        features_df, Warehouse.at(spark, output), cutoffs
    ).reported()


def stockout_risk_labels(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the test set and return each row's stockout risk with its input metrics."""
    result = jobs.publish_test_set(
        load_features(spark, folder), Warehouse.at(spark, output)
    )
    return result.reported().select(*DAILY_KEY, *risk.RISK_COLUMNS)


def stockout_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count test rows per stockout risk level."""
    return risk.count_by_risk_level(load_test_set(spark, folder))


def stockout_risk_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten test rows by recent stockout days, then by recent sales."""
    return risk.get_highest_risk_rows(load_test_set(spark, folder))


def demand_model_train(
    spark: SparkSession, folder: str, *, model: str | None = None
) -> DataFrame:
    """Train and save the demand model and rank its features by importance."""
    return train_and_save(spark, folder, model).reported()


def demand_model_evaluate(
    spark: SparkSession,
    folder: str,
    *,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Evaluate the saved model on the test set against two naive baselines."""
    forest, test_df = load_model_and_test_set(spark, folder, model)
    return jobs.evaluate_model(forest, test_df, Warehouse.at(spark, output)).reported()


def demand_model_errors_by_risk(
    spark: SparkSession, folder: str, *, model: str | None = None
) -> DataFrame:
    """Return the saved model's error metrics per stockout risk; high-risk errors cost the most."""
    scored_df = predict(*load_model_and_test_set(spark, folder, model))
    return predictions.compute_error_metrics(scored_df, "stockout_risk")


def demand_model_score(
    spark: SparkSession,
    folder: str,
    *,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the saved model's test set predictions, with actual sales and stockout risk."""
    forest, test_df = load_model_and_test_set(spark, folder, model)
    scored_df = jobs.publish_predictions(
        forest, test_df, Warehouse.at(spark, output)
    ).reported()
    return scored_df.drop("risk_explanation")


def eval_week_scoring(
    spark: SparkSession,
    folder: str,
    *,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the saved model's evaluation week predictions, including new store-product pairs."""
    forest, history_df = load_model_and_facts(spark, folder, model)
    warehouse = Warehouse.at(spark, output)
    return jobs.score_evaluation_week(
        forest, folder, warehouse, history=history_df
    ).reported()
