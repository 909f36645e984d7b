"""Demand model persistence and lookup for the forecasting queries."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting.features import TARGET
from shelfcast.forecasting.forest_format import Forest
from shelfcast.forecasting.jobs import train_model
from shelfcast.forecasting.model import MODEL_FEATURES
from shelfcast.forecasting.risk import RISK_COLUMNS
from shelfcast.forecasting.split import select_training_rows
from shelfcast.forecasting.tables import MODEL, load_features, load_model, load_test_set
from shelfcast.outcome import JobResult
from shelfcast.session import small_tasks, materialize_parquet
from shelfcast.sources import files
from shelfcast.sources.delivery import table_path
from shelfcast.sources.schemas import RAW_HISTORY
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.facts import FACT_COLUMNS
from shelfcast.star.tables import FACTS, load_facts

log = logging.getLogger(__name__)


def train_and_save(
    spark: SparkSession, folder: str, location: str | None = None
) -> JobResult:
    """Train on the folder's training set; save to ``location`` or a session-scoped warehouse."""
    warehouse = Warehouse(spark, location) if location else _kept_for(spark, folder)
    return train_model(
        select_training_rows(_materialize_features(spark, folder)), warehouse
    )


def load_model_and_test_set(
    spark: SparkSession, folder: str, location: str | None = None
) -> tuple[Forest, DataFrame]:
    """Load the model and the folder's test set, reusing the features if training was needed."""
    forest, features_df = _load_or_train_model(spark, folder, location)
    return forest, load_test_set(spark, folder, features_df)


def load_model_and_facts(
    spark: SparkSession, folder: str, location: str | None = None
) -> tuple[Forest, DataFrame]:
    """Load the model and the historical facts, reusing the features if training was needed."""
    forest, features_df = _load_or_train_model(spark, folder, location)
    return forest, (
        load_facts(spark, folder)
        if features_df is None
        else features_df.select(*FACT_COLUMNS)
    )


def _load_or_train_model(
    spark: SparkSession, folder: str, location: str | None
) -> tuple[Forest, DataFrame | None]:
    """Load the model from ``location`` (must exist), else ``folder``, else the scratch warehouse.

    If the model has to be trained first, also return the features materialized for training.
    """
    warehouse = Warehouse(spark, location or folder)
    features_df = None
    if not (location or warehouse.has(MODEL)):
        warehouse = _kept_for(spark, folder)
        if not warehouse.has(MODEL):
            log.warning(
                "No saved model was named and %s has none; training one now.", folder
            )
            features_df = _materialize_features(spark, folder)
            train_model(select_training_rows(features_df), warehouse)
    return load_model(warehouse), features_df


def _materialize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize all of the folder's facts with the features the model and risk rule require."""
    df = load_features(spark, folder)
    required = {*FACT_COLUMNS, *MODEL_FEATURES, *RISK_COLUMNS, TARGET}
    with small_tasks(df):
        return materialize_parquet(
            df.select(*(name for name in df.columns if name in required))
        )


def _kept_for(spark: SparkSession, folder: str) -> Warehouse:
    """Return the session's scratch model warehouse, keyed by the input's current fingerprint."""
    table = FACTS if Warehouse(spark, folder).has(FACTS) else RAW_HISTORY
    return _get_scratch_warehouse(
        spark, files.fingerprint(spark, table_path(spark, folder, table))
    )


@cache
def _get_scratch_warehouse(spark: SparkSession, fingerprint: str) -> Warehouse:
    return Warehouse.scratch(spark)
