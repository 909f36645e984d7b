"""Jobs that publish features and train/test splits, and train, evaluate and apply the model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting import features, model, predictions, risk, split, tables
from shelfcast.forecasting.forest_format import Forest
from shelfcast.forecasting.model import ForestSettings
from shelfcast.operators.checks import Checksum
from shelfcast.outcome import JobResult
from shelfcast.periods import CUTOFFS, HISTORY, Cutoffs
from shelfcast.session import run_in_parallel, small_tasks, materialize_parquet
from shelfcast.sources.schemas import DAILY_KEY, STORE_PRODUCT_KEY
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import FACTS, load_facts, load_evaluation_facts


def publish_features(facts: DataFrame, warehouse: Warehouse) -> JobResult:
    """Replace the feature table, provided that it has exactly one row per fact.

    The table also serves as the export: Snappy Parquet files sorted by store, product and date.
    Range partitioning on store and product lets the windows and the sort share one shuffle.
    """
    checksum = Checksum(facts.repartitionByRange(*STORE_PRODUCT_KEY), DAILY_KEY)
    table = features.feature_table(checksum.rows).sortWithinPartitions(*DAILY_KEY)
    with small_tasks(facts):
        stored = warehouse.replace(
            tables.FEATURES, table, checksum.verify, sources=[FACTS]
        )
    return JobResult(
        stored,
        reports={
            "filled features": features.summarize_feature_coverage(stored),
            "rows per weather band": features.count_by_weather_band(stored),
        },
        exports={tables.FEATURES: warehouse.location(tables.FEATURES)},
    ).filed_in(warehouse)


def publish_test_set(
    table: DataFrame, warehouse: Warehouse, cutoffs: Cutoffs = CUTOFFS
) -> JobResult:
    """Replace the test set with a feature table's test-period rows and their stockout risk."""
    test_rows = split.select_test_rows(table, cutoffs)
    stored = warehouse.replace(tables.TEST_SET, test_rows, sources=[FACTS])
    return JobResult(
        stored,
        reports={
            "rows per risk": risk.count_by_risk_level(stored),
            "most exposed rows": risk.get_highest_risk_rows(stored),
        },
    ).filed_in(warehouse)


def publish_split(
    table: DataFrame, warehouse: Warehouse, cutoffs: Cutoffs = CUTOFFS
) -> JobResult:
    """Rebuild the training and test sets from stored features and return their sizes."""
    training_rows = split.select_training_rows(table, cutoffs)
    training, test_job = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(tables.TRAINING_SET, training_rows, sources=[FACTS]),
        lambda: publish_test_set(table, warehouse, cutoffs),
    )
    return JobResult(split.summarize_split(training, test_job.result), test_job.reports)


def train_model(
    training: DataFrame,
    warehouse: Warehouse,
    settings: ForestSettings = ForestSettings(),
) -> JobResult:
    """Train the demand model, save it in the warehouse and export its feature importances."""
    model_path = warehouse.save(tables.MODEL, model.train(training, settings).save)
    importances = model.importances(warehouse.spark, tables.load_model(warehouse))
    return JobResult(
        importances,
        exports={
            tables.IMPORTANCES: warehouse.export_csv(tables.IMPORTANCES, importances),
            tables.MODEL: model_path,
        },
    )


def score_test_set(forest: Forest, test_set: DataFrame) -> DataFrame:
    """Score the test set and materialize the result so that several jobs can reuse it."""
    return materialize_parquet(model.predict(forest, test_set))


def evaluate_model(
    forest: Forest,
    test_set: DataFrame,
    warehouse: Warehouse,
    scored: DataFrame | None = None,
) -> JobResult:
    """Evaluate a model on the test set, store the results and export MAE, RMSE, R2 and MAPE.

    Pass the output of ``score_test_set`` as ``scored`` to avoid rescoring.
    """
    scored = score_test_set(forest, test_set) if scored is None else scored
    metrics = warehouse.replace(
        tables.METRICS, predictions.compute_error_metrics(scored)
    )
    unpivoted = metrics.unpivot([], list(predictions.MODEL_METRICS), "metric", "value")
    return JobResult(
        metrics,
        reports={
            "errors per risk": predictions.compute_error_metrics(
                scored, "stockout_risk"
            )
        },
        exports={tables.METRICS: warehouse.export_csv(tables.METRICS, unpivoted)},
    ).filed_in(warehouse)


def publish_predictions(
    forest: Forest,
    test_set: DataFrame,
    warehouse: Warehouse,
    scored: DataFrame | None = None,
) -> JobResult:
    """Replace the prediction table with a model's test set predictions and export it.

    Pass the output of ``score_test_set`` as ``scored`` to avoid rescoring.
    """
    if scored is None:
        table = predictions.predict_with_model(forest, test_set)
    else:
        table = predictions.build_prediction_table(scored)
    stored = warehouse.replace(
        tables.PREDICTIONS, table, sources=tables.PREDICTION_SOURCES
    )
    return JobResult(
        stored,
        exports={tables.PREDICTIONS: warehouse.export_csv(tables.PREDICTIONS, stored)},
    )


def score_evaluation_week(
    forest: Forest,
    source: str,
    warehouse: Warehouse,
    history_end: date = HISTORY.last,
    history: DataFrame | None = None,
) -> JobResult:
    """Store a model's out-of-sample predictions for the days after the history.

    Pass the source's facts as ``history`` to avoid recomputing them.
    """
    history = load_facts(warehouse.spark, source) if history is None else history
    evaluation_facts = load_evaluation_facts(warehouse.spark, source)
    extended_features = predictions.build_extended_features(
        history, evaluation_facts, history_end
    )
    stored = warehouse.replace(
        tables.UNSEEN_PREDICTIONS,
        predictions.predict_unseen_days(forest, extended_features),
    )
    metrics = stored.groupBy("new_pair").agg(
        F.count("*").alias("row_count"),
        F.expr("avg(abs(actual_sales - predicted_sales))").alias("mae"),
        F.expr("avg(abs(actual_sales - naive_sales))").alias("naive_mae"),
    )
    return JobResult(
        stored, reports={"errors of known and new pairs": metrics}
    ).filed_in(warehouse)
