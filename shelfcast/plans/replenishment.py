"""Replenishment pipeline: load history, train a model, and publish recommendations and summaries."""

from __future__ import annotations

from functools import cache, partial

from shelfcast.analysis.jobs import publish_daily_trend
from shelfcast.forecasting import jobs as forecasting
from shelfcast.forecasting.model import ForestSettings
from shelfcast.forecasting.tables import (
    FEATURES,
    MODEL,
    PREDICTIONS,
    TEST_SET,
    TRAINING_SET,
    load_model,
)
from shelfcast.outcome import JobResult
from shelfcast.periods import CUTOFFS, HISTORY, Cutoffs
from shelfcast.plans.stages import Stage, run_stages
from shelfcast.replenishment.jobs import publish_recommendations, publish_summaries
from shelfcast.replenishment.tables import RECOMMENDATIONS
from shelfcast.sources import files
from shelfcast.sources.delivery import delivered_path
from shelfcast.sources.schemas import RAW_HISTORY
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.jobs import build_star
from shelfcast.star.raw_load import load_raw
from shelfcast.star.tables import FACTS, PRODUCTS


def run_replenishment(
    source: str,
    warehouse: Warehouse,
    cutoffs: Cutoffs = CUTOFFS,
    settings: ForestSettings = ForestSettings(),
) -> JobResult:
    """Run or resume the replenishment pipeline and return the published recommendations."""
    history_path = delivered_path(source, RAW_HISTORY)
    files.require_paths_exist(warehouse.spark, [history_path])
    read = warehouse.read
    get_model = cache(partial(load_model, warehouse))
    get_scored_test_set = cache(
        lambda: forecasting.score_test_set(get_model(), read(TEST_SET))
    )

    def split() -> JobResult:
        return forecasting.publish_split(read(FEATURES), warehouse, cutoffs).titled(
            "split"
        )

    def train() -> JobResult:
        training_result = forecasting.train_model(
            read(TRAINING_SET), warehouse, settings
        )
        return training_result.titled("feature importances")

    def evaluate() -> JobResult:
        evaluation_result = forecasting.evaluate_model(
            get_model(), read(TEST_SET), warehouse, get_scored_test_set()
        )
        return evaluation_result.titled("model errors")

    def predict() -> JobResult:
        return forecasting.publish_predictions(
            get_model(), read(TEST_SET), warehouse, get_scored_test_set()
        )

    def recommend() -> JobResult:
        return publish_recommendations(read(PREDICTIONS), read(PRODUCTS), warehouse)

    def summarise() -> JobResult:
        return publish_summaries(read(RECOMMENDATIONS), warehouse).titled("overall")

    stages = {
        "raw": Stage(
            lambda: load_raw(source, warehouse, {"train": HISTORY}).titled(
                "raw history"
            )
        ),
        "star": Stage(lambda: build_star(warehouse.root, warehouse), [RAW_HISTORY]),
        "trend": Stage(lambda: publish_daily_trend(warehouse.root, warehouse), [FACTS]),
        "features": Stage(
            lambda: forecasting.publish_features(read(FACTS), warehouse), [FACTS]
        ),
        "split": Stage(split, [FEATURES]),
        "model": Stage(train, [TRAINING_SET]),
        "metrics": Stage(evaluate, [MODEL, TEST_SET]),
        "predictions": Stage(predict, [MODEL, TEST_SET]),
        "recommendations": Stage(recommend, [PREDICTIONS, PRODUCTS]),
        "summaries": Stage(summarise, [RECOMMENDATIONS]),
    }
    input_fingerprint = (
        f"{files.fingerprint(warehouse.spark, history_path)} {cutoffs} {settings}"
    )
    return run_stages(
        warehouse, "replenishment", input_fingerprint, stages, RECOMMENDATIONS
    )
