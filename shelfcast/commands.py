"""The jobs that an operator or a scheduler runs against a warehouse.

Each function is a CLI subcommand, and its keyword arguments are the options.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Literal

from shelfcast.assistant.answers import answer_questions
from shelfcast.basket import ingest
from shelfcast.basket.mining import RuleThresholds
from shelfcast.basket.tables import load_behaviour, load_department_signals
from shelfcast.forecasting import jobs as forecasting
from shelfcast.forecasting.model import ForestSettings
from shelfcast.forecasting.tables import (
    TRAINING_SET,
    load_features,
    load_model,
    load_test_set,
)
from shelfcast.insights.jobs import publish_intelligence, refresh_extracts
from shelfcast.operations.alerts import ALERT_ACTIONS
from shelfcast.operations.decisions import DECISIONS
from shelfcast.operations.inventory import INVENTORY
from shelfcast.operations.jobs import (
    merge_with_overwrite_check,
    save_with_receipts,
    upsert_forms,
)
from shelfcast.outcome import JobResult
from shelfcast.periods import CUTOFFS, HISTORY, Cutoffs
from shelfcast.plans.baskets import FileFormat, run_baskets
from shelfcast.plans.refresh import ingest_delivery
from shelfcast.plans.replenishment import run_replenishment
from shelfcast.quality.jobs import audit_star
from shelfcast.replenishment.daily_alert import publish_alert
from shelfcast.replenishment.next_day import publish_next_day
from shelfcast.replenishment.tables import load_product_summary, load_recommendations
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.delivery import delivered_path, read_source_table
from shelfcast.sources.schemas import (
    PRIOR_LINES,
    QUESTIONS,
    RAW_EVALUATION,
    RAW_HISTORY,
    SCHEMAS,
)
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.jobs import build_star
from shelfcast.star.raw_load import load_raw
from shelfcast.star.tables import FACTS, load_dimensions
from shelfcast.streaming import forms, reports
from shelfcast.streaming.feed import FileStreamSource

ANSWERS = "assistant_answers"
SUPERSEDED = "superseded_folders"
_RECORD_TABLES = {
    "inventory": INVENTORY,
    "decisions": DECISIONS,
    "alerts": ALERT_ACTIONS,
}


def load(
    warehouse: Warehouse, *, source: str, trial_rows: int | None = None
) -> JobResult:
    """Load the source history and evaluation week into the warehouse and verify them."""
    return load_raw(source, warehouse, trial_rows=trial_rows)


def star(
    warehouse: Warehouse, *, source: str, trial_rows: int | None = None
) -> JobResult:
    """Build the dimension and fact tables from the raw history."""
    return build_star(source, warehouse, trial_rows)


def audit(warehouse: Warehouse, *, expected_days: int = HISTORY.days) -> JobResult:
    """Run data quality checks on the stored fact and dimension tables."""
    return audit_star(warehouse, expected_days)


def refresh(
    warehouse: Warehouse, *, source: str, table: str = RAW_EVALUATION, delivery: int = 1
) -> JobResult:
    """Merge a source table of daily reports into the facts, dimensions, trend and features."""
    incoming = warehouse.spark.read.schema(SCHEMAS[RAW_HISTORY]).parquet(
        delivered_path(source, table)
    )
    return ingest_delivery(incoming, warehouse, delivery)


def replenish(
    warehouse: Warehouse,
    *,
    source: str,
    train_end: date = CUTOFFS.train_end,
    test_end: date = CUTOFFS.test_end,
    trees: int = ForestSettings.trees,
    min_gain: float = ForestSettings.min_gain,
) -> JobResult:
    """Run or resume the pipeline from the raw history to the model's recommendations."""
    settings = ForestSettings(trees=trees, min_gain=min_gain)
    return run_replenishment(source, warehouse, Cutoffs(train_end, test_end), settings)


def train(
    warehouse: Warehouse,
    *,
    train_end: date = CUTOFFS.train_end,
    test_end: date = CUTOFFS.test_end,
    trees: int = ForestSettings.trees,
    min_gain: float = ForestSettings.min_gain,
) -> JobResult:
    """Split the stored facts by date, then train and save the demand model."""
    features = load_features(warehouse.spark, warehouse.root, stored=True)
    forecasting.publish_split(features, warehouse, Cutoffs(train_end, test_end))
    settings = ForestSettings(trees=trees, min_gain=min_gain)
    return forecasting.train_model(warehouse.read(TRAINING_SET), warehouse, settings)


def evaluate(warehouse: Warehouse) -> JobResult:
    """Evaluate the saved model on the test set."""
    test_set = load_test_set(warehouse.spark, warehouse.root)
    return forecasting.evaluate_model(load_model(warehouse), test_set, warehouse)


def score(warehouse: Warehouse) -> JobResult:
    """Publish the saved model's predictions for the test set."""
    test_set = load_test_set(warehouse.spark, warehouse.root)
    return forecasting.publish_predictions(load_model(warehouse), test_set, warehouse)


def next_day(warehouse: Warehouse, *, closing_day: date) -> JobResult:
    """Publish the reorders for the day after a trading day, from the stored facts and model."""
    return publish_next_day(
        load_model(warehouse), warehouse.read(FACTS), warehouse, closing_day
    )


def score_week(
    warehouse: Warehouse, *, source: str, history_end: date = HISTORY.last
) -> JobResult:
    """Score the source's evaluation week with the saved model."""
    return forecasting.score_evaluation_week(
        load_model(warehouse), source, warehouse, history_end
    )


def alert(warehouse: Warehouse, *, run_date: date) -> JobResult:
    """Build the daily alert message from the stored recommendations."""
    return publish_alert(
        load_recommendations(warehouse.spark, warehouse.root), warehouse, run_date
    )


def baskets(
    warehouse: Warehouse,
    *,
    source: str,
    min_support: float = RuleThresholds.min_support,
    min_confidence: float = RuleThresholds.min_confidence,
    min_lift: float = RuleThresholds.min_lift,
    expected_rows: Mapping[str, int] | None = None,
    file_format: FileFormat = "csv",
) -> JobResult:
    """Run or resume the pipeline from the six basket files to behaviour, signals and rules."""
    thresholds = RuleThresholds(min_support, min_confidence, min_lift)
    return run_baskets(source, warehouse, thresholds, expected_rows, file_format)


def resume_lines(warehouse: Warehouse, *, source: str) -> JobResult:
    """Resume loading the large order-line CSV file, adding only rows that aren't stored yet."""
    path = ingest.csv_path(source, PRIOR_LINES)
    return ingest.resume_lines(
        read_csv(warehouse.spark, path, SCHEMAS[PRIOR_LINES]), warehouse
    )


def insights(warehouse: Warehouse) -> JobResult:
    """Publish combined product recommendations from the stored results of both pipelines."""
    products = load_product_summary(warehouse.spark, warehouse.root)
    signals = load_department_signals(warehouse.spark, warehouse.root)
    return publish_intelligence(products, signals, warehouse)


def extracts(warehouse: Warehouse) -> JobResult:
    """Refresh the reporting tool's four extracts from the stored results of both pipelines."""
    return refresh_extracts(warehouse.root, warehouse)


def merge_forms(
    warehouse: Warehouse,
    *,
    source: str,
    kind: Literal["inventory", "decisions", "alerts"],
    receipts: bool = False,
) -> JobResult:
    """Validate and upsert a batch of forms; with --receipts, store a receipt for each form."""
    table = _RECORD_TABLES[kind]
    dimensions = load_dimensions(warehouse.spark, warehouse.root)
    batch = read_source_table(warehouse.spark, source, table.forms)
    return (save_with_receipts if receipts else upsert_forms)(
        table, batch, dimensions, warehouse
    )


def guard_forms(warehouse: Warehouse, *, source: str) -> JobResult:
    """Merge a batch of inventory forms, overwriting existing records only when confirmed."""
    batch = read_source_table(warehouse.spark, source, INVENTORY.forms)
    return merge_with_overwrite_check(
        batch, load_dimensions(warehouse.spark, warehouse.root), warehouse
    )


def answer(warehouse: Warehouse, *, source: str) -> JobResult:
    """Answer a source table of questions from the stored results and store the answers."""
    answers = answer_questions(
        read_source_table(warehouse.spark, source, QUESTIONS),
        load_recommendations(warehouse.spark, warehouse.root),
        load_behaviour(warehouse.spark, warehouse.root),
        load_dimensions(warehouse.spark, warehouse.root),
    )
    stored = warehouse.replace(ANSWERS, answers)
    return JobResult(
        stored, reports={"outcomes": stored.groupBy("topic", "outcome").count()}
    )


def show(
    warehouse: Warehouse,
    *,
    table: str,
    order_by: Sequence[str] = (),
    descending: bool = False,
) -> JobResult:
    """Show a published table or report, optionally sorted."""
    df = warehouse.read(table)
    return JobResult(
        df.orderBy(*order_by, ascending=not descending) if order_by else df
    )


def retention(warehouse: Warehouse) -> JobResult:
    """Export the list of superseded table folders for a cleanup job to delete."""
    superseded = [
        (name, folder)
        for name in warehouse.tables()
        for folder in warehouse.superseded(name)
    ]
    folders = warehouse.spark.createDataFrame(
        superseded, "table_name string, folder string"
    )
    return JobResult(
        folders, exports={SUPERSEDED: warehouse.export_csv(SUPERSEDED, folders)}
    )


def stream(
    warehouse: Warehouse,
    *,
    job: Literal[
        "inventory", "decisions", "alerts", "totals", "hourly", "facts", "risk"
    ],
    source: str,
    restart: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    max_delay: str | None = None,
) -> JobResult:
    """Process the available files as a stream; with --every, keep polling until stopped."""
    if max_delay and job != "hourly":
        raise ValueError("Only the hourly counts can leave late forms out.")
    feed = FileStreamSource(source, restart, files_per_batch, every)
    if job == "facts":
        return JobResult(reports.merge_reports(feed, warehouse))
    if job == "risk":
        return JobResult(reports.track_stockout_risk(feed, warehouse))
    dimensions = load_dimensions(warehouse.spark, warehouse.root)
    if job == "totals":
        return JobResult(forms.maintain_inventory_totals(feed, dimensions, warehouse))
    if max_delay:
        return JobResult(
            forms.count_on_time_forms_hourly(feed, dimensions, warehouse, max_delay)
        )
    if job == "hourly":
        return JobResult(forms.count_forms_hourly(feed, dimensions, warehouse))
    return JobResult(
        forms.ingest_forms(feed, dimensions, warehouse, _RECORD_TABLES[job])
    )
