"""Query entry points for the pipelines. Rerunning with the same ``output`` resumes the last run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.basket import rule_lists
from shelfcast.basket.mining import RuleThresholds
from shelfcast.basket.tables import BEHAVIOUR, DEPARTMENT_SIGNALS
from shelfcast.basket.transactions import build_item_lookup
from shelfcast.periods import CUTOFFS, Cutoffs
from shelfcast.plans import refresh
from shelfcast.plans.baskets import run_baskets
from shelfcast.plans.replenishment import run_replenishment
from shelfcast.sources.delivery import read_table
from shelfcast.sources.schemas import RAW_EVALUATION
from shelfcast.sources.warehouse import Warehouse


def replenishment_end_to_end(
    spark: SparkSession,
    folder: str,
    *,
    train_end: date = CUTOFFS.train_end,
    test_end: date = CUTOFFS.test_end,
    output: str | None = None,
) -> DataFrame:
    """Run the replenishment pipeline, from raw history to model training and recommendations."""
    job_result = run_replenishment(
        folder, Warehouse.at(spark, output), Cutoffs(train_end, test_end)
    )
    return job_result.reported().drop("risk_explanation")


def basket_end_to_end(
    spark: SparkSession,
    folder: str,
    *,
    min_support: float = RuleThresholds.min_support,
    min_confidence: float = RuleThresholds.min_confidence,
    min_lift: float = RuleThresholds.min_lift,
    output: str | None = None,
) -> DataFrame:
    """Run the basket pipeline and return association rules enriched with reorder signals."""
    warehouse = Warehouse.at(spark, output)
    thresholds = RuleThresholds(min_support, min_confidence, min_lift)
    read = warehouse.read
    rules_df = run_baskets(
        folder, warehouse, thresholds, file_format="parquet"
    ).reported()
    return rule_lists.enrich_rules(
        rules_df, build_item_lookup(read), read(BEHAVIOUR), read(DEPARTMENT_SIGNALS)
    )


def warehouse_refresh(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load the history if needed, merge in the evaluation week and count the changes per table."""
    warehouse = Warehouse.at(spark, output)
    refresh.load_warehouse(folder, warehouse)
    return refresh.ingest_delivery(
        read_table(spark, folder, RAW_EVALUATION), warehouse
    ).reported()
