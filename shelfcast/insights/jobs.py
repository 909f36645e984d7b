"""Jobs that publish the unified product recommendations and the report extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfcast.basket.summaries import department_signals
from shelfcast.basket.tables import load_behaviour, load_rules
from shelfcast.functions.bands import HIGH
from shelfcast.insights import extracts, unified
from shelfcast.outcome import JobResult
from shelfcast.replenishment.tables import load_product_summary
from shelfcast.session import run_in_parallel
from shelfcast.sources.warehouse import Warehouse

INTELLIGENCE = "unified_product_intelligence"


def publish_intelligence(
    products_df: DataFrame, signals_df: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Write the unified recommendations and register a temp view with the same name."""
    unified_df = warehouse.replace(
        INTELLIGENCE, unified.build_product_intelligence(products_df, signals_df)
    )
    unified_df.createOrReplaceTempView(INTELLIGENCE)
    reports = {"riskiest products": unified.riskiest(unified_df, HIGH, 15)}
    return JobResult(unified_df, reports).filed_in(warehouse)


def refresh_extracts(source: str, warehouse: Warehouse) -> JobResult:
    """Overwrite the four tables under ``extracts`` and return metrics for the written data."""
    spark = warehouse.spark
    behaviour_df, rules_df, products_df = run_in_parallel(
        spark,
        lambda: load_behaviour(spark, source, ranked=True),
        lambda: load_rules(spark, source),
        lambda: load_product_summary(spark, source),
    )
    unified_df = unified.build_product_intelligence(
        products_df, department_signals(behaviour_df)
    )
    tables = extracts.build_extracts(behaviour_df, rules_df, unified_df)._asdict()
    writes = (
        partial(warehouse.replace, f"extracts/{name}", tables[name]) for name in tables
    )
    return JobResult(
        extracts.summarize_extracts(
            extracts.Extracts(*run_in_parallel(spark, *writes))
        ),
        exports={name: warehouse.location(f"extracts/{name}") for name in tables},
    )
