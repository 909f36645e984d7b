"""Load basket tables from ``folder``, recomputing derived tables that are missing or stale."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.basket import behaviour, mining, summaries
from shelfcast.basket.layout import BasketTables
from shelfcast.sources.delivery import read_table
from shelfcast.sources.warehouse import Warehouse

QUALITY = "basket_quality_report"
BEHAVIOUR = "product_reorder_behavior"
RULES = "market_basket_rules"
AFFINITY = "product_affinity"
DEPARTMENT_SIGNALS = "department_signals"


def load_baskets(spark: SparkSession, folder: str) -> BasketTables:
    """Return a memoised reader that opens each of the six input tables on first access."""
    return cache(partial(read_table, spark, folder))


def load_behaviour(spark: SparkSession, folder: str, ranked: bool = False) -> DataFrame:
    """Load product metrics. Computing the popularity rank requires a sort, so it is opt-in."""

    def compute_metrics() -> DataFrame:
        product_metrics = behaviour.compute_product_metrics(load_baskets(spark, folder))
        return (
            behaviour.with_popularity_rank(product_metrics)
            if ranked
            else product_metrics
        )

    return Warehouse(spark, folder).read_or(BEHAVIOUR, compute_metrics)


def load_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The "bought together" rules; derived ones use the default thresholds."""
    return Warehouse(spark, folder).read_or(
        RULES, lambda: mining.rules(load_baskets(spark, folder))
    )


def load_department_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Load each department's reorder signal."""
    return Warehouse(spark, folder).read_or(
        DEPARTMENT_SIGNALS,
        lambda: summaries.department_signals(
            load_behaviour(spark, folder, ranked=True)
        ),
    )
