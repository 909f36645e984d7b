"""Materialize the daily sales trend so that dashboards avoid scanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.analysis import performance
from shelfcast.outcome import JobResult
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import FACTS, load_facts

DAILY_TREND = "daily_sales_trend"


def publish_daily_trend(source: str, warehouse: Warehouse) -> JobResult:
    """Compute the daily trend from the facts in ``source`` and overwrite the stored table."""
    trend = performance.by_day(load_facts(warehouse.spark, source))
    return JobResult(warehouse.replace(DAILY_TREND, trend, sources=[FACTS]))


def load_daily_trend(source: str, warehouse: Warehouse) -> DataFrame:
    """Read the stored daily trend if it is up to date, otherwise compute it from ``source``."""
    return warehouse.read_or(
        DAILY_TREND, lambda: performance.by_day(load_facts(warehouse.spark, source))
    )
