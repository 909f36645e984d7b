"""Basket pipeline: build reorder behaviour, department signals and association rules."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from shelfcast.basket import jobs
from shelfcast.basket.ingest import csv_path, ingest_csv, ingest_parquet
from shelfcast.basket.layout import PRIMARY_KEYS
from shelfcast.basket.mining import RuleThresholds
from shelfcast.basket.tables import BEHAVIOUR, RULES
from shelfcast.outcome import JobResult
from shelfcast.plans.stages import Stage, run_stages
from shelfcast.sources import files
from shelfcast.sources.delivery import delivered_path
from shelfcast.sources.warehouse import Warehouse

FileFormat = Literal["csv", "parquet"]
_LOADERS = {"csv": (csv_path, ingest_csv), "parquet": (delivered_path, ingest_parquet)}


def run_baskets(
    source: str,
    warehouse: Warehouse,
    thresholds: RuleThresholds = RuleThresholds(),
    expected_row_counts: Mapping[str, int] | None = None,
    file_format: FileFormat = "csv",
) -> JobResult:
    """Run or resume the basket pipeline and return the published association rules."""
    spark = warehouse.spark
    read = warehouse.read
    raw_tables = list(PRIMARY_KEYS)
    get_path, ingest = _LOADERS[file_format]
    paths = [get_path(source, table) for table in raw_tables]
    files.require_paths_exist(spark, paths)

    def publish_signals() -> JobResult:
        return jobs.publish_department_signals(read(BEHAVIOUR), warehouse)

    stages = {
        "ingest": Stage(lambda: ingest(source, warehouse).titled("loaded files")),
        "audit": Stage(
            lambda: jobs.audit_baskets(read, warehouse, expected_row_counts), raw_tables
        ),
        "behaviour": Stage(lambda: jobs.publish_behaviour(read, warehouse), raw_tables),
        "signals": Stage(publish_signals, [BEHAVIOUR]),
        "rules": Stage(
            lambda: jobs.publish_rules(read, warehouse, thresholds), raw_tables
        ),
        "affinity": Stage(
            lambda: jobs.publish_affinity(read(RULES), read, warehouse), [RULES]
        ),
    }
    input_fingerprint = (
        f"{files.fingerprint(spark, *paths)} {thresholds} {expected_row_counts}"
    )
    return run_stages(warehouse, "baskets", input_fingerprint, stages, RULES)
