"""Incremental upserts of batch or streaming reports into the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import filter_by_batch_keys
from shelfcast.operators.ranking import first_per_group
from shelfcast.session import run_in_parallel, materialize_parquet
from shelfcast.sources.schemas import DAILY_KEY, CATEGORY_HIERARCHY
from shelfcast.sources.warehouse import Warehouse, collect_day_partitions
from shelfcast.star.dimensions import PRODUCT_COLUMNS, STORE_COLUMNS
from shelfcast.star.facts import (
    FACT_COLUMNS,
    LINEAGE_COLUMNS,
    build_fact_candidates,
    get_rejected_reports,
    with_lineage,
)
from shelfcast.star.tables import FACTS, PRODUCTS, REJECTED_REPORTS, STORES


def merge_into_star(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert reports tagged with a ``delivery`` number and return the facts written.

    The highest ``delivery`` takes precedence, with ties broken by the highest ``record_id``. Both
    are stored as lineage, so the merge is idempotent and order-independent. Only changed rows are
    written. Dimensions are written before facts so that readers never see an orphaned fact.
    """
    candidates = build_fact_candidates(
        reports, "delivery", "record_id", "city_id", *CATEGORY_HIERARCHY
    )
    updates = materialize_parquet(
        _get_latest_records(with_lineage(candidates, F.col("delivery")), DAILY_KEY)
    )

    def merge_dimension(table: str, columns: Sequence[str]) -> None:
        key = columns[:1]
        _upsert_if_newer(
            warehouse,
            table,
            _get_latest_records(updates.select(*columns, *LINEAGE_COLUMNS), key),
            key,
        )

    run_in_parallel(
        warehouse.spark,
        lambda: merge_dimension(STORES, STORE_COLUMNS),
        lambda: merge_dimension(PRODUCTS, PRODUCT_COLUMNS),
        lambda: _quarantine_rejected_reports(reports, warehouse),
    )
    facts = updates.select(*FACT_COLUMNS, *LINEAGE_COLUMNS)
    return _upsert_if_newer(warehouse, FACTS, facts, DAILY_KEY, F.col("dt")).select(
        *FACT_COLUMNS
    )


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return first_per_group(df, key, [F.desc(name) for name in LINEAGE_COLUMNS])


def _upsert_if_newer(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    key: Sequence[str],
    day: Column | None = None,
) -> DataFrame:
    if warehouse.has(table):
        partitions = None if day is None else collect_day_partitions(updates, day)
        lineage = F.struct(*LINEAGE_COLUMNS)
        existing_df = filter_by_batch_keys(
            warehouse.read(table, partitions, bookkeeping=True), updates, key
        )
        joined_df = updates.join(
            existing_df.select(*key, lineage.alias("held")), list(key), "left"
        )
        updates = materialize_parquet(
            joined_df.filter(F.isnull("held") | (lineage > F.col("held")))
        )
        if updates.isEmpty():
            return updates
    return warehouse.upsert(table, updates.drop("held"), key, day=day)


def _quarantine_rejected_reports(reports: DataFrame, warehouse: Warehouse) -> None:
    report_key = ["delivery", "record_id"]
    warehouse.upsert(
        REJECTED_REPORTS,
        get_rejected_reports(reports).dropDuplicates(report_key),
        report_key,
    )
