"""Jobs that write the star schema. Each validates its table before publishing it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import checks
from shelfcast.operators.reshape import union_with_label, explode_records
from shelfcast.outcome import JobResult
from shelfcast.session import run_in_parallel
from shelfcast.sources.schemas import DAILY_KEY, STORE_PRODUCT_KEY, RAW_HISTORY
from shelfcast.sources.warehouse import StagedWrite, Warehouse
from shelfcast.star.dimensions import Dimensions, build_dimensions
from shelfcast.star.facts import (
    HISTORY_DELIVERY_NUMBER,
    get_earliest_rows,
    get_rejected_reports,
    standing_reports,
    with_lineage,
)
from shelfcast.star.tables import (
    FACTS,
    PRODUCTS,
    REJECTED_REPORTS,
    STORES,
    load_history,
)

STAR_TABLES = (RAW_HISTORY, STORES, PRODUCTS, FACTS)


def publish_dimension(table: str, rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite a dimension table after validating that its primary key is unique."""
    return warehouse.replace(table, rows, _require_unique_id)


def build_star(
    source: str, warehouse: Warehouse, trial_rows: int | None = None
) -> JobResult:
    """Rebuild the fact, dimension and quarantine tables from the raw history in ``source``.

    Nothing is published until the facts are validated against the dimensions. If ``trial_rows``
    is set, only that many of the earliest facts are written, and all output goes to the
    warehouse's trial tables, leaving the production tables unchanged.
    """
    spark = warehouse.spark
    reports = load_history(spark, source)
    facts_df = with_lineage(standing_reports(reports))
    rejected_df = get_rejected_reports(reports).withColumn(
        "delivery", F.lit(HISTORY_DELIVERY_NUMBER)
    )
    if trial_rows is not None:
        facts_df, warehouse = (
            get_earliest_rows(facts_df, trial_rows),
            warehouse.for_trials(),
        )

    def stage_dimensions() -> list[StagedWrite]:
        dim_tables = zip((STORES, PRODUCTS), build_dimensions(reports))
        return [
            warehouse.draft(table, dimension, _require_unique_id)
            for table, dimension in dim_tables
        ]

    (stores, products), facts, rejected = run_in_parallel(
        spark,
        stage_dimensions,
        lambda: warehouse.draft(FACTS, facts_df, day=F.col("dt")),
        lambda: warehouse.draft(REJECTED_REPORTS, rejected_df),
    )
    checks.require_no_violations(
        count_key_violations(facts.rows, Dimensions(stores.rows, products.rows))
    )
    for staged_write in (stores, products, rejected, facts):
        staged_write.publish()
    diagnostics = {
        "rejected reports by reason": rejected.rows.groupBy("reason").count(),
        "earliest facts": get_earliest_rows(facts.rows, 20),
    }
    return JobResult(facts.rows, diagnostics).filed_in(warehouse)


def count_key_violations(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row counting facts with duplicate keys or orphaned foreign keys, in one scan."""
    row_count = F.col("count")
    key_counts = facts.groupBy(*DAILY_KEY).count()
    pair_counts = key_counts.groupBy(*STORE_PRODUCT_KEY).agg(
        F.sum(row_count).alias("count"),
        F.sum(F.when(row_count > 1, row_count)).alias("repeated"),
    )
    violations = {
        "duplicate_keys": F.col("repeated"),
        "orphan_stores": F.when(~F.col("known_store"), row_count),
        "orphan_products": F.when(~F.col("known_product"), row_count),
    }
    totals = (
        F.zeroifnull(F.sum(count)).alias(name) for name, count in violations.items()
    )
    return dimensions.flag(pair_counts).agg(*totals)


def catalog_report(
    warehouse: Warehouse, tables: Iterable[str] = STAR_TABLES
) -> DataFrame:
    """Return one row per column of each stored table, with the table's column and row counts."""

    def describe_table(df: DataFrame) -> DataFrame:
        columns = explode_records(
            {"column_name": name, "ordinal": ordinal, "data_type": dtype}
            for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
        )
        return df.agg(F.count("*").alias("row_count")).select(
            columns, F.lit(len(df.columns)).alias("column_count"), "row_count"
        )

    return union_with_label(
        {name: describe_table(warehouse.read(name)) for name in tables}, "table_name"
    )


def _require_unique_id(dimension: DataFrame) -> None:
    checks.require_unique(dimension, dimension.columns[:1])
