"""Ingest basket source files into typed tables, enforcing primary and foreign keys."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.basket.layout import (
    PRIMARY_KEYS,
    LINE_KEY_COLUMNS,
    LINE_TABLES,
    OPTIONAL_COLUMN,
    FOREIGN_KEYS,
    BasketTables,
)
from shelfcast.functions.bands import first_match
from shelfcast.operators import checks
from shelfcast.operators.joins import flag_existing_keys, lookup_join
from shelfcast.operators.reshape import cross_join_summaries, union_with_label
from shelfcast.outcome import JobResult
from shelfcast.session import run_in_parallel, materialize_parquet
from shelfcast.sources import files
from shelfcast.sources.csv_files import MALFORMED, read_csv
from shelfcast.sources.delivery import delivered_path, read_source_table
from shelfcast.sources.schemas import (
    AISLES,
    BASKET_PRODUCTS,
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    SCHEMAS,
)
from shelfcast.sources.warehouse import StagedWrite, Warehouse

# Parent tables load before their children; tables in the same stage load in parallel.
_LOAD_STAGES = ((DEPARTMENTS, AISLES, ORDERS), (BASKET_PRODUCTS,), LINE_TABLES)


class _LoadResult(NamedTuple):
    accepted: StagedWrite
    rejected: StagedWrite
    account: DataFrame


def csv_path(folder: str, table: str) -> str:
    """Return the expected path of a table's CSV file or directory of CSV files."""
    return f"{folder.rstrip('/')}/{table}.csv"


def ingest_csv(folder: str, warehouse: Warehouse) -> JobResult:
    """Overwrite the six basket tables from the CSV files in ``folder`` and reconcile row counts.

    Nothing is published if a file is missing or any table fails to load. Exact duplicates are
    removed. Rows that are malformed, lack a required value, violate a foreign key or have a
    conflicting primary key are quarantined.
    """
    spark = warehouse.spark
    files.require_paths_exist(
        spark, [csv_path(folder, table) for table in PRIMARY_KEYS]
    )

    def read_records(table: str) -> DataFrame:
        return read_csv(
            spark, csv_path(folder, table), SCHEMAS[table], keep_malformed=True
        )

    return _ingest(read_records, warehouse)


def ingest_parquet(folder: str, warehouse: Warehouse) -> JobResult:
    """Ingest the six basket tables from Parquet, with the same validation as ``ingest_csv``."""
    spark = warehouse.spark
    files.require_paths_exist(
        spark, [delivered_path(folder, table) for table in PRIMARY_KEYS]
    )

    def read_records(table: str) -> DataFrame:
        return read_source_table(spark, folder, table).withColumn(
            MALFORMED, F.lit(None).cast("string")
        )

    return _ingest(read_records, warehouse)


def resume_lines(
    order_lines: DataFrame, warehouse: Warehouse, table: str = PRIOR_LINES
) -> JobResult:
    """Append the order lines missing from ``table`` and return the full table.

    New rows are identified by key rather than by row offset, so the load is idempotent and can
    resume after any interruption. Existing files are not rewritten.
    """
    existing_df = warehouse.read_or(table, lambda: order_lines.limit(0))
    new_df = order_lines.dropDuplicates(list(LINE_KEY_COLUMNS)).join(
        existing_df, list(LINE_KEY_COLUMNS), "left_anti"
    )
    appended_df = warehouse.append(table, new_df)
    updated_df = warehouse.read(table)
    dfs_to_count = {
        "stored_before": existing_df,
        "added": appended_df,
        "stored_now": updated_df,
    }
    counts = cross_join_summaries(
        *(df.agg(F.count("*").alias(name)) for name, df in dfs_to_count.items())
    )
    return JobResult(updated_df, reports={"order lines": counts}).filed_in(warehouse)


def _ingest(records: BasketTables, warehouse: Warehouse) -> JobResult:
    results: dict[str, _LoadResult] = {}
    for stage in _LOAD_STAGES:
        tasks = (
            partial(_load_table, records, warehouse, table, results) for table in stage
        )
        results.update(zip(stage, run_in_parallel(warehouse.spark, *tasks)))
    for result in results.values():
        result.accepted.publish()
        result.rejected.publish()
    return JobResult(
        union_with_label(
            {name: results[name].account for name in PRIMARY_KEYS}, "table_name"
        )
    )


def _load_table(
    records: BasketTables,
    warehouse: Warehouse,
    table: str,
    earlier: dict[str, _LoadResult],
) -> _LoadResult:
    parents = {
        key: earlier[name].accepted.rows
        for key, name in FOREIGN_KEYS.get(table, {}).items()
    }
    checked_df = _validate_records(records(table), table, parents)
    valid_df = checked_df.filter("reason IS NULL").select(*SCHEMAS[table].names)

    def validate_write(staged_df: DataFrame) -> None:
        orphan_counts = (
            checks.count_affected_rows(
                checks.find_orphan_keys(staged_df, parent_df, column),
                f"unknown_{column}",
            )
            for column, parent_df in parents.items()
        )
        dfs_to_count = {"accepted": valid_df, "stored": staged_df}
        counts = (df.agg(F.count("*").alias(name)) for name, df in dfs_to_count.items())
        check_results = cross_join_summaries(*counts, *orphan_counts).withColumn(
            "lost", F.expr("accepted - stored")
        )
        checks.require_no_violations(check_results.drop(*dfs_to_count))

    accepted_write, rejected_write = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.draft(table, valid_df, validate_write),
        lambda: warehouse.draft(
            f"quarantine/{table}", checked_df.filter("reason IS NOT NULL")
        ),
    )
    return _LoadResult(
        accepted_write,
        rejected_write,
        _build_load_summary(checked_df, accepted_write.rows),
    )


def _build_load_summary(checked_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return one row of source, duplicate, rejected and loaded counts, plus loaded text length."""
    string_lengths = (
        F.length(name) for name, dtype in staged_df.dtypes if dtype == "string"
    )
    return cross_join_summaries(
        checked_df.agg(
            F.zeroifnull(F.sum("copies")).alias("source_rows"),
            F.zeroifnull(F.sum(F.col("copies") - 1)).alias("duplicate_rows"),
            F.count("reason").alias("rejected_rows"),
        ),
        staged_df.agg(
            F.count("*").alias("loaded_rows"),
            F.zeroifnull(F.sum(sum(string_lengths, F.lit(0)))).alias("text_length"),
        ),
    )


def _validate_records(
    records: DataFrame, table: str, parents: dict[str, DataFrame]
) -> DataFrame:
    """Deduplicate records, adding a ``copies`` count and a rejection ``reason`` (null if valid)."""
    deduplicated_df = records.groupBy(*records.columns).agg(
        F.count("*").alias("copies")
    )
    required_columns = [
        name for name in SCHEMAS[table].names if name != OPTIONAL_COLUMN
    ]
    rejection_rules = {
        "malformed": F.isnotnull(MALFORMED),
        "missing_value": checks.any_null(required_columns),
    }
    flagged_df = deduplicated_df
    for column, parent_df in parents.items():
        flagged_df = flag_existing_keys(
            flagged_df, parent_df, column, f"known_{column}"
        )
        rejection_rules[f"unknown_{column}"] = ~F.col(f"known_{column}")
    checked_df = materialize_parquet(
        flagged_df.select(
            *deduplicated_df.columns, first_match(rejection_rules).alias("reason")
        )
    )

    conflicting_keys = checks.repeated_keys(
        checked_df.filter("reason IS NULL"), PRIMARY_KEYS[table]
    )
    if conflicting_keys.isEmpty():
        return checked_df
    reason = F.coalesce("reason", F.when(F.isnotnull("row_count"), "conflicting_key"))
    result_df = lookup_join(
        checked_df, conflicting_keys, PRIMARY_KEYS[table], "left"
    ).withColumn("reason", reason)
    return materialize_parquet(result_df.select(*checked_df.columns))
