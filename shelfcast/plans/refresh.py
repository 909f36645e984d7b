"""Merge a new delivery into an existing warehouse and refresh the tables derived from the facts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.analysis import performance
from shelfcast.analysis.jobs import DAILY_TREND, publish_daily_trend
from shelfcast.forecasting.features import get_affected_facts, feature_table
from shelfcast.forecasting.jobs import publish_features
from shelfcast.forecasting.tables import FEATURES
from shelfcast.operators.changes import find_changed_rows
from shelfcast.operators.checks import require_no_violations
from shelfcast.operators.joins import filter_by_batch_keys
from shelfcast.operators.reshape import (
    cross_join_summaries,
    union_by_name,
    union_with_label,
)
from shelfcast.outcome import JobResult
from shelfcast.session import run_in_parallel, materialize_parquet
from shelfcast.sources.schemas import DAILY_KEY, STORE_PRODUCT_KEY
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.jobs import build_star, count_key_violations
from shelfcast.star.tables import FACTS, PRODUCTS, STORES, load_dimensions
from shelfcast.star.updates import merge_into_star

LAST_REFRESH = "last_refresh"
TABLE_KEYS = {
    FACTS: DAILY_KEY,
    STORES: ("store_id",),
    PRODUCTS: ("product_id",),
    DAILY_TREND: ("dt",),
    FEATURES: DAILY_KEY,
}


def load_warehouse(source: str, warehouse: Warehouse) -> None:
    """Build the star schema, daily trend and features from the history in ``source``, if missing."""
    facts_df = warehouse.read_or(FACTS, lambda: build_star(source, warehouse).result)
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.has(DAILY_TREND)
        or publish_daily_trend(warehouse.root, warehouse),
        lambda: warehouse.has(FEATURES) or publish_features(facts_df, warehouse),
    )


def ingest_delivery(
    reports: DataFrame, warehouse: Warehouse, delivery_number: int = 1
) -> JobResult:
    """Merge daily reports into the star schema, refresh derived tables and return change counts.

    The history is delivery 0, and higher delivery numbers take precedence. The trend is recomputed
    for the dates of the merged facts, and features for the rows that depend on them. A table that
    was already stale, e.g. after an interrupted run, is fully rebuilt, so a rerun always repairs it.
    """
    spark = warehouse.spark
    tables_before = dict(
        zip(
            TABLE_KEYS,
            run_in_parallel(
                spark, *(partial(warehouse.read, name) for name in TABLE_KEYS)
            ),
        )
    )
    was_current = {name: warehouse.is_current(name) for name in (DAILY_TREND, FEATURES)}
    merged_df = merge_into_star(
        reports.withColumn("delivery", F.lit(delivery_number)), warehouse
    )
    facts_df = warehouse.read(FACTS)
    affected_df = materialize_parquet(
        get_affected_facts(tables_before[FACTS], merged_df)
    )

    def refresh_table(
        table: str, transform: Callable, old_df: DataFrame, new_facts_df: DataFrame
    ) -> DataFrame:
        if not was_current[table]:
            rebuilt_df = warehouse.replace(table, transform(facts_df), sources=[FACTS])
            return find_changed_rows(
                tables_before[table], rebuilt_df, TABLE_KEYS[table]
            )
        changed_df = materialize_parquet(
            find_changed_rows(old_df, transform(new_facts_df), TABLE_KEYS[table])
        )
        if not warehouse.is_current(table):
            warehouse.upsert(
                table, changed_df.drop("inserted"), TABLE_KEYS[table], sources=[FACTS]
            )
        return changed_df

    def refresh_trend() -> DataFrame:
        old_df, new_facts_df = (
            filter_by_batch_keys(df, merged_df, ["dt"])
            for df in (tables_before[DAILY_TREND], facts_df)
        )
        return refresh_table(DAILY_TREND, performance.by_day, old_df, new_facts_df)

    def refresh_features() -> DataFrame:
        # Each pair's earliest rows lack lookback history in both versions, so they never differ.
        new_facts_df = merged_df.unionByName(
            affected_df.join(merged_df, list(DAILY_KEY), "left_anti")
        )
        return refresh_table(
            FEATURES, feature_table, feature_table(affected_df), new_facts_df
        )

    dimensions = load_dimensions(spark, warehouse.root)
    trend_changes_df, feature_changes_df, _ = run_in_parallel(
        spark,
        refresh_trend,
        refresh_features,
        lambda: require_no_violations(count_key_violations(facts_df, dimensions)),
    )
    changes = {
        FACTS: find_changed_rows(affected_df, merged_df, DAILY_KEY),
        DAILY_TREND: trend_changes_df,
        FEATURES: feature_changes_df,
    }
    tables_after = {name: warehouse.read(name) for name in TABLE_KEYS}
    for name in (STORES, PRODUCTS):
        changes[name] = find_changed_rows(
            tables_before[name], tables_after[name], TABLE_KEYS[name]
        )
    daily_counts_df = materialize_parquet(_count_facts_per_day(tables_after))
    require_no_violations(_count_unreconciled_days(daily_counts_df))
    row_counts = {name: df.agg(F.count("*")) for name, df in tables_after.items()}
    row_counts |= {
        name: daily_counts_df.agg(F.zeroifnull(F.sum(name)))
        for name in (FACTS, FEATURES)
    }
    change_counts = {
        name: _count_changes(tables_before[name], changes[name], row_counts[name])
        for name in TABLE_KEYS
    }
    return JobResult(
        warehouse.replace(LAST_REFRESH, union_with_label(change_counts, "table_name"))
    )


def _count_facts_per_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the facts represented per day in each of the fact, trend and feature tables."""
    weights = {FACTS: F.lit(1), DAILY_TREND: F.col("observations"), FEATURES: F.lit(1)}
    weights_df = union_by_name(
        [tables[name].select("dt", weights[name].alias(name)) for name in weights]
    )
    return weights_df.groupBy("dt").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in weights)
    )


def _count_unreconciled_days(days: DataFrame) -> DataFrame:
    """Return one row counting the days whose trend or feature counts differ from the fact count."""
    return days.agg(
        F.count_if(F.col(DAILY_TREND) != F.col(FACTS)).alias("days_off_in_trend"),
        F.count_if(F.col(FEATURES) != F.col(FACTS)).alias("days_off_in_features"),
    )


def _count_changes(
    before_df: DataFrame, changed_df: DataFrame, count_after_df: DataFrame
) -> DataFrame:
    return cross_join_summaries(
        before_df.agg(F.count("*").alias("rows_before")),
        changed_df.agg(
            F.count_if("inserted").alias("inserted_rows"),
            F.count_if(~F.col("inserted")).alias("updated_rows"),
        ),
        count_after_df.toDF("rows_after"),
    )
