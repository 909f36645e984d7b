"""Profiling and data quality queries over a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.reshape import union_with_label
from shelfcast.outcome import JobResult
from shelfcast.quality import fact_audits, grain, hourly_lists, profile
from shelfcast.session import run_in_parallel, materialize_parquet
from shelfcast.sources.delivery import read_table
from shelfcast.sources.schemas import RAW_DATASETS, RAW_EVALUATION
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import FACTS, load_dimensions, load_facts, load_history


def raw_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile row counts, duplicates, nulls, date gaps, sales signs and statuses per raw dataset."""
    return _apply_per_dataset(spark, folder, profile.dataset_profile)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null and distinct counts per column for both raw datasets."""
    return _apply_per_dataset(spark, folder, profile.column_profile)


def raw_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return moments and exact quartiles of the raw history's sales, discount, flags and weather."""
    return profile.summarise_numeric_columns(load_history(spark, folder))


def approx_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct IDs, pairs and keys as a cheap sanity check for large inputs."""
    return _apply_per_dataset(spark, folder, profile.estimated_entities)


def hourly_structure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the history's hourly arrays with its daily totals, grouped by array lengths."""
    return hourly_lists.audit_structure(load_history(spark, folder))


def hourly_mismatch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return records with malformed or inconsistent hourly arrays for upstream correction."""
    return hourly_lists.report_mismatches(load_history(spark, folder))


def hourly_mismatch_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Explode records with invalid hourly arrays into one row per hour to locate mismatches."""
    return hourly_lists.explode_by_hour(
        hourly_lists.find_invalid_reports(load_history(spark, folder))
    )


def grain_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Check raw history for unique daily keys, one city per store and one category path per product."""
    return grain.build_grain_report(load_history(spark, folder))


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find stores and products with conflicting city or category values in each dataset."""
    return _apply_per_dataset(spark, folder, grain.conflicts)


def train_eval_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the evaluation week follows the history and has the same stores and products."""
    evaluation_df = read_table(spark, folder, RAW_EVALUATION)
    return grain.check_evaluation_consistency(
        load_history(spark, folder), evaluation_df
    )


def fact_quality_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Run ten pass/fail checks on the fact table, materializing it first if not in the folder."""
    warehouse = Warehouse(spark, folder)
    facts_df, dimensions = run_in_parallel(
        spark,
        lambda: warehouse.read_or(
            FACTS, lambda: materialize_parquet(load_facts(spark, folder))
        ),
        lambda: load_dimensions(spark, folder),
    )
    return fact_audits.run_baseline_checks(facts_df, dimensions)


def pair_coverage(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Return the day count, date span and longest gap for each store-product series."""
    coverage_df = fact_audits.compute_coverage(load_facts(spark, folder))
    job_result = JobResult(
        coverage_df, {"pair coverage": fact_audits.summarise_coverage(coverage_df)}
    )
    return job_result.filed_in(Warehouse.at(spark, output)).reported()


def pair_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of incomplete series and the min, max and mean series length."""
    return fact_audits.summarise_coverage(
        fact_audits.compute_coverage(load_facts(spark, folder))
    )


def sales_outlier_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact p95, p99 and p99.9 of daily sales and report on the rows above them."""
    return fact_audits.compute_outlier_thresholds(load_facts(spark, folder))


def approx_sales_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily sales outlier thresholds, network-wide and per store."""
    return fact_audits.estimate_outlier_thresholds(load_facts(spark, folder))


def discount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of discount factors across valid and suspicious ranges."""
    return fact_audits.discounts(load_facts(spark, folder))


def weather_context_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report min, max and out-of-range values for the four weather columns."""
    return fact_audits.audit_weather_ranges(load_facts(spark, folder))


def _apply_per_dataset(
    spark: SparkSession, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    results_by_dataset = {
        label: transform(read_table(spark, folder, table))
        for label, table in RAW_DATASETS.items()
    }
    return union_with_label(results_by_dataset, "dataset")
