"""Jobs that publish recommendations and their summaries, overwriting existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.checks import require_no_violations
from shelfcast.outcome import JobResult
from shelfcast.replenishment import summaries, tables
from shelfcast.replenishment.recommendations import (
    build_recommendation_table,
    summarize_by_priority,
    violations,
)
from shelfcast.session import run_in_parallel
from shelfcast.sources.warehouse import Warehouse


def publish_recommendations(
    predictions: DataFrame, products: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Validate, write and export recommendations built from any source of predictions."""
    table_name = tables.RECOMMENDATIONS
    published_df = warehouse.replace(
        table_name,
        build_recommendation_table(predictions, products),
        lambda df: require_no_violations(violations(df)),
        tables.RECOMMENDATION_SOURCES,
        day=F.col("dt"),
    )
    return JobResult(
        published_df,
        reports={
            "rows per priority": summarize_by_priority(published_df),
            "largest urgent predictions": summaries.get_top_urgent_reorders(
                published_df, 10
            ),
        },
        exports={table_name: warehouse.export_csv(table_name, published_df)},
    ).filed_in(warehouse)


def publish_overall_summary(
    recommendations: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Write the single-row executive summary."""
    return JobResult(
        _publish(warehouse, tables.OVERALL_SUMMARY, summaries.overall(recommendations))
    )


def publish_store_summary(
    recommendations: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Write the store summary and report the ten highest-risk stores."""
    published_df = _publish(
        warehouse, tables.STORE_SUMMARY, summaries.summarize_by_store(recommendations)
    )
    reports = {"leading stores": summaries.get_top_stores(published_df)}
    return JobResult(published_df, reports).filed_in(warehouse)


def publish_product_summary(
    recommendations: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Write the product summary and report the top ten products by urgent reorders."""
    published_df = _publish(
        warehouse,
        tables.PRODUCT_SUMMARY,
        summaries.summarize_by_product(recommendations),
    )
    reports = {"leading products": summaries.get_top_products(published_df)}
    return JobResult(published_df, reports).filed_in(warehouse)


def publish_category_summary(
    product_summary: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Write the category summary and report the top ten category paths by urgent reorders."""
    published_df = _publish(
        warehouse,
        tables.CATEGORY_SUMMARY,
        summaries.summarize_by_category(product_summary),
    )
    reports = {"leading categories": summaries.get_top_categories(published_df)}
    return JobResult(published_df, reports).filed_in(warehouse)


def publish_top_urgent_reorders(
    recommendations: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Write the top twenty urgent recommendations by predicted demand."""
    top_reorders_df = summaries.get_top_urgent_reorders(recommendations)
    return JobResult(_publish(warehouse, tables.TOP_URGENT_REORDERS, top_reorders_df))


def publish_summaries(recommendations: DataFrame, warehouse: Warehouse) -> JobResult:
    """Publish all five summaries of stored recommendations and return the overall summary."""
    overall_job, store_job, product_job, _ = run_in_parallel(
        warehouse.spark,
        lambda: publish_overall_summary(recommendations, warehouse),
        lambda: publish_store_summary(recommendations, warehouse),
        lambda: publish_product_summary(recommendations, warehouse),
        lambda: publish_top_urgent_reorders(recommendations, warehouse),
    )
    category_job = publish_category_summary(product_job.result, warehouse)
    return JobResult(
        overall_job.result,
        store_job.reports | product_job.reports | category_job.reports,
    )


def _publish(warehouse: Warehouse, table_name: str, summary: DataFrame) -> DataFrame:
    return warehouse.replace(table_name, summary, sources=tables.SUMMARY_SOURCES)
