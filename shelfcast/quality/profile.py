"""Data profiling for a raw table. All rows are included, even duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import hourly
from shelfcast.operators.checks import any_null
from shelfcast.operators.quantiles import describe
from shelfcast.operators.reshape import (
    create_literal_df,
    cross_join_summaries,
    union_by_name,
    explode_records,
)
from shelfcast.sources.schemas import (
    CONTEXT_COLUMNS,
    DAILY_KEY,
    ENTITY_IDS,
    STORE_PRODUCT_KEY,
    RAW_HISTORY,
    SCHEMAS,
)

CONTENT_COLUMNS = tuple(
    name for name in SCHEMAS[RAW_HISTORY].names if name != "record_id"
)
ENTITY_KEYS = {
    **{name: (name,) for name in ENTITY_IDS},
    "pair": STORE_PRODUCT_KEY,
    "key": DAILY_KEY,
}
QUARTILES = {"p25": "0.25", "p50": "0.5", "p75": "0.75"}


def dataset_profile(reports: DataFrame) -> DataFrame:
    """Summarize row counts, duplicates, nulls, date gaps, sales signs and statuses in one row."""
    sales = F.col("sale_amount")
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in CONTENT_COLUMNS))
    sign_conditions = {
        "negative_sales": sales < 0,
        "zero_sales": sales == 0,
        "positive_sales": sales > 0,
    }
    record_counts_df = reports.groupBy(
        *DAILY_KEY,
        sales,
        null_count.alias("null_cells"),
        _content_hash().alias("content"),
    ).count()
    daily_counts_df = record_counts_df.groupBy("dt").agg(
        F.sum("count").alias("total_rows"),
        F.sum(F.col("count") - 1).alias("duplicate_rows"),
        F.sum(F.col("count") * F.col("null_cells")).alias("missing_values"),
        *(
            F.sum(F.when(condition, F.col("count"))).alias(name)
            for name, condition in sign_conditions.items()
        ),
    )

    def sum_columns(*names: str) -> list[Column]:
        return [F.zeroifnull(F.sum(name)).alias(name) for name in names]

    # The collected array has one entry per date, so it stays small regardless of row count.
    dates = F.array_sort(F.collect_list("dt"))
    gaps = F.zip_with(F.slice(dates, 2, F.size(dates)), dates, F.datediff)
    summary_df = daily_counts_df.agg(
        *sum_columns("total_rows", "duplicate_rows", "missing_values"),
        F.zeroifnull(F.sum(F.when(F.isnull("dt"), F.col("total_rows")))).alias(
            "missing_dates"
        ),
        F.min("dt").alias("min_dt"),
        F.max("dt").alias("max_dt"),
        F.count("dt").alias("unique_dates"),
        F.array_max(gaps).alias("largest_gap_days"),
        *sum_columns(*sign_conditions),
    ).withColumn(
        "zero_sales_pct", F.try_divide(100.0 * F.col("zero_sales"), "total_rows")
    )
    statuses_df = reports.select(
        F.explode(F.array_distinct(hourly.STATUS)).alias("status")
    ).distinct()
    return cross_join_summaries(
        summary_df,
        statuses_df.agg(F.array_sort(F.collect_list("status")).alias("status_values")),
    )


def _content_hash() -> Column:
    """Return a 64-bit hash of the content columns to avoid shuffling the hourly arrays.

    The hash only needs to distinguish rows with the same store, product, date and sale amount.
    Spark's hash skips nulls, so null positions are hashed too.
    """
    array_metadata = []
    for name in (hourly.SALES, hourly.STATUS):
        has_null_element = F.get(F.sort_array(name), 0).isNull()
        array_metadata += [
            hourly.list_length(name),
            F.when(has_null_element, F.col(name).cast("string")),
        ]
    return F.xxhash64(
        *CONTENT_COLUMNS, *map(F.isnull, CONTENT_COLUMNS), *array_metadata
    )


def column_profile(reports: DataFrame) -> DataFrame:
    """Return each column's null count, plus exact distinct counts for the ID and date columns."""
    keys = {
        **{name: F.col(name) for name in ENTITY_IDS},
        "dt": F.unix_date("dt").cast("bigint"),
    }
    unpivoted_df = reports.select(
        explode_records({"name": name, "value": key} for name, key in keys.items())
    )
    distinct_counts_df = (
        unpivoted_df.dropna()
        .distinct()
        .agg(
            *(
                F.count_if(F.col("name") == name).alias(f"distinct_{name}")
                for name in keys
            )
        )
    )
    non_null_counts_df = reports.agg(
        F.count("*").alias("total_rows"),
        *(F.count(name).alias(name) for name in CONTENT_COLUMNS),
    )
    return cross_join_summaries(non_null_counts_df, distinct_counts_df).select(
        explode_records(
            {
                "column_name": name,
                "total_rows": F.col("total_rows"),
                "null_count": F.col("total_rows") - F.col(name),
                "distinct_count": F.col(f"distinct_{name}") if name in keys else None,
            }
            for name in CONTENT_COLUMNS
        )
    )


def summarise_numeric_columns(reports: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for sales and context columns."""
    stat_columns = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")
    return describe(reports, ("sale_amount", *CONTEXT_COLUMNS), QUARTILES).select(
        "column_name",
        "value_count",
        *(F.col(name).cast("double") for name in stat_columns),
    )


def estimated_entities(reports: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimate distinct IDs, pairs and keys with HyperLogLog++ (one scan, no large shuffle)."""
    hashes_df = reports.select(
        explode_records(
            {"entity": name, "value": F.when(~any_null(columns), F.xxhash64(*columns))}
            for name, columns in ENTITY_KEYS.items()
        )
    )
    all_entities_df = create_literal_df(
        reports.sparkSession, ({"entity": name} for name in ENTITY_KEYS)
    )
    return (
        union_by_name([hashes_df, all_entities_df])
        .groupBy("entity")
        .agg(
            F.count("value").alias("filled_rows"),
            F.approx_count_distinct("value", relative_error).alias("estimate"),
        )
    )
