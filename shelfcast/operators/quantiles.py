"""Exact percentiles and moments from a distributed histogram."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.reshape import (
    create_literal_df,
    union_by_name,
    explode_records,
)
from shelfcast.operators.running import running_sum, with_running_aggregates

_VALUE_TYPE = "decimal(18,4)"


def describe(
    df: DataFrame, columns: Sequence[str], percentiles: Mapping[str, str]
) -> DataFrame:
    """Return summary statistics of the non-null values, one row per ``column_name``.

    Values are first rounded to four decimal places. The output has ``value_count``, ``mean_value``,
    ``std_value`` (sample), ``min_value`` and ``max_value``. Each entry in ``percentiles``, such as
    ``{"p99": "0.99"}``, adds the linearly interpolated percentile as an exact decimal and
    ``above_<name>``, the number of values greater than it.

    Spark's exact ``percentile`` collects all distinct values in one task. This function instead
    builds a histogram and computes its cumulative counts in parallel.
    """
    values_df = df.select(
        explode_records(
            {"column_name": name, "value": F.col(name).cast(_VALUE_TYPE)}
            for name in columns
        )
    )
    counts_df = (
        values_df.dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("weight"))
    )
    placeholders_df = create_literal_df(
        df.sparkSession, ({"column_name": name, "weight": 0} for name in columns)
    )
    value, weight = F.col("value"), F.col("weight")
    histogram_df = with_running_aggregates(
        union_by_name([counts_df, placeholders_df]),
        group=["column_name"],
        order=["value"],
        count=running_sum(weight),
        amount=running_sum(weight * value),
    )

    mean = F.try_divide(F.col("amount_overall").cast("double"), F.col("count_overall"))
    squared_deviations = F.sum(weight * F.pow(value - mean, 2))
    value_count = F.sum(weight)
    return histogram_df.groupBy("column_name").agg(
        value_count.alias("value_count"),
        F.max(mean).alias("mean_value"),
        F.sqrt(F.try_divide(squared_deviations, value_count - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *(
            expr
            for name, fraction in percentiles.items()
            for expr in _percentile(name, Decimal(fraction))
        ),
    )


def _percentile(name: str, fraction: Decimal) -> tuple[Column, Column]:
    position = (F.col("count_overall") - 1) * F.lit(fraction)
    index = F.floor(position)
    first_index = F.col("count_before")
    lower = F.max(F.when(first_index <= index, F.col("value")))
    upper = F.max(F.when(first_index <= index + 1, F.col("value")))
    upper_weight = F.max(position - index).cast("decimal(10,9)")
    count_above = F.sum(F.when(first_index > index, F.col("weight")).otherwise(0))
    return (lower + (upper - lower) * upper_weight).alias(name), count_above.alias(
        f"above_{name}"
    )
