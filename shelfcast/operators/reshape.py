"""Unpivot columns and combine small aggregates without joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_col`` that holds each source's key in ``dfs``."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def cross_join_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_by_name(summary_dfs)
    return union_df.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in union_df.columns)
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a ``select`` expression that emits one row per record, with its keys as column names."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter that
    references it. A generator acts as an optimization barrier, even if it yields a single row.
    """
    values = F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    return df.withColumn("_values", values).select(
        *df.columns, F.inline_outer("_values")
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small single-partition DataFrame of literals without using a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def rollup_by_scope(
    totals_df: DataFrame,
    scopes: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
) -> DataFrame:
    """Roll up an aggregate once per named list of grouping columns, labelled in ``scope``.

    Unlike with grouping sets, a scope with no grouping columns returns a row even for empty input.
    All scopes reuse the shuffle that produced ``totals_df``.
    """
    rollup_dfs = {
        name: totals_df.groupBy(*keys).agg(*measures) for name, keys in scopes.items()
    }
    return union_with_label(rollup_dfs, "scope")
