"""Incremental warehouse merges that write only the day partitions or keys present in a batch.

A batch must have the target table's columns; the table is created on first use. ``combine_fn``
reduces the union of existing and incoming rows to the rows to keep. If duplicate rows don't affect
its output, replaying a batch is idempotent. A failed merge leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from shelfcast.operators.joins import filter_by_batch_keys
from shelfcast.sources.warehouse import Warehouse, collect_day_partitions

CombineFn = Callable[[DataFrame], DataFrame]


def merge_by_day(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    combine_fn: CombineFn,
    day: Column,
) -> DataFrame:
    """Rewrite and return the batch's day partitions. All versions of a row must share a day."""
    if warehouse.has(table):
        batch_df = warehouse.read(
            table, collect_day_partitions(batch_df, day)
        ).unionByName(batch_df)
    return warehouse.replace_days(table, combine_fn(batch_df), day)


def merge_by_key(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    combine_fn: CombineFn,
    key_columns: Sequence[str],
) -> DataFrame:
    """Upsert and return the merged rows for each key in the batch; existing files are unchanged."""
    if warehouse.has(table):
        batch_df = batch_df.unionByName(
            filter_by_batch_keys(warehouse.read(table), batch_df, key_columns)
        )
    return warehouse.upsert(table, combine_fn(batch_df), key_columns)
