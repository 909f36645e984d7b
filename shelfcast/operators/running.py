"""Running aggregates over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``; ``combine`` merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add ``<name>_before`` over a group's preceding rows and ``<name>_overall`` over all its rows.

    A plain window would sort each group in one task. Instead, the data is range-partitioned so that
    a skewed group spans several similarly sized partitions. A window runs within each partition and
    is combined with the group's totals from preceding partitions. Group columns must not be null.
    """
    partition_cols = [*group, "_range"]
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group)
    preceding_partitions = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    partial_aggs = []
    offset_exprs = []
    running_exprs = {}
    for name, measure in measures.items():
        before_col = f"{name}_before"
        partial_aggs.append(measure.aggregate(measure.value).alias(name))
        offset_exprs.append(
            measure.aggregate(F.col(name)).over(preceding_partitions).alias(before_col)
        )
        offset_exprs.append(
            measure.aggregate(F.col(name)).over(group_window).alias(f"{name}_overall")
        )
        local_agg = measure.aggregate(measure.value).over(preceding_rows)
        running_exprs[before_col] = measure.combine(F.col(before_col), local_agg)

    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*partial_aggs)
        .select(*partition_cols, *offset_exprs)
    )
    return (
        partitioned_df.join(offsets_df, partition_cols)
        .withColumns(running_exprs)
        .drop("_range")
    )
