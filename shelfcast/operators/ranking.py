"""Top-N selection, global row numbering and ranking without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.session import materialize

SortOrder = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALT_BUCKETS = 256


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based ``position`` as the first column.

    Each task emits only its local top ``n`` rows, so only those reach the single partition where
    the result is numbered.
    """
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return top_df.select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``position`` within the group.

    Spark applies the group limit before the shuffle when ``n`` is small. For larger ``n``, a salted
    first pass serves the same purpose, so no single task receives an entire skewed group.
    """

    def limit_per_group(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("position", position).filter(
            F.col("position") <= n
        )

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        )
    return limit_per_group(df, *group_cols)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("position")


def number_and_count_rows(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a 1-based row number in ``output_col``, and the total row count.

    Rows are range-partitioned, sorted in parallel and checkpointed so that retries cannot change
    the sampled range boundaries. Only one summary row per partition is collected to compute offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, first_id, partition_size in partition_stats:
        offsets[partition_id] = row_count + 1 - first_id
        row_count += partition_size
    row_number = F.col(output_col) + F.get(F.lit(offsets), "_range")
    return partitioned_df.withColumn(output_col, row_number).drop("_range"), row_count


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global SQL ``row_number``. ``order_by`` must not produce ties."""
    return number_and_count_rows(df, order_by, output_col)[0]


def with_rank(
    df: DataFrame, order_by: SortOrder, tie_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global SQL ``rank``: rows with equal ``tie_cols`` share their lowest row number.

    ``order_by`` must sort by ``tie_cols`` and then by a key, so a large tie can span partitions.
    """
    numbered_df = with_row_number(df, order_by, output_col)
    ranks_df = numbered_df.groupBy(*tie_cols).agg(F.min(output_col).alias(output_col))
    return lookup_join(numbered_df.drop(output_col), ranks_df, tie_cols)


def with_ntile(
    df: DataFrame, order_by: SortOrder, num_tiles: int, output_col: str
) -> DataFrame:
    """Add a global SQL ``ntile``: consecutive buckets numbered from 1, larger buckets first."""
    numbered_df, row_count = number_and_count_rows(df, order_by, output_col)
    tile_size, remainder = divmod(row_count, num_tiles)
    tile_ends = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    tile = sum(((F.col(output_col) > end).cast("int") for end in tile_ends), F.lit(1))
    return numbered_df.withColumn(output_col, tile)
