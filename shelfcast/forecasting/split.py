"""Chronological train/test split. Testing only on later dates prevents data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.features import TARGET
from shelfcast.forecasting.risk import with_stockout_risk
from shelfcast.operators.reshape import cross_join_summaries, explode_records
from shelfcast.periods import CUTOFFS, Cutoffs


def select_training_rows(
    features_df: DataFrame, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Return rows with a non-null target, up to and including the training cutoff."""
    return features_df.filter(F.isnotnull(TARGET) & (F.col("dt") <= cutoffs.train_end))


def select_test_rows(features_df: DataFrame, cutoffs: Cutoffs = CUTOFFS) -> DataFrame:
    """Return test period rows with a non-null target, labelled with their stockout risk."""
    in_test_period = (F.col("dt") > cutoffs.train_end) & (
        F.col("dt") <= cutoffs.test_end
    )
    return with_stockout_risk(features_df.filter(F.isnotnull(TARGET) & in_test_period))


def summarize_split(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return one row per split with its row count, date range and percentage of rows."""
    splits = {"train": train_df, "test": test_df}
    stats = F.expr("struct(count(*) AS rows, min(dt) AS min, max(dt) AS max)")
    total_rows = F.col("train.rows") + F.col("test.rows")
    return cross_join_summaries(
        *(df.agg(stats.alias(name)) for name, df in splits.items())
    ).select(
        explode_records(
            {
                "split": name,
                "row_count": F.col(f"{name}.rows"),
                "min_dt": F.col(f"{name}.min"),
                "max_dt": F.col(f"{name}.max"),
                "share_pct": F.try_divide(100.0 * F.col(f"{name}.rows"), total_rows),
            }
            for name in splits
        )
    )
