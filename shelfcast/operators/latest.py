"""Deduplicate rows by keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Return each key's row with the highest ``version_col``, which must not be null.

    Rows with the same key and version must be exact duplicates. Each column gets its own
    ``max_by``, so Spark partially aggregates hot keys before the shuffle and prunes unused columns.
    """
    agg_exprs = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in key
    ]
    return df.groupBy(*key).agg(*agg_exprs)
