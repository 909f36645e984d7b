"""Optional filters for parameterised queries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_values(df: DataFrame, **filters: Any) -> DataFrame:
    """Filter each named column by a value or a collection of values; ``None`` skips the filter."""
    for name, value in filters.items():
        if value is not None:
            allowed_values = (
                list(value) if isinstance(value, (list, tuple, set)) else [value]
            )
            df = df.filter(F.col(name).isin(allowed_values))
    return df
