"""Measure definitions shared by the analyses.

Facts are first reduced to five additive base aggregates. These can be rolled up to any coarser
grain, and every published measure is derived from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions import exact

_BASE_AGGREGATES = {
    "observations": "count(*)",
    "sales": "sum(sale_amount)",
    "total_stockout_hours": "sum(total_stockout_hours)",
    "stockout_observations": "count_if(stockout_flag)",
    "zero_sales_observations": "count_if(sale_amount = 0)",
}


def tally() -> list[Column]:
    """Return the expressions that compute the base aggregates from fact rows."""
    return [F.expr(sql_expr).alias(name) for name, sql_expr in _BASE_AGGREGATES.items()]


def build_rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up the base aggregates to a coarser grain."""
    return [F.sum(name).alias(name) for name in _BASE_AGGREGATES]


def mean_per_observation(aggregate_name: str) -> Column:
    """Return the exact mean per observation of a base aggregate."""
    return exact.safe_divide(F.col(aggregate_name), F.col("observations"))


def _percent_of_observations(aggregate_name: str) -> Column:
    return exact.percentage(F.col(aggregate_name), F.col("observations"))


_DERIVED_MEASURES: dict[str, Callable[[], Column]] = {
    "total_sales": lambda: exact.rounded("sales", 2),
    "avg_sales": lambda: exact.rounded(mean_per_observation("sales"), 4),
    "avg_stockout_hours": lambda: exact.rounded(
        mean_per_observation("total_stockout_hours"), 4
    ),
    "stockout_rate_pct": lambda: _percent_of_observations("stockout_observations"),
    "zero_sales_pct": lambda: _percent_of_observations("zero_sales_observations"),
}
# Reports expose avg_sales under several aliases.
_DERIVED_MEASURES |= dict.fromkeys(
    ("avg_sales_per_observation", "average_daily_sales", "avg_demand"),
    _DERIVED_MEASURES["avg_sales"],
)


def get_measure_columns(*names: str) -> list[Column]:
    """Derive the named measures from the base aggregates; other names are selected as is."""
    return [
        (
            _DERIVED_MEASURES[name]().alias(name)
            if name in _DERIVED_MEASURES
            else F.col(name)
        )
        for name in names
    ]
