"""Metrics from the two hourly arrays of a daily report, computed without exploding them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALES = "hours_sale"
STATUS = "hours_stock_status"
HOURS_PER_DAY = 24
DAYTIME_HOURS = range(6, 22)
IN_STOCK, OUT_OF_STOCK = 0, 1


def list_length(column: str) -> Column:
    """Return the array size, or -1 for a null array."""
    return F.coalesce(F.array_size(column), F.lit(-1))


def has_all_hours(column: str) -> Column:
    """Check whether the array has one element for each hour of the day."""
    return list_length(column) == HOURS_PER_DAY


def stockout_hours() -> Column:
    """Count the hours marked out of stock, returning 0 for a null array.

    Unlike ``filter`` with a lambda, ``array_remove`` stays inside whole-stage code generation.
    """
    other_hours = F.array_size(F.array_remove(STATUS, OUT_OF_STOCK))
    return F.coalesce(F.array_size(STATUS) - other_hours, F.lit(0))


def has_unknown_status() -> Column:
    """Check whether any non-null status is neither in stock nor out of stock."""
    out_of_range = (F.array_min(STATUS) < IN_STOCK) | (
        F.array_max(STATUS) > OUT_OF_STOCK
    )
    return F.coalesce(out_of_range, F.lit(False))


def has_unusable_status() -> Column:
    """Check whether any status is unknown or null."""
    invalid_statuses = F.array_remove(F.array_remove(STATUS, IN_STOCK), OUT_OF_STOCK)
    return F.coalesce(F.array_size(invalid_statuses) > 0, F.lit(False))


def daytime_status_sum() -> Column:
    """Sum the statuses from 06:00 to 22:00, which stores also report as a daily total."""
    return F.expr(
        " + ".join(f"coalesce(get({STATUS}, {hour}), 0L)" for hour in DAYTIME_HOURS)
    )


def finite_or_zero(amount: Column) -> Column:
    """Return ``amount``, or 0 if it is null, NaN or infinite."""
    return F.when(F.abs(amount) < float("inf"), amount).otherwise(0.0)


def hourly_sales_sum() -> Column:
    """Sum the day's hourly sales, rounded to the precision of ``sale_amount``.

    Complete, finite arrays are summed in generated code; others fall back to an interpreted lambda.
    """
    fast_sum = F.expr(
        " + ".join(f"get({SALES}, {hour})" for hour in range(HOURS_PER_DAY))
    )
    is_well_formed = has_all_hours(SALES) & (F.abs(fast_sum) < float("inf"))
    fallback_sum = F.aggregate(
        SALES, F.lit(0.0), lambda acc, sale: acc + finite_or_zero(sale)
    )
    return F.round(
        F.coalesce(F.when(is_well_formed, fast_sum), fallback_sum, F.lit(0.0)), 4
    )
