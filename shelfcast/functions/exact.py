"""Exact decimal arithmetic and rounding for published metrics.

A floating-point sum depends on the order in which partitions are merged, so a value on a rounding
boundary could differ between runs. These helpers keep values as decimals until they are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALES_SCALE_FACTOR = 10_000


def rounded(value: Column | str, scale: int) -> Column:
    """Round ``value`` half away from zero and cast it to double."""
    return F.round(value, scale).cast("double")


def as_decimal(column: str, scale: int) -> Column:
    """Recover the exact decimal value of a double previously rounded to ``scale`` places."""
    return F.col(column).cast(f"decimal({18 + scale},{scale})")


def as_wide_integer(value: Column) -> Column:
    """Cast ``value`` to an integer wide enough for the product of two row counts."""
    return value.cast("decimal(38,0)")


def to_scaled_sales(sales: Column) -> Column:
    """Scale four-decimal sales to an exact bigint, which sums much faster than a wide decimal."""
    return (sales * SALES_SCALE_FACTOR).cast("bigint")


def safe_divide(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` to 18 decimal places, or null if the count is 0.

    That is enough to round correctly to four places for counts up to 10^14.
    """
    return F.try_divide(amount.cast("decimal(34,14)"), count)


def percentage(part: Column, total_count: Column) -> Column:
    """Return ``100 * part / total_count`` to two decimal places, or null if the total is 0."""
    return rounded(safe_divide(part * 100, total_count), 2)


def ratio_half_even(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide ``as_wide_integer`` values, rounding half to even; null if the denominator is 0."""
    scaled = as_wide_integer(numerator) * 10 ** (scale + 1)
    remainder = F.try_mod(scaled, denominator)
    quotient = F.try_divide(scaled - remainder, denominator).cast("decimal(24,0)")
    # Append a sticky digit for any remainder so that a near tie isn't rounded as an exact tie.
    with_sticky_digit = quotient * 10 + F.signum(remainder).cast("int")
    return F.bround(with_sticky_digit, -2).cast("double") / 10 ** (scale + 2)


def total(column: Column | str, scale: int = 2) -> Column:
    """Return an aggregate expression for the rounded sum."""
    return rounded(F.sum(column), scale)


def mean(column: Column | str, scale: int) -> Column:
    """Return an aggregate expression for the rounded mean."""
    return rounded(safe_divide(F.sum(column), F.count(column)), scale)


def percent_matching(condition: Column | str) -> Column:
    """Return an aggregate for the percentage of rows matching ``condition``, to two decimals."""
    return percentage(F.count_if(condition), F.count("*"))


def correlation(left: str, right: str, scale: int = 4) -> Column:
    """Return an aggregate for Pearson's r; null if either column is constant or has no rows."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    std_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        both_vary, rounded(F.try_divide(F.covar_pop(left, right), std_product), scale)
    )
