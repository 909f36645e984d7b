"""Calendar expressions that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def iso_weekday(column: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(column) + 1


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


def days_since_previous(column: str, *partition_by: str) -> Column:
    """Return the days since the previous date in the window partition, given one date per row."""
    previous_date = F.lag(column).over(
        Window.partitionBy(*partition_by).orderBy(column)
    )
    return F.datediff(column, previous_date)
