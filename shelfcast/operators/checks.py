"""Data quality checks that produce report rows or fail a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.operators.reshape import explode_records

PASS, FAIL, INFO = "PASS", "FAIL", "INFO"


class VerificationError(RuntimeError):
    """Raised when a job's output violates one of its guarantees."""


def verdict(passed: Column) -> Column:
    """Map a boolean column to PASS or FAIL; null maps to FAIL."""
    return F.when(passed, PASS).otherwise(FAIL)


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``."""
    return (
        rows.groupBy(*key).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def find_orphan_keys(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return ``key`` values that are null or missing from ``parent``, with their ``row_count``."""
    key_counts = rows.groupBy(key).agg(F.count("*").alias("row_count"))
    return key_counts.join(parent.select(key).distinct(), key, "left_anti")


def count_affected_rows(key_counts: DataFrame, output_col: str) -> DataFrame:
    """Sum the ``row_count`` from ``repeated_keys`` or ``find_orphan_keys`` into a single row."""
    return key_counts.agg(F.zeroifnull(F.sum("row_count")).alias(output_col))


def count_violations(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row with ``checked_rows`` and each rule's violation count, in a single pass."""
    counts = (
        F.count_if(is_violation).alias(name) for name, is_violation in rules.items()
    )
    return rows.agg(F.count("*").alias("checked_rows"), *counts)


def build_check_report(violations: DataFrame) -> DataFrame:
    """Unpivot a ``count_violations``-style row into one row per check with a PASS/FAIL status."""
    checks = explode_records(
        {
            "check_name": name,
            "checked_rows": F.col("checked_rows"),
            "violations": F.col(name),
        }
        for name in violations.columns
        if name != "checked_rows"
    )
    return violations.select(checks).withColumn(
        "status", verdict(F.col("violations") == 0)
    )


def summarise_checks(report: DataFrame) -> DataFrame:
    """Count the passed and failed checks in a report, excluding informational rows."""
    status = F.col("status")
    return report.agg(
        F.count_if(status == PASS).alias("passed"),
        F.count_if(status == FAIL).alias("failed"),
        F.count_if(status != INFO).alias("total_checks"),
    )


def require_no_violations(violations: DataFrame) -> None:
    """Raise ``VerificationError`` if a ``count_violations``-style row reports any violations."""
    counts = violations.first().asDict()
    failures = {
        name: count
        for name, count in counts.items()
        if name != "checked_rows" and count
    }
    if failures:
        raise VerificationError(f"Rows break these rules: {failures}")


def require_unique(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise ``VerificationError`` if there are duplicate keys."""
    require_no_violations(
        count_affected_rows(repeated_keys(rows, key), "duplicate_keys")
    )


class Checksum:
    """Row count and order-independent checksum of ``columns``, observed as ``rows`` are written.

    Write ``Checksum.rows``, or a DataFrame derived from it without another shuffle. The stored
    table can then be verified against the source without scanning the source again.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]) -> None:
        checksum = F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string")
        self._figures = (F.count("*").alias("rows"), checksum.alias("checksum"))
        self._source, self._observed = rows, Observation()
        self.rows = rows.observe(self._observed, *self._figures)

    def verify(self, stored: DataFrame) -> int:
        """Verify that ``stored`` matches the source's row count and checksum; return the count.

        Raises ``VerificationError`` on a mismatch.
        """
        actual = self._measure(stored)
        # Spark drops the observation from a plan that turns out empty.
        expected = self._observed.get if actual["rows"] else self._measure(self._source)
        if actual != expected:
            raise VerificationError(f"Stored {actual} instead of {expected}")
        return expected["rows"]

    def _measure(self, rows: DataFrame) -> dict:
        return rows.agg(*self._figures).first().asDict()
