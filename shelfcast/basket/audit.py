"""Data quality checks on the raw basket tables, before deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.basket.layout import (
    PRIMARY_KEYS,
    LINE_TABLES,
    OPTIONAL_COLUMN,
    FOREIGN_KEYS,
    BasketTables,
)
from shelfcast.operators.checks import INFO, find_orphan_keys, verdict
from shelfcast.operators.reshape import union_by_name, explode_records
from shelfcast.sources.schemas import BASKET_PRODUCTS, ORDERS

_NULLABLE_COLUMNS = {
    BASKET_PRODUCTS: ("product_name", "aisle_id", "department_id"),
    ORDERS: (OPTIONAL_COLUMN,),
}
_VALID_RANGES = {
    ORDERS: {"order_dow": (0, 6)},
    **dict.fromkeys(LINE_TABLES, {"reordered": (0, 1)}),
}


def build_quality_report(
    baskets: BasketTables, expected_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one row per check and subject: row counts, duplicate keys, nulls, orphans and ranges.

    A row count is informational unless its table is listed in ``expected_rows``.
    """
    findings = [
        finding
        for table in PRIMARY_KEYS
        for finding in _audit_table(baskets, table, (expected_rows or {}).get(table))
    ]
    eval_set_counts = baskets(ORDERS).groupBy("eval_set").count()
    eval_set_finding = _build_finding(
        "eval_set", F.col("eval_set"), F.col("count"), INFO
    )
    return union_by_name(
        [*findings, eval_set_counts.select(explode_records([eval_set_finding]))]
    )


def _audit_table(
    baskets: BasketTables, table: str, expected_count: int | None
) -> Iterator[DataFrame]:
    df = baskets(table)
    violations = {
        ("nulls", name): F.isnull(name) for name in _NULLABLE_COLUMNS.get(table, ())
    }
    for name, (min_value, max_value) in _VALID_RANGES.get(table, {}).items():
        violations["out_of_range", name] = ~F.col(name).between(min_value, max_value)

    counts_per_key = df.groupBy(*PRIMARY_KEYS[table]).agg(
        F.count("*").alias("copies"),
        *(
            F.count_if(condition).alias("_".join(check))
            for check, condition in violations.items()
        ),
    )
    totals = counts_per_key.agg(
        F.count_if(F.col("copies") > 1).alias("repeated"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in counts_per_key.drop(*PRIMARY_KEYS[table]).columns
        ),
    )
    count_status = (
        INFO if expected_count is None else verdict(F.col("copies") == expected_count)
    )
    findings = [
        _build_finding("row_count", table, F.col("copies"), count_status),
        _build_finding("duplicate_keys", table, F.col("repeated")),
    ]
    for check, name in violations:
        status = INFO if name == OPTIONAL_COLUMN else None
        findings.append(
            _build_finding(check, f"{table}.{name}", F.col(f"{check}_{name}"), status)
        )
    yield totals.select(explode_records(findings))

    for name, parent_table in FOREIGN_KEYS.get(table, {}).items():
        orphans = find_orphan_keys(df, baskets(parent_table), name).agg(
            F.sum("row_count").alias("rows")
        )
        yield orphans.select(
            explode_records(
                [_build_finding("orphans", f"{table}.{name}", F.zeroifnull("rows"))]
            )
        )


def _build_finding(
    check_name: str,
    subject: Column | str,
    observed_count: Column,
    status: Column | str | None = None,
) -> dict[str, Any]:
    if status is None:
        status = verdict(observed_count == 0)
    return {
        "check_name": check_name,
        "subject": subject,
        "found": observed_count,
        "status": status,
    }
