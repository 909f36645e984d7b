"""Jobs that publish basket analysis results, overwriting the existing tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.basket import audit, behaviour, mining, rule_lists, summaries, tables
from shelfcast.basket.layout import PRIMARY_KEYS, BasketTables
from shelfcast.basket.mining import RuleThresholds
from shelfcast.basket.transactions import build_item_lookup
from shelfcast.operators.checks import require_no_violations, summarise_checks
from shelfcast.outcome import JobResult
from shelfcast.sources.warehouse import Warehouse


def audit_baskets(
    baskets: BasketTables,
    warehouse: Warehouse,
    expected_rows: Mapping[str, int] | None = None,
) -> JobResult:
    """Write the basket data quality report, checking counts against ``expected_rows`` if given."""
    # The report is only a few aggregate rows; writing a single file preserves their order.
    quality_report = audit.build_quality_report(baskets, expected_rows).coalesce(1)
    published_df = warehouse.replace(tables.QUALITY, quality_report)
    return JobResult(
        published_df, reports={"basket checks": summarise_checks(published_df)}
    ).filed_in(warehouse)


def publish_behaviour(baskets: BasketTables, warehouse: Warehouse) -> JobResult:
    """Write ranked product reorder metrics and report the product count per signal."""
    product_metrics = behaviour.with_popularity_rank(
        behaviour.compute_product_metrics(baskets)
    )
    published_df = warehouse.replace(
        tables.BEHAVIOUR, product_metrics, sources=[*PRIMARY_KEYS]
    )
    reports = {"products per signal": summaries.aggregate_by_signal(published_df)}
    return JobResult(published_df, reports).filed_in(warehouse)


def publish_department_signals(
    product_metrics: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Write each department's reorder signal, aggregated from ranked product metrics."""
    signals = summaries.department_signals(product_metrics)
    sources = [*PRIMARY_KEYS, tables.BEHAVIOUR]
    published_df = warehouse.replace(
        tables.DEPARTMENT_SIGNALS, signals, sources=sources
    )
    reports = {"leading departments": summaries.get_top_departments(published_df)}
    return JobResult(published_df, reports).filed_in(warehouse)


def publish_rules(
    baskets: BasketTables,
    warehouse: Warehouse,
    thresholds: RuleThresholds = RuleThresholds(),
) -> JobResult:
    """Mine, validate and write association rules, recording the thresholds as extra columns."""
    threshold_columns = {
        name: F.lit(float(value)) for name, value in asdict(thresholds).items()
    }
    published_df = warehouse.replace(
        tables.RULES,
        mining.rules(baskets, thresholds).withColumns(threshold_columns),
        lambda df: require_no_violations(mining.violations(df)),
        sources=[*PRIMARY_KEYS],
    )
    top_rules = rule_lists.strongest(published_df, count=15, min_lift=0)
    return JobResult(
        published_df.drop(*threshold_columns), reports={"strongest rules": top_rules}
    ).filed_in(warehouse)


def publish_affinity(
    rules: DataFrame, baskets: BasketTables, warehouse: Warehouse
) -> JobResult:
    """Write the top rules by support with product ids, for downstream lookups by id."""
    affinity = rule_lists.affinity(rules, build_item_lookup(baskets))
    return JobResult(
        warehouse.replace(
            tables.AFFINITY, affinity, sources=[*PRIMARY_KEYS, tables.RULES]
        )
    )
