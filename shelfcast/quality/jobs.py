"""Data quality audit job for the stored star schema."""

from __future__ import annotations

from shelfcast.operators.checks import summarise_checks
from shelfcast.outcome import JobResult
from shelfcast.periods import HISTORY
from shelfcast.quality import fact_audits
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import FACTS, load_dimensions

BASELINE = "fact_quality_baseline"


def audit_star(warehouse: Warehouse, expected_days: int = HISTORY.days) -> JobResult:
    """Validate the stored fact table against its dimensions and save the check results."""
    facts_df = warehouse.read(FACTS)
    dimensions = load_dimensions(warehouse.spark, warehouse.root)
    check_results_df = warehouse.replace(
        BASELINE, fact_audits.run_baseline_checks(facts_df, dimensions)
    )
    coverage_df = fact_audits.compute_coverage(facts_df, expected_days)
    return JobResult(
        check_results_df,
        reports={
            "checks": summarise_checks(check_results_df),
            "pair coverage": fact_audits.summarise_coverage(coverage_df),
            "discounts": fact_audits.discounts(facts_df),
            "weather": fact_audits.audit_weather_ranges(facts_df),
        },
    ).filed_in(warehouse)
