"""Tests for loading raw reports and for building and auditing the star schema."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.analysis.jobs import publish_daily_trend, load_daily_trend
from shelfcast.operators.checks import VerificationError
from shelfcast.periods import Period
from shelfcast.quality import fact_audits, grain, hourly_lists
from shelfcast.quality.jobs import audit_star
from shelfcast.sources.delivery import read_source_table
from shelfcast.sources.schemas import RAW_EVALUATION, RAW_HISTORY
from shelfcast.star import jobs
from shelfcast.star.facts import FACT_COLUMNS, build_fact_candidates
from shelfcast.star.queries import (
    raw_retail_load,
    raw_schema_comparison,
    warehouse_catalog_report,
)
from shelfcast.star.raw_load import load_raw
from shelfcast.star.tables import FACTS, PRODUCTS, REJECTED_REPORTS, STORES, load_facts
from tests.builders import (
    make_dimensions,
    write_source_tables,
    make_source_df,
    june,
    make_report,
)
from tests.support import (
    assert_same_rows,
    collect_dict,
    column,
    physical_plan,
    collect_tuples,
)

REPORTS = [
    make_report(1, sale_amount=1),
    make_report(2, sale_amount=2, out_for=3, hours_sale=None),
    make_report(2, sale_amount=2, out_for=3, hours_sale=None),
    make_report(9, sale_amount=9, precpt=None, discount=None),
    make_report(4, dt=june(19), city_id=7, first_category_id=5),
    make_report(3, dt=june(21), store_id=1, third_category_id=6),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    tables = {RAW_HISTORY: REPORTS, RAW_EVALUATION: [make_report(50, dt=june(26))]}
    return write_source_tables(tmp_path_factory.mktemp("delivery"), tables)


def test_raw_load_is_idempotent(spark, source, warehouse):
    periods = {"train": Period(june(19), june(21)), "eval": Period(june(26), june(27))}
    load_raw(source, warehouse)
    summary_df = load_raw(source, warehouse, periods).result
    trial_df = load_raw(source, warehouse, trial_rows=1).result.filter(
        "dataset = 'train'"
    )
    assert collect_tuples(trial_df.select("source_rows", "loaded_rows")) == [(6, 1)]
    assert column(warehouse.for_trials().read(RAW_HISTORY), "record_id") == [4]
    assert_same_rows(
        collect_tuples(
            summary_df.select(
                "dataset", "source_rows", "loaded_rows", "dates_ok", "status"
            )
        ),
        [("train", 6, 6, True, "FAIL"), ("eval", 1, 1, False, "PASS")],
    )
    source_df = read_source_table(spark, source, RAW_HISTORY)
    assert_same_rows(
        collect_tuples(warehouse.read(RAW_HISTORY)), collect_tuples(source_df)
    )


def test_raw_load_writes_nothing_if_a_file_is_missing(tmp_path, warehouse):
    with pytest.raises(FileNotFoundError, match=RAW_EVALUATION):
        load_raw(write_source_tables(tmp_path, {RAW_HISTORY: REPORTS}), warehouse)
    assert not Path(warehouse.root).exists()


def test_raw_load_reports_schema_mismatches(spark, tmp_path, warehouse):
    source_dir = write_source_tables(tmp_path, {RAW_HISTORY: REPORTS})
    renamed_df = make_source_df(spark, RAW_EVALUATION, REPORTS).withColumnRenamed(
        "precpt", "rain"
    )
    renamed_df.write.parquet(f"{source_dir}/{RAW_EVALUATION}.parquet")
    raw_retail_load(spark, source_dir, output=warehouse.root)
    unmatched_columns_df = warehouse.read("reports/columns_that_only_one_file_has")
    assert_same_rows(
        collect_tuples(unmatched_columns_df), [("train", "precpt"), ("eval", "rain")]
    )
    comparison_df = raw_schema_comparison(spark, source_dir).filter(
        "presence <> 'both' OR column_name = 'dt'"
    )
    assert_same_rows(
        collect_tuples(comparison_df),
        [
            ("dt", "both", 9, 9, "date", "date", False),
            ("precpt", "train_only", 17, None, "decimal(10,4)", None, False),
            ("rain", "eval_only", None, 17, None, "decimal(10,4)", False),
        ],
    )


def test_schema_comparison_matches_identical_schemas_and_raises_on_missing_file(
    spark, source, tmp_path
):
    assert column(raw_schema_comparison(spark, source), "columns_match") == [True] * 20
    with pytest.raises(FileNotFoundError):
        raw_schema_comparison(
            spark, write_source_tables(tmp_path, {RAW_HISTORY: REPORTS})
        )


def test_build_star_keeps_latest_complete_report_and_quarantines_incomplete(
    source, warehouse
):
    jobs.build_star(source, warehouse)
    assert column(jobs.build_star(source, warehouse, trial_rows=1).result, "dt") == [
        june(19)
    ]
    assert_same_rows(
        collect_tuples(
            warehouse.read(FACTS).select("dt", "sale_amount", "total_stockout_hours")
        ),
        [(june(19), 1, 0), (june(20), 2, 3), (june(21), 1, 0)],
    )
    assert collect_dict(warehouse.read(STORES), "store_id", "city_id") == {0: 7, 1: 0}
    assert collect_tuples(warehouse.read(PRODUCTS)) == [(0, 0, 5, 0, 0)]
    rejection_reasons = collect_dict(
        warehouse.read(REJECTED_REPORTS), "record_id", "reason"
    )
    assert rejection_reasons == {9: "missing discount, precpt"}
    assert collect_tuples(audit_star(warehouse).reports["checks"]) == [(10, 0, 10)]


def test_facts_with_duplicate_keys_are_not_published(source, warehouse, monkeypatch):
    monkeypatch.setattr(
        jobs, "standing_reports", lambda df: build_fact_candidates(df, "record_id")
    )
    with pytest.raises(VerificationError, match="duplicate_keys"):
        jobs.build_star(source, warehouse)
    assert not any(map(warehouse.has, (FACTS, STORES, PRODUCTS)))


def test_baseline_checks_detect_all_violation_types(spark):
    invalid_reports = [
        make_report(1, sale_amount=-1, discount=1.2, holiday_flag=2, activity_flag=3),
        make_report(2, hours_stock_status=[1] * 25),
        make_report(3, store_id=9, product_id=9),
    ]
    facts_df = build_fact_candidates(
        make_source_df(spark, RAW_HISTORY, invalid_reports)
    ).withColumns(
        {"stockout_flag": F.lit(False), "precpt": F.nullif(F.col("store_id"), F.lit(9))}
    )
    violations = collect_dict(
        fact_audits.run_baseline_checks(facts_df, make_dimensions(spark)),
        "check_name",
        "violations",
    )
    assert violations == dict.fromkeys(violations, 1) | {"duplicate_keys": 2}
    assert len(violations) == 10


def test_valid_reports_pass_grain_check_despite_null_keys(spark):
    reports_df = make_source_df(
        spark, RAW_HISTORY, [make_report(1), make_report(2, dt=None, city_id=5)]
    )
    assert collect_tuples(grain.build_grain_report(reports_df)) == [
        (2, 1, 1, 0, 0, 0, 0, 1, 1, 1, 1.0, "PASS")
    ]


def test_explode_by_hour_keeps_all_reports_and_flags_invalid_hours(spark):
    invalid_reports = [
        make_report(1, hours_sale=[0.5], hours_stock_status=[0, 1, 2]),
        make_report(2, hours_sale=None, hours_stock_status=[]),
        make_report(3, hours_stock_status=[0] * 21 + [1] * 4),
    ]
    hourly_df = hourly_lists.explode_by_hour(
        make_source_df(spark, RAW_HISTORY, invalid_reports)
    )
    rows = sorted(
        collect_tuples(
            hourly_df.select(
                "record_id", "hour_of_day", "sales", "stock_status", "finding"
            )
        )
    )
    assert rows[:3] == [
        (1, 0, 0.5, 0, None),
        (1, 1, None, 1, "missing_sales"),
        (1, 2, None, 2, "unknown_status"),
    ]
    assert [row[4] for row in rows[3:48]] == ["missing_status"] * 45
    findings = {hour: finding for _, hour, _, _, finding in rows[48:] if finding}
    assert findings == {21: "uncounted_stockout", 24: "surplus_entry"}


def test_catalog_report_describes_stored_tables(spark, source):
    catalog_df = warehouse_catalog_report(spark, source)
    assert_same_rows(
        collect_tuples(
            catalog_df.groupBy("table_name", "column_count", "row_count").agg(
                F.max("ordinal")
            )
        ),
        [
            (RAW_HISTORY, 20, 6, 20),
            (STORES, 2, 2, 2),
            (PRODUCTS, 5, 1, 5),
            (FACTS, 14, 3, 14),
        ],
    )
    fact_columns_df = catalog_df.filter(F.col("table_name") == FACTS).orderBy("ordinal")
    assert column(fact_columns_df, "column_name") == list(FACT_COLUMNS)


def test_stored_daily_trend_matches_computed_trend(source, warehouse):
    computed_df = load_daily_trend(source, warehouse)
    publish_daily_trend(source, warehouse)
    stored_df = load_daily_trend(source, warehouse)
    assert all(warehouse.root in path for path in stored_df.inputFiles())
    assert_same_rows(collect_tuples(stored_df), collect_tuples(computed_df))


def test_load_facts_shuffles_once_and_prunes_hourly_sales_column(spark, source):
    plan = physical_plan(load_facts(spark, source))
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan
    assert "hours_sale" not in plan and "PushedFilters: [IsNotNull(" in plan
