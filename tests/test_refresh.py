"""Tests for incremental warehouse refresh from batch deliveries and streams."""

from pathlib import Path

import pytest

from shelfcast import catalog
from shelfcast.analysis.jobs import DAILY_TREND
from shelfcast.analysis.queries import daily_sales_trend, kpi_overall
from shelfcast.forecasting.tables import FEATURES, load_features
from shelfcast.plans import refresh
from shelfcast.plans.queries import warehouse_refresh
from shelfcast.quality.jobs import audit_star
from shelfcast.sources.schemas import RAW_EVALUATION, RAW_HISTORY
from shelfcast.star.tables import FACTS, PRODUCTS, STORES
from shelfcast.streaming.feed import FileStreamSource
from shelfcast.streaming.reports import merge_reports
from tests.awkward import generate_edge_case_tables
from tests.builders import write_source_tables, make_source_df, june, make_report
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dict,
    run_sql,
    collect_tuples,
)

STATEMENTS = {
    FACTS: catalog.sql("fact_daily_build"),
    STORES: f"SELECT store_id, city_id FROM ({catalog.sql('dim_store_build')})",
    PRODUCTS: catalog.sql("dim_product_build"),
    DAILY_TREND: catalog.sql("daily_sales_trend"),
    FEATURES: catalog.sql("feature_table_build"),
}
HISTORY = [
    make_report(1, dt=june(1)),
    make_report(2, dt=june(1), store_id=1),
    make_report(3, dt=june(2)),
]


def keyed(table, source_dir):
    def round_floats(row):
        return [
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        ]

    rows = run_sql(STATEMENTS[table], source_dir).to_pylist()
    return {
        tuple(row[name] for name in refresh.TABLE_KEYS[table]): round_floats(row)
        for row in rows
    }


def test_incremental_refresh_matches_full_load(spark, awkward, warehouse, tmp_path):
    tables = generate_edge_case_tables()
    new_reports = [
        row | {"record_id": row["record_id"] + 10**9} for row in tables[RAW_EVALUATION]
    ]
    combined_dir = write_source_tables(
        tmp_path / "together", {RAW_HISTORY: tables[RAW_HISTORY] + new_reports}
    )
    write_source_tables(Path(combined_dir), {RAW_EVALUATION: []})

    counts = collect_tuples(warehouse_refresh(spark, awkward, output=warehouse.root))
    expected = []
    for table, statement in STATEMENTS.items():
        assert_matches_sql(warehouse.read(table), statement, combined_dir)
        before, after = keyed(table, awkward), keyed(table, combined_dir)
        updated_count = sum(after[key] != row for key, row in before.items())
        expected.append(
            (table, len(before), len(after) - len(before), updated_count, len(after))
        )
    assert_same_rows(counts, expected)

    versions = list(map(warehouse.version, STATEMENTS))
    rerun_counts = collect_tuples(
        warehouse_refresh(spark, awkward, output=warehouse.root)
    )
    assert_same_rows(
        rerun_counts,
        [(table, row_count, 0, 0, row_count) for table, *_, row_count in expected],
    )
    assert list(map(warehouse.version, STATEMENTS)) == versions


def test_refresh_recovers_from_partial_failure(spark, warehouse, tmp_path, monkeypatch):
    refresh.load_warehouse(
        write_source_tables(tmp_path, {RAW_HISTORY: HISTORY}), warehouse
    )
    delivery_df = make_source_df(
        spark, RAW_EVALUATION, [make_report(1, dt=june(3), sale_amount=7)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "feature_table", lambda _: 1 / 0)
        refresh.ingest_delivery(delivery_df, warehouse)
    assert not warehouse.is_current(FEATURES)
    refresh.ingest_delivery(delivery_df, warehouse)
    targets = collect_dict(
        warehouse.read(FEATURES).filter("store_id = 0"), "dt", "target_next_day_sales"
    )
    assert targets == {june(1): 1, june(2): 7, june(3): None}


def test_streamed_reports_are_visible_downstream_without_partition_rewrites(
    spark, warehouse, tmp_path
):
    source_dir = write_source_tables(tmp_path / "arriving", {RAW_HISTORY: HISTORY})
    refresh.load_warehouse(source_dir, warehouse)
    files_before = set(warehouse.read(FACTS).inputFiles())
    late_report = make_report(1, dt=june(1), sale_amount=5)
    new_report = make_report(2, dt=june(3), store_id=8, product_id=9)
    write_source_tables(Path(source_dir), {RAW_EVALUATION: [late_report, new_report]})
    facts_df = merge_reports(
        FileStreamSource(source_dir, str(tmp_path / "restart")), warehouse
    )

    kpis = kpi_overall(spark, warehouse.root).first()
    assert (kpis.total_observations, kpis.total_days, kpis.total_sales) == (4, 3, 8)
    trend = collect_dict(daily_sales_trend(spark, warehouse.root), "dt", "total_sales")
    assert trend == {june(1): 6, june(2): 1, june(3): 1}
    assert load_features(spark, warehouse.root).count() == 4
    assert collect_tuples(audit_star(warehouse).reports["checks"]) == [(10, 0, 10)]
    assert files_before < set(facts_df.inputFiles())
    assert spark.read.parquet(*set(facts_df.inputFiles()) - files_before).count() == 2


def test_ingest_delivery_recomputes_only_affected_features(
    spark, warehouse, tmp_path, monkeypatch
):
    history = [
        make_report(day, dt=june(day), sale_amount=day)
        for day in range(1, 26)
        if day != 20
    ]
    new_reports = [
        make_report(100, dt=june(24), sale_amount=3),
        make_report(101, dt=june(27), sale_amount=9),
    ]
    refresh.load_warehouse(
        write_source_tables(tmp_path / "history", {RAW_HISTORY: history}), warehouse
    )
    build_features = refresh.feature_table
    input_counts = []
    monkeypatch.setattr(
        refresh,
        "feature_table",
        lambda facts_df: input_counts.append(facts_df.count())
        or build_features(facts_df),
    )
    refresh.ingest_delivery(
        make_source_df(spark, RAW_EVALUATION, new_reports), warehouse
    )
    assert max(input_counts) == 11
    combined_dir = write_source_tables(
        tmp_path / "together", {RAW_HISTORY: history + new_reports, RAW_EVALUATION: []}
    )
    assert_matches_sql(warehouse.read(FEATURES), STATEMENTS[FEATURES], combined_dir)
