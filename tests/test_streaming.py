"""Verify that streams match batch results across file boundaries, duplicates, crashes and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast import catalog
from shelfcast.operations.inventory import INVENTORY
from shelfcast.operations.jobs import quarantine_table_name, upsert_forms
from shelfcast.operations.records import AUDIT_COLUMNS
from shelfcast.sources.schemas import INVENTORY_FORMS, RAW_EVALUATION, RAW_HISTORY
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.facts import FACT_COLUMNS
from shelfcast.star.tables import FACTS, REJECTED_REPORTS, load_dimensions
from shelfcast.streaming import forms, reports
from shelfcast.streaming.feed import FileStreamSource
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_dimensions,
    write_source_tables,
    make_source_df,
    make_inventory_form,
    june,
    make_report,
)
from tests.support import assert_matches_sql, column, run_sql, collect_tuples


@pytest.fixture
def feed(tmp_path):
    return FileStreamSource(
        str(tmp_path / "arriving"), str(tmp_path / "restart"), files_per_batch=1
    )


@pytest.fixture(scope="module")
def known(spark, awkward):
    return load_dimensions(spark, awkward)


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that injects a failure just before or after a job publishes a table."""

    def run(job, table, after_publishing):
        original_publish = Warehouse._publish

        def publish_with_failure(warehouse, name, *args):
            if name != table or after_publishing:
                original_publish(warehouse, name, *args)
            if name == table:
                raise OSError("made to crash")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, "_publish", publish_with_failure)
            job()

    return run


@pytest.fixture
def rough_ride(feed, crash):
    """Return a runner that streams edge-case data in three overlapping files, failing batch two once."""

    def run(job, sources, failing_table, after_publishing):
        tables = generate_edge_case_tables()

        def write_batch(start, step):
            write_source_tables(
                Path(feed.source), {name: tables[name][start::step] for name in sources}
            )

        write_batch(0, 2)
        job()
        write_batch(1, 2)
        crash(job, failing_table, after_publishing)
        write_batch(0, 3)
        return job()

    return run


def test_form_ingestion_matches_sql(rough_ride, feed, known, warehouse, awkward):
    stored_df = rough_ride(
        lambda: forms.ingest_forms(feed, known, warehouse),
        [INVENTORY_FORMS],
        INVENTORY.name,
        True,
    )
    records_df = stored_df.drop(INVENTORY.id_column, *AUDIT_COLUMNS)
    assert_matches_sql(records_df, catalog.sql("stream_inventory_intake"), awkward)
    validation_sql = catalog.sql("inventory_update_validation")
    assert_matches_sql(
        warehouse.read(quarantine_table_name(INVENTORY)).select(
            "submission_id", "reason"
        ),
        f"SELECT submission_id, reason FROM ({validation_sql}) WHERE NOT accepted",
        awkward,
    )


def test_inventory_totals_match_sql(rough_ride, feed, known, warehouse, awkward):
    totals_df = rough_ride(
        lambda: forms.maintain_inventory_totals(feed, known, warehouse),
        [INVENTORY_FORMS],
        forms.INVENTORY_SUBTOTALS,
        False,
    )
    statement = catalog.sql("stream_inventory_summary")
    assert_matches_sql(totals_df.drop("records_version"), statement, awkward)


def test_inventory_totals_start_at_zero_and_include_external_upserts(
    spark, feed, warehouse
):
    def refresh_totals():
        totals = forms.maintain_inventory_totals(
            feed, make_dimensions(spark), warehouse
        ).first()
        return totals.total_records, totals.total_sales_recorded

    Path(feed.source, f"{INVENTORY_FORMS}.parquet").mkdir(parents=True)
    assert refresh_totals() == (0, 0)
    batch_df = make_source_df(
        spark,
        INVENTORY_FORMS,
        [make_inventory_form(1, dt="2024-06-01", sale_amount="10")],
    )
    upsert_forms(INVENTORY, batch_df, make_dimensions(spark), warehouse)
    for submission_id in (2, 3):
        revision = make_inventory_form(submission_id, sale_amount=str(submission_id))
        write_source_tables(Path(feed.source), {INVENTORY_FORMS: [revision]})
    assert refresh_totals() == (2, 13)


def test_hourly_counts_match_sql(rough_ride, feed, known, warehouse, awkward):
    hourly_df = rough_ride(
        lambda: forms.count_forms_hourly(feed, known, warehouse),
        [INVENTORY_FORMS],
        forms.HOURLY_FORMS,
        False,
    )
    assert_matches_sql(hourly_df, catalog.sql("stream_inventory_hourly"), awkward)


def test_hourly_counts_match_sql_when_all_forms_arrive_within_watermark(
    rough_ride, feed, known, warehouse, awkward, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    hourly_df = rough_ride(
        lambda: forms.count_on_time_forms_hourly(feed, known, warehouse, "3 days"),
        [INVENTORY_FORMS],
        forms.HOURLY_ON_TIME_FORMS,
        True,
    )
    assert_matches_sql(hourly_df, catalog.sql("stream_inventory_hourly"), awkward)


def test_continuous_stream_processes_new_files_until_stopped(spark, feed, warehouse):
    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while warehouse.version(reports.CURRENT_RISK) < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    write_source_tables(
        Path(feed.source), {RAW_HISTORY: [make_report(1, sale_amount=0)]}
    )
    with ThreadPoolExecutor(1) as pool:
        continuous_feed = replace(feed, every="1 second")
        future = pool.submit(reports.track_stockout_risk, continuous_feed, warehouse)
        try:
            wait_for_version(1)
            correction_df = make_source_df(
                spark, RAW_HISTORY, [make_report(2, sale_amount=5)]
            ).coalesce(1)
            correction_df.write.parquet(
                f"{feed.source}/{RAW_HISTORY}.parquet", mode="append"
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert column(future.result(), "stockout_risk") == ["MEDIUM"]


def test_missing_source_path_raises(feed, warehouse):
    with pytest.raises(FileNotFoundError):
        reports.merge_reports(feed, warehouse)


def test_fact_merge_matches_sql(rough_ride, feed, warehouse, awkward):
    facts_df = rough_ride(
        lambda: reports.merge_reports(feed, warehouse),
        [RAW_HISTORY, RAW_EVALUATION],
        FACTS,
        True,
    )
    assert facts_df.columns == list(FACT_COLUMNS)
    facts_df = warehouse.read(FACTS, bookkeeping=True).withColumnRenamed(
        "_record_id", "record_id"
    )
    statement = catalog.sql("stream_fact_merge")
    assert_matches_sql(
        facts_df.select(run_sql(statement, awkward).column_names), statement, awkward
    )
    assert_matches_sql(
        warehouse.read(REJECTED_REPORTS).select("delivery", "record_id"),
        f"""SELECT DISTINCT (dataset = 'eval')::INT AS delivery, record_id
            FROM ({catalog.sql("raw_datasets")})
            ANTI JOIN ({catalog.sql("complete_reports")}) USING (dataset, record_id)""",
        awkward,
    )


def test_stockout_risk_matches_sql(rough_ride, feed, warehouse, awkward):
    risks_df = rough_ride(
        lambda: reports.track_stockout_risk(feed, warehouse),
        [RAW_HISTORY],
        reports.RECENT_FACTS,
        True,
    )
    assert_matches_sql(risks_df, catalog.sql("stream_stockout_risk"), awkward)
    assert warehouse.read(reports.RECENT_FACTS).count() == sum(
        column(risks_df, "window_rows")
    )


def test_single_report_writes_only_affected_store_product(spark, feed, warehouse):
    write_source_tables(
        Path(feed.source),
        {RAW_HISTORY: [make_report(n, store_id=n) for n in range(30)]},
    )
    reports.track_stockout_risk(feed, warehouse)
    write_source_tables(
        Path(feed.source), {RAW_HISTORY: [make_report(99, sale_amount=5)]}
    )
    assert reports.track_stockout_risk(feed, warehouse).count() == 30
    for table in (reports.RECENT_FACTS, reports.CURRENT_RISK):
        assert spark.read.parquet(warehouse.location(table)).count() == 1


@pytest.mark.parametrize("after_publishing", [False, True])
def test_risk_changes_are_logged_exactly_once(feed, warehouse, crash, after_publishing):
    def track_risk():
        return reports.track_stockout_risk(feed, warehouse)

    write_source_tables(
        Path(feed.source), {RAW_HISTORY: [make_report(5, sale_amount=0)]}
    )
    track_risk()
    write_source_tables(
        Path(feed.source), {RAW_HISTORY: [make_report(1, dt=june(2), sale_amount=2)]}
    )
    crash(track_risk, reports.CURRENT_RISK, after_publishing)
    write_source_tables(
        Path(feed.source), {RAW_HISTORY: [make_report(4, sale_amount=-9)]}
    )
    assert column(track_risk(), "rolling_7_mean") == [1.0]
    changes_df = warehouse.read(reports.RISK_CHANGES).orderBy("edition")
    transitions = collect_tuples(changes_df.select("previous_risk", "stockout_risk"))
    assert transitions == [(None, "LOW"), ("LOW", "MEDIUM")]
