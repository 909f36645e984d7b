"""Tests for upserting forms in arbitrary batches and for operational report parameters."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast import catalog as query_catalog
from shelfcast.operations import alerts, decisions, inventory, jobs
from shelfcast.operations.alerts import ALERT_ACTIONS
from shelfcast.operations.decisions import DECISIONS
from shelfcast.operations.inventory import INVENTORY
from shelfcast.session import materialize
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.delivery import read_source_table
from shelfcast.star.tables import load_dimensions
from tests.builders import (
    make_alert_form,
    make_dimensions,
    make_decision_form,
    make_source_df,
    make_inventory_form,
    june,
    minutes_past_noon,
    make_recommendations,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dict,
    column,
    collect_tuples,
)


@pytest.fixture(scope="module")
def catalog(spark):
    return make_dimensions(spark)


def run_form_validation(spark, table, forms):
    return table.check(
        make_source_df(spark, table.forms, forms), make_dimensions(spark)
    )


def records(spark, table, forms):
    return materialize(
        table.fold(table.as_records(run_form_validation(spark, table, forms)))
    )


def test_rejection_reason_is_first_failed_validation(spark):
    # Synthetic invalid values. Each form has its own validation error and all later ones.
    overrides_by_reason = {
        "date_required": {"dt": None},
        "date_invalid": {"dt": "2024-06-31"},
        "date_future": {"dt": "2024-06-21"},
        "id_required": {"product_id": None},
        "sales_not_number": {"sale_amount": "12 kg"},
        "sales_negative": {"sale_amount": "-0.001"},
        "status_invalid": {"stock_status": "in stock"},
        "discount_not_number": {"discount": "10%"},
        "discount_range": {"discount": "100.001"},
        "not_in_catalog": {"store_id": 9},
        None: {},
    }
    forms, cumulative_overrides = [], {}
    for submission_id, overrides in enumerate(reversed(overrides_by_reason.values())):
        cumulative_overrides |= overrides
        forms.append(make_inventory_form(submission_id, **cumulative_overrides))
    reasons = collect_dict(
        run_form_validation(spark, INVENTORY, forms), "submission_id", "reason"
    )
    assert reasons == dict(enumerate(reversed(overrides_by_reason)))


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        (INVENTORY, "inventory_update_upsert"),
        (DECISIONS, "decision_upsert"),
        (ALERT_ACTIONS, "alert_action_upsert"),
    ],
)
def test_upsert_is_independent_of_batch_order_and_overlap(
    spark, awkward, warehouse, table, statement
):
    forms_df = read_source_table(spark, awkward, table.forms)
    dimensions = load_dimensions(spark, awkward)
    record_keys = set()
    for batch_filter in (
        "submission_id % 3 = 2",
        "submission_id % 3 > 0",
        "submission_id % 3 < 2",
    ):
        stored_df = jobs.upsert_forms(
            table, forms_df.filter(batch_filter), dimensions, warehouse
        ).result
        previous_keys, record_keys = record_keys, set(
            collect_tuples(stored_df.select(table.id_column, *table.key))
        )
        assert previous_keys <= record_keys
    assert len({record_key[0] for record_key in record_keys}) == len(record_keys)

    expected_sql = (
        f"SELECT * EXCLUDE ({table.id_column}) FROM ({query_catalog.sql(statement)})"
    )
    excluded_columns = ["created_at"] if table is ALERT_ACTIONS else []
    assert_matches_sql(
        stored_df.drop(table.id_column, *excluded_columns), expected_sql, awkward
    )
    rejected_df = (
        table.check(forms_df, dimensions)
        .select(*forms_df.columns, "reason")
        .dropna(subset="reason")
    )
    assert_same_rows(
        collect_tuples(warehouse.read(jobs.quarantine_table_name(table))),
        set(collect_tuples(rejected_df)),
    )


def test_late_arriving_form_is_not_new_and_only_backdates_created_at(
    spark, catalog, warehouse
):
    def upsert(*forms):
        batch_df = make_source_df(spark, INVENTORY.forms, forms)
        outcome = jobs.upsert_forms(INVENTORY, batch_df, catalog, warehouse)
        return outcome.result, collect_dict(
            *outcome.reports.values(), "store_id", "is_new"
        )

    _, is_new = upsert(
        make_inventory_form(5, sale_amount="42"), make_inventory_form(6, store_id=2)
    )
    assert is_new == {0: True, 2: True}
    stored_df, is_new = upsert(
        make_inventory_form(1, sale_amount="1"), make_inventory_form(7, store_id=1)
    )
    assert is_new == {0: False, 1: True}
    record_df = stored_df.filter("store_id = 0").select(
        "sale_amount", "created_at", "updated_at"
    )
    assert collect_tuples(record_df) == [
        (42, minutes_past_noon(1), minutes_past_noon(5))
    ]


def test_every_record_of_a_large_batch_is_reported_as_new_or_updated(spark, warehouse):
    for start, stop in ((0, 30), (15, 45)):
        forms = [
            make_decision_form(start + store_id, store_id=store_id)
            for store_id in range(start, stop)
        ]
        batch_df = make_source_df(spark, DECISIONS.forms, forms)
        jobs.upsert_forms(DECISIONS, batch_df, make_dimensions(spark, 45), warehouse)
    report_df = warehouse.read("reports/replenishment_decisions_new_and_updated")
    assert collect_dict(report_df, "store_id", "is_new") == {
        store_id: store_id >= 30 for store_id in range(15, 45)
    }


def test_receipts_are_idempotent_and_not_written_for_failed_upserts(
    spark, catalog, warehouse
):
    def save(*forms, table=DECISIONS):
        batch_df = make_source_df(spark, table.forms, forms)
        receipts_df = jobs.save_with_receipts(
            table, batch_df, catalog, warehouse
        ).result
        return sorted(
            collect_tuples(
                receipts_df.select("submission_id", "is_new", "reason", "decision_id")
            )
        )

    initial_forms = (make_decision_form(1), make_decision_form(2, approved_qty=None))
    save(*initial_forms)
    failing_columns = {"decided_by": F.raise_error("disk full").cast("string")}
    failing_table = replace(
        DECISIONS, cleaned=lambda: DECISIONS.cleaned() | failing_columns
    )
    with pytest.raises(Exception, match="disk full"):
        save(make_decision_form(9), table=failing_table)
    assert save(
        *initial_forms, make_decision_form(3, submitted_at=minutes_past_noon(0))
    ) == [
        (1, True, None, 1),
        (2, False, "value_required", None),
        (3, False, None, 1),
    ]


def test_later_batch_overwrites_record_only_with_update_existing(
    spark, catalog, warehouse
):
    def merge(*forms):
        stored_df = jobs.merge_with_overwrite_check(
            make_source_df(spark, INVENTORY.forms, forms), catalog, warehouse
        ).result
        return collect_tuples(
            stored_df.select(
                "update_id", "sale_amount", "standing_submission_id", "created_at"
            )
        )

    created_at = minutes_past_noon(5)
    stale_form = make_inventory_form(1, update_existing=True)
    assert merge(make_inventory_form(5)) == [(5, 4, 5, created_at)]
    assert merge(make_inventory_form(6, sale_amount="6"), stale_form) == [
        (5, 4, 5, created_at)
    ]
    overwrite_form = make_inventory_form(7, sale_amount="7", update_existing=True)
    assert merge(overwrite_form, make_inventory_form(5)) == [(5, 7, 7, created_at)]
    assert collect_dict(
        warehouse.read(jobs.BLOCKED_FORMS), "submission_id", "reason"
    ) == {6: "duplicate"}


def test_one_alert_form_writes_one_row(spark, warehouse):
    for forms in (
        [make_alert_form(n, store_id=n) for n in range(30)],
        [make_alert_form(99)],
    ):
        batch_df = make_source_df(spark, ALERT_ACTIONS.forms, forms)
        stored_df = jobs.upsert_forms(
            ALERT_ACTIONS, batch_df, make_dimensions(spark, 30), warehouse
        ).result
    assert stored_df.count() == 30
    assert spark.read.parquet(warehouse.location(ALERT_ACTIONS.name)).count() == 1


def test_failed_merge_leaves_table_intact(spark, catalog, warehouse):
    first_df, second_df = (
        make_source_df(spark, DECISIONS.forms, [make_decision_form(submission_id)])
        for submission_id in (1, 2)
    )
    original_rows = collect_tuples(
        jobs.upsert_forms(DECISIONS, first_df, catalog, warehouse).result
    )
    failing_columns = {"decided_by": F.raise_error("disk full").cast("string")}
    failing_table = replace(
        DECISIONS, cleaned=lambda: DECISIONS.cleaned() | failing_columns
    )
    with pytest.raises(Exception, match="disk full"):
        jobs.upsert_forms(failing_table, second_df, catalog, warehouse)
    assert [
        row[: len(original_rows[0])]
        for row in collect_tuples(warehouse.read(DECISIONS.name))
    ] == original_rows


def test_overwrite_check_blocks_duplicates_of_batch_and_stored_records(spark):
    update_flags = {2: None, 3: False, 4: True, 5: False}
    forms = [
        make_inventory_form(submission_id, update_existing=flag)
        for submission_id, flag in update_flags.items()
    ]
    accepted_df = INVENTORY.accepted(run_form_validation(spark, INVENTORY, forms))

    def get_outcomes(stored_df):
        classified_df = inventory.classify_upserts(accepted_df, stored_df).orderBy(
            "submission_id"
        )
        return collect_tuples(classified_df.select("outcome", "standing_submission_id"))

    assert get_outcomes(None) == [
        ("inserted", 2),
        ("blocked", 2),
        ("updated", 4),
        ("blocked", 4),
    ]
    stored_df = records(spark, INVENTORY, [make_inventory_form(1)])
    assert get_outcomes(stored_df) == [
        ("blocked", 1),
        ("blocked", 1),
        ("updated", 4),
        ("blocked", 4),
    ]


@pytest.fixture(scope="module")
def decided(spark):
    forms = [
        make_decision_form(
            1, decision_date=june(10), approved_qty=1, notes='one, "two"\r\nthree'
        ),
        make_decision_form(2, decision_date=june(13), approved_qty=2, store_id=1),
        make_decision_form(
            3, approved_qty=3, product_id=2, decision_status=" rejected"
        ),
    ]
    return records(spark, DECISIONS, forms)


@pytest.mark.parametrize(
    ("options", "quantities"),
    [
        ({}, [0, 2]),
        ({"days": 0}, [0]),
        ({"days": None, "newest_first": False}, [1, 2, 0]),
        ({"days": 30, "store_id": 0, "product_id": 0, "status": "approved"}, [1]),
    ],
)
def test_decision_history_options(decided, catalog, options, quantities):
    history_df = decisions.history(decided, catalog, june(20), **options)
    assert collect_dict(history_df, "position", "final_qty") == dict(
        enumerate(quantities, start=1)
    )


def test_decision_history_round_trips_through_csv(spark, decided, catalog, warehouse):
    history_df = decisions.history(decided, catalog, june(20), days=None)
    (export_dir,) = jobs.export_decision_history(history_df, warehouse).exports.values()
    assert_same_rows(
        collect_tuples(read_csv(spark, export_dir, history_df.schema)),
        collect_tuples(history_df),
    )


@pytest.fixture(scope="module")
def alert_inputs(spark):
    forms = [
        make_alert_form(1, action_status="RESOLVED"),
        make_alert_form(2, action_status="acknowledged"),
        make_alert_form(3, product_id=1, action_status="RESOLVED"),
    ]
    return make_recommendations(spark), records(spark, ALERT_ACTIONS, forms)


@pytest.mark.parametrize(
    ("filters", "quantities"),
    [
        ({}, [7, 14, 21, 35]),
        ({"limit": 1}, [7, 21, 35]),
        ({"status": "Acknowledged", "priority": "urgent"}, [14, 21]),
        ({"status": "open", "priority": "NORMAL"}, [7]),
        ({"priority": "MONITOR", "store_id": 0, "product_id": 1}, [35]),
        ({"risk": "low"}, [63]),
    ],
)
def test_alert_filters(alert_inputs, filters, quantities):
    alerts_df = alerts.get_actionable_alerts(*alert_inputs, **filters)
    assert sorted(column(alerts_df, "recommended_reorder_qty")) == quantities


def test_open_alert_count_is_never_negative(alert_inputs):
    recommendations_df, actions_df = alert_inputs
    assert collect_tuples(
        alerts.summarise_alerts(recommendations_df.limit(0), actions_df)
    ) == [(0, 0, 0, 1, 1)]
