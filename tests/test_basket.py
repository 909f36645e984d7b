"""Tests for basket CSV ingestion, resumable loads and association rule parameters."""

from pathlib import Path

import pytest

from shelfcast.basket import (
    ingest,
    jobs,
    mining,
    rule_lists,
    summaries,
    tables,
    transactions,
)
from shelfcast.basket.queries import basket_core_transactions, basket_leaderboards
from shelfcast.sources import schemas
from shelfcast.sources.delivery import read_source_table
from tests.builders import make_source_df, make_df
from tests.support import assert_same_rows, collect_dict, column, collect_tuples

# Synthetic CSV files covering each type of data quality issue.
LINES_HEADER = "order_id,product_id,add_to_cart_order,reordered\n"
CSV_FILES = {
    schemas.DEPARTMENTS: "department_id,department\n1,produce\n",
    schemas.AISLES: 'aisle_id,aisle\n1,""\n2,two\n2,second\n',
    schemas.BASKET_PRODUCTS: (
        'product_id,product_name,aisle_id,department_id\n1," a,""b""\nc ",1,1\n2,NULL,1,1\n'
        "3,,1,1\n4,in a rejected aisle,2,1\n5,nowhere,1,9\n"
    ),
    schemas.ORDERS: (
        "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,"
        "days_since_prior_order\n1,1,prior,1,0,9,\n1,1,prior,1,0,9,\n2,1,train,2,9,9,7.0\n"
    ),
    schemas.PRIOR_LINES: f"{LINES_HEADER}1,1,1,0\n1,1,1,0\n1,2,2,5\n1,3,3,0\n7,1,1,0\n1,2,x,0\n",
    schemas.TRAIN_LINES: LINES_HEADER,
}


def write_files(data_dir: Path, files: dict[str, str]) -> str:
    for table, text in files.items():
        Path(ingest.csv_path(str(data_dir), table)).write_text(text)
    return str(data_dir)


@pytest.fixture(scope="module")
def baskets(spark):
    """Return a table lookup with ten orders: four of {a, b}, one of {a, c} and five of {c, d}."""
    order_items = ["ab"] * 4 + ["ac"] + ["cd"] * 5
    rows_by_table = {
        schemas.BASKET_PRODUCTS: [
            {"product_id": ord(n), "product_name": n} for n in "abcd"
        ],
        schemas.ORDERS: [
            {"order_id": order_id, "user_id": 1, "eval_set": "prior"}
            for order_id in range(10)
        ],
        schemas.PRIOR_LINES: [
            {"order_id": order_id, "product_id": ord(name)}
            for order_id, names in enumerate(order_items)
            for name in names
        ],
    }
    return {
        table: make_source_df(spark, table, rows)
        for table, rows in rows_by_table.items()
    }.get


def test_ingest_reconciles_row_counts_and_is_idempotent(tmp_path, warehouse):
    data_dir = write_files(tmp_path, CSV_FILES)
    ingest.ingest_csv(data_dir, warehouse)
    assert_same_rows(
        collect_tuples(ingest.ingest_csv(data_dir, warehouse).result),
        [
            (schemas.DEPARTMENTS, 1, 0, 0, 1, 7),
            (schemas.AISLES, 3, 0, 2, 1, 0),
            (schemas.BASKET_PRODUCTS, 5, 0, 3, 2, 13),
            (schemas.ORDERS, 3, 1, 0, 2, 10),
            (schemas.PRIOR_LINES, 6, 1, 3, 2, 0),
            (schemas.TRAIN_LINES, 0, 0, 0, 0, 0),
        ],
    )
    names = collect_dict(
        warehouse.read(schemas.BASKET_PRODUCTS), "product_id", "product_name"
    )
    assert names == {1: ' a,"b"\nc ', 2: "NULL"}

    def get_quarantine_reasons(table):
        return set(column(warehouse.read(f"quarantine/{table}"), "reason"))

    assert get_quarantine_reasons(schemas.AISLES) == {"conflicting_key"}
    assert get_quarantine_reasons(schemas.PRIOR_LINES) == {
        "malformed",
        "unknown_order_id",
        "unknown_product_id",
    }
    foreign_key_reasons = {"unknown_aisle_id", "unknown_department_id"}
    assert get_quarantine_reasons(schemas.BASKET_PRODUCTS) == {
        "missing_value",
        *foreign_key_reasons,
    }


def test_ingest_writes_nothing_if_a_file_is_missing(tmp_path, warehouse):
    available_files = {
        table: text for table, text in CSV_FILES.items() if table != schemas.TRAIN_LINES
    }
    with pytest.raises(FileNotFoundError, match=schemas.TRAIN_LINES):
        ingest.ingest_csv(write_files(tmp_path, available_files), warehouse)
    assert not Path(warehouse.root).exists()


def test_load_resumes_after_partial_and_failed_runs(spark, awkward, warehouse):
    lines_df = read_source_table(spark, awkward, schemas.PRIOR_LINES)
    partial_df = ingest.resume_lines(lines_df.limit(100), warehouse).result
    with pytest.raises(Exception, match="stopped"):
        ingest.resume_lines(
            lines_df.filter("assert_true(order_id < 99, 'stopped') IS NULL"), warehouse
        )
    resumed = ingest.resume_lines(lines_df, warehouse)
    assert_same_rows(collect_tuples(resumed.result), set(collect_tuples(lines_df)))
    assert set(partial_df.inputFiles()) < set(resumed.result.inputFiles())

    partial_count = partial_df.count()
    total_count = resumed.result.count()
    assert collect_tuples(resumed.reports["order lines"]) == [
        (partial_count, total_count - partial_count, total_count)
    ]
    rerun = ingest.resume_lines(lines_df, warehouse)
    assert collect_tuples(rerun.reports["order lines"]) == [
        (total_count, 0, total_count)
    ]


def test_audit_checks_expected_row_counts(spark, awkward, warehouse):
    expected_counts = {schemas.AISLES: 4, schemas.DEPARTMENTS: 21}
    audit = jobs.audit_baskets(
        tables.load_baskets(spark, awkward), warehouse, expected_counts
    )
    statuses = collect_dict(
        audit.result.filter("check_name = 'row_count'"), "subject", "status"
    )
    expected_statuses = {schemas.AISLES: "PASS", schemas.DEPARTMENTS: "FAIL"}
    assert statuses == dict.fromkeys(statuses, "INFO") | expected_statuses
    assert audit.reports["basket checks"].first().total_checks == 20


def test_rule_thresholds_are_inclusive_and_stored(baskets, warehouse):
    thresholds = mining.RuleThresholds(min_support=0.4, min_confidence=0.8, min_lift=2)
    rules_df = jobs.publish_rules(baskets, warehouse, thresholds).result
    assert_same_rows(
        collect_tuples(rules_df),
        [
            ("a", "b", 0.4, 0.8, 2.0, 0.2, 3.0, 10),
            ("b", "a", 0.4, 1.0, 2.0, 0.2, None, 10),
        ],
    )
    thresholds_df = warehouse.read(tables.RULES).select(
        "min_support", "min_confidence", "min_lift"
    )
    assert set(collect_tuples(thresholds_df)) == {(0.4, 0.8, 2.0)}
    assert column(
        rule_lists.get_top_associations(rules_df, "A"), "associated_product"
    ) == ["b"]


def test_negatively_associated_products_have_negative_leverage(baskets):
    rules_df = mining.rules(baskets, mining.RuleThresholds(0.1, 0.2, 0)).filter(
        "lift < 1"
    )
    assert collect_tuples(rules_df) == [("a", "c", 0.1, 0.2, 0.333333, -0.2, 0.5, 10)]


def test_counts_rule_violations(spark):
    schema = (
        "antecedent_product string, consequent_product string, "
        "support double, confidence double, lift double"
    )
    rules_df = make_df(
        spark, schema, [("a", "a", 1.1, None, 0.0), ("a", "b", 1.0, 0.0, 0.1)]
    )
    assert collect_tuples(mining.violations(rules_df)) == [(2, 1, 1, 1, 1)]


def test_best_seller_coverage_counts_each_order_once(spark, baskets):
    schema = "product_id long, product_name string, purchase_count long"
    products_df = make_df(spark, schema, [(1, "a", 9), (2, "b", 8), (3, "c", 8)])
    assert collect_tuples(
        transactions.compute_best_seller_coverage(baskets, products_df, 2)
    ) == [(10, 5, 50.0)]


def test_core_sample_and_leaderboards_respect_size_limits(spark, awkward):
    core_df = basket_core_transactions(spark, awkward, top_products=3, top_shoppers=2)
    assert len(set(column(core_df, "user_id"))) == 2
    assert len({name for items in column(core_df, "items") for name in items}) <= 3

    products_df = tables.load_behaviour(spark, awkward, ranked=True)
    frequent_products = [
        row for row in products_df.collect() if row.purchase_count >= 40
    ]
    top_reordered = sorted(
        frequent_products, key=lambda row: (-row.reorder_rate_pct, row.product_id)
    )[:3]
    leaderboards_df = basket_leaderboards(spark, awkward, count=3, min_purchases=40)
    actual = collect_dict(
        leaderboards_df.filter("board = 'reordered'"), "position", "product_id"
    )
    assert (
        actual
        == {rank: row.product_id for rank, row in enumerate(top_reordered, start=1)}
        != {}
    )
    top_departments_df = summaries.get_top_departments(
        summaries.department_signals(products_df)
    )
    rates = column(top_departments_df, "avg_reorder_rate")
    assert len(rates) == 2 and rates == sorted(rates, reverse=True)
