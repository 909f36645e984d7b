"""End-to-end tests for resuming pipelines after a failure and running them from the CLI."""

import logging
import re
from pathlib import Path

import pytest

from shelfcast import catalog, cli, commands
from shelfcast.basket.layout import PRIMARY_KEYS
from shelfcast.forecasting import jobs as forecasting
from shelfcast.forecasting.model import ForestSettings
from shelfcast.forecasting.tables import (
    MODEL,
    PREDICTIONS,
    TRAINING_SET,
    load_predictions,
)
from shelfcast.outcome import JobResult
from shelfcast.plans.queries import basket_end_to_end, replenishment_end_to_end
from shelfcast.plans.refresh import load_warehouse
from shelfcast.plans.replenishment import run_replenishment
from shelfcast.plans.stages import Stage, run_stages
from shelfcast.replenishment import tables
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.tables import FACTS
from tests.builders import june
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dict,
    column,
    collect_tuples,
)


def test_stages_resume_after_failure_and_rerun_when_inputs_change(spark, warehouse):
    def run_pipeline(inputs, failing_stage=None):
        executed = []

        def run_stage(name):
            executed.append(name)
            if name == failing_stage:
                raise InterruptedError
            return JobResult(warehouse.replace(name, spark.range(1)))

        dependencies = {"a": [], "b": ["a"], "c": ["b"]}
        stages = {
            name: Stage(lambda name=name: run_stage(name), dependencies[name])
            for name in dependencies
        }
        try:
            run_stages(warehouse, "chain", inputs, stages, "c")
        except InterruptedError:
            executed.append("!")
        return "".join(executed)

    assert run_pipeline("monday", failing_stage="b") == "ab!"
    assert run_pipeline("monday") == "bc"
    assert run_pipeline("monday") == ""
    assert run_pipeline("tuesday", failing_stage="a") == "a!"
    assert run_pipeline("monday") == "abc"
    warehouse.replace("a", spark.range(2))
    assert run_pipeline("monday") == "bc"


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    """Build a warehouse by failing the replenishment pipeline after training, then resuming it."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    settings = ForestSettings(trees=4, min_leaf_rows=20)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(forecasting, "publish_predictions", lambda *_: 1 / 0)
        run_replenishment(awkward, warehouse, settings=settings)
    assert not warehouse.has(tables.RECOMMENDATIONS)
    resumed = run_replenishment(awkward, warehouse, settings=settings)
    assert "overall" in resumed.reports and "model errors" not in resumed.reports
    return warehouse


@pytest.fixture
def shell(spark, monkeypatch, capsys):
    """Yield a function that runs a CLI command on the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out

    yield run_command
    logging.getLogger("shelfcast").setLevel(logging.NOTSET)


def test_resumed_pipeline_skips_completed_stages_and_publishes_unique_keys(
    built, awkward
):
    assert built.version(FACTS) == built.version(MODEL) == 1
    published_df = built.read(tables.RECOMMENDATIONS)
    forecast_cols = (
        "predicted_sales",
        "recommended_reorder_qty",
        "replenishment_priority",
    )
    baseline_sql = catalog.sql("forecast_recommendations")
    query = f"SELECT * EXCLUDE ({', '.join(forecast_cols)}) FROM ({baseline_sql})"
    assert_matches_sql(published_df.drop(*forecast_cols), query, awkward)

    targets = column(built.read(TRAINING_SET), "target_next_day_sales")
    for risk, demand, quantity, priority in collect_tuples(
        published_df.select("stockout_risk", *forecast_cols)
    ):
        assert min(targets) <= demand <= max(targets)
        assert quantity == max(1, round(7 * demand))
        meets_threshold = demand >= {"HIGH": 1.5, "MEDIUM": 1, "LOW": 0}[risk]
        assert priority == (risk if meets_threshold else "LOW")


@pytest.mark.parametrize(
    "name",
    [
        tables.OVERALL_SUMMARY,
        tables.STORE_SUMMARY,
        tables.PRODUCT_SUMMARY,
        tables.CATEGORY_SUMMARY,
        tables.TOP_URGENT_REORDERS,
    ],
)
def test_warehouse_queries_match_published_model_outputs(spark, built, name):
    assert_same_rows(
        collect_tuples(catalog.queries()[name](spark, built.root)),
        collect_tuples(built.read(name)),
    )


def test_summaries_aggregate_model_recommendations(built):
    recommendations_pdf = built.read(tables.RECOMMENDATIONS).toPandas()
    for table, key in (
        (tables.STORE_SUMMARY, "store_id"),
        (tables.PRODUCT_SUMMARY, "product_id"),
    ):
        urgent_counts = (
            (recommendations_pdf.replenishment_priority == "HIGH")
            .groupby(recommendations_pdf[key])
            .sum()
        )
        expected_sales = recommendations_pdf.groupby(key).predicted_sales.sum()
        assert (
            collect_dict(built.read(table), key, "urgent_reorders")
            == urgent_counts.to_dict()
        )
        stored_sales = collect_dict(built.read(table), key, "predicted_sales")
        assert stored_sales == pytest.approx(expected_sales.to_dict(), abs=0.0051)


def test_lookups_filter_by_store_product_and_latest_day(spark, built):
    def run_query(name, **options):
        return catalog.queries()[name](spark, built.root, **options)

    for name, options, condition in (
        ("latest_risk_counts", {"store_id": 1}, "store_id = 1"),
        ("latest_risk_counts", {"day": june(1), "latest_only": True}, "true"),
        ("forecast_trends", {"product_id": 2}, "scope = 'product' AND entity_id = 2"),
        ("product_store_list", {"product_id": 2}, "product_id = 2"),
    ):
        actual = collect_tuples(run_query(name, **options))
        assert actual
        assert_same_rows(actual, collect_tuples(run_query(name).where(condition)))
    assert run_query("product_store_list", product_id=-1).isEmpty()


def test_basket_pipeline_excludes_quarantined_rows(spark, awkward, warehouse, tmp_path):
    rules_df = basket_end_to_end(spark, awkward, output=warehouse.root)
    for table in PRIMARY_KEYS:
        warehouse.read(table).write.parquet(
            str(tmp_path / "stored" / f"{table}.parquet")
        )
    query = f"""
        WITH ids AS (SELECT product_name, max(product_id) AS id FROM basket_products GROUP BY ALL)
        SELECT antecedent_product, consequent_product,
               a.id AS antecedent_product_id, c.id AS consequent_product_id,
               support, confidence, lift, n_transactions, department AS consequent_department,
               reorder_rate_pct AS consequent_reorder_rate_pct, dept_reorder_signal
        FROM ({catalog.sql("market_basket_rules")})
        JOIN ids AS a ON a.product_name = antecedent_product
        JOIN ids AS c ON c.product_name = consequent_product
        LEFT JOIN ({catalog.sql("product_reorder_behavior")}) ON product_id = c.id
        LEFT JOIN ({catalog.sql("department_signals")}) USING (department)
    """
    assert_matches_sql(rules_df, query, tmp_path / "stored")
    assert (
        not rules_df.isEmpty()
        and not warehouse.read("quarantine/basket_products").isEmpty()
    )
    assert_same_rows(
        collect_tuples(basket_end_to_end(spark, awkward, output=warehouse.root)),
        collect_tuples(rules_df),
    )
    assert warehouse.version("market_basket_rules") == 1


def test_end_to_end_query_publishes_to_output_path(spark, small, warehouse):
    published_df = replenishment_end_to_end(spark, small, output=warehouse.root)
    assert (
        published_df.dropna().count()
        == warehouse.read(tables.RECOMMENDATIONS).count()
        > 0
    )
    assert_same_rows(
        collect_tuples(replenishment_end_to_end(spark, small, output=warehouse.root)),
        collect_tuples(published_df),
    )
    assert warehouse.version(MODEL) == 1


def test_training_scoring_and_refreshing_as_separate_runs(
    spark, shell, warehouse, awkward
):
    def run_job(command: str) -> str:
        return shell(f"{command} --warehouse {warehouse.root}")

    load_warehouse(awkward, warehouse)
    assert "importance" in run_job(
        "train --trees 2 --min-gain 0.02 --test-end 2024-06-21"
    )
    assert "naive_mae" in run_job("evaluate")
    assert "Exported demand_predictions" in run_job("score")
    assert "inserted_rows" in run_job(f"refresh --source {awkward}")
    assert "2024-06-26" in run_job("next-day --closing-day 2024-06-25")
    assert not warehouse.is_current(PREDICTIONS)
    refreshed_df = load_predictions(spark, warehouse.root)
    assert dict(refreshed_df.dtypes)["predicted_sales"] == "double"
    assert max(column(refreshed_df, "dt")) == june(21)


def test_cli_runs_daily_jobs(shell, built, awkward, awkward_csv, tmp_path):
    def run_job(command: str) -> str:
        return shell(f"{command} --warehouse {built.root}")

    assert "negative_sales" in run_job("audit")
    assert "Errors of known and new pairs" in run_job(f"score-week --source {awkward}")
    assert "prepared" in run_job("alert --run-date 2024-06-25")
    assert "Strongest rules" in run_job(
        f"baskets --source {awkward_csv} --min-lift 1.2"
    )
    assert min(column(built.read("market_basket_rules"), "lift")) >= 1.2
    assert "Riskiest products" in run_job("insights")
    assert "Exported basket_rules" in run_job("extracts")
    assert "new and updated" in run_job(
        f"merge-forms --kind decisions --source {awkward}"
    )
    assert "action_status" in run_job(
        f"stream --job alerts --source {awkward} --restart {tmp_path}"
    )
    assert "Outcomes" in run_job(f"answer --source {awkward}")
    assert built.read(commands.ANSWERS).count() == 900


def test_cli_runs_load_jobs(shell, warehouse, awkward, awkward_csv):
    warehouse_arg = f"--warehouse {warehouse.root}"
    assert "loaded_rows" in shell(f"load --source {awkward} {warehouse_arg}")
    shell(f"star --source {warehouse.root} --trial-rows 10 {warehouse_arg}")
    assert warehouse.for_trials().read(FACTS).count() == 10 and not warehouse.has(FACTS)
    stdout = shell(
        f"show --table trial/dim_store --order-by store_id --descending --rows 1 {warehouse_arg}"
    )
    assert "|       3|" in stdout
    assert "stored_now" in shell(f"resume-lines --source {awkward_csv} {warehouse_arg}")


def test_cli_query_accepts_options_and_writes_output(spark, shell, built, tmp_path):
    options = "--risks LOW --orders predicted_sales --day 2024-06-20 --limit 3"
    shell(
        f"query recommendation_search --data {built.root} {options} --parquet {tmp_path}/found"
    )
    actual_df = spark.read.parquet(f"{tmp_path}/found").select(
        "position", "stockout_risk"
    )
    assert_same_rows(collect_tuples(actual_df), [(1, "LOW"), (2, "LOW"), (3, "LOW")])
    shell(f"query pair_demand_outlook --data {built.root} --csv {tmp_path}/outlook")
    assert list(Path(tmp_path, "outlook").glob("*.csv"))
    assert "total_observations" in shell(f"query kpi_overall --data {built.root}")


def test_cli_query_logs_job_reports(shell, awkward, caplog):
    stdout = shell(
        f"query basket_quality_report --data {awkward} --expected-rows basket_aisles=5"
    )
    assert re.search(r"row_count\| +basket_aisles\| +4\| +FAIL", stdout)
    assert re.search(
        r"Basket checks\s+passed +failed +total_checks\s+\d+ +\d+ +19", caplog.text
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in catalog.queries())
