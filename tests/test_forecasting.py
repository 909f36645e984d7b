"""Tests for feature engineering, the train/test split and demand model accuracy on held-out data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast import catalog
from shelfcast.forecasting import jobs, model, predictions, queries, tables
from shelfcast.forecasting.features import (
    TARGET,
    get_facts_with_lookback,
    feature_table,
)
from shelfcast.periods import Cutoffs
from shelfcast.replenishment.queries import next_day_replenishment
from shelfcast.sources.schemas import DAILY_KEY, RAW_HISTORY
from shelfcast.star.facts import build_daily_facts
from shelfcast.star.tables import load_facts, load_evaluation_facts
from tests.builders import make_source_df, june, make_report, make_df
from tests.support import assert_matches_sql, assert_same_rows, column, collect_tuples

SMALL_FOREST = model.ForestSettings(trees=4, min_leaf_rows=20)


def make_sales_series(spark, sales_by_day, **overrides):
    rows = [
        make_report(d, dt=june(d), sale_amount=sale, **overrides)
        for d, sale in sales_by_day.items()
    ]
    return build_daily_facts(make_source_df(spark, RAW_HISTORY, rows))


def read_exported_csv(export_dir):
    return pd.concat(map(pd.read_csv, Path(export_dir).glob("*.csv")))


def test_features_use_row_based_windows_without_future_leakage(spark):
    base_df = feature_table(make_sales_series(spark, {1: 1, 2: 3, 9: 5}))
    row = base_df.where(F.col("dt") == june(9)).first()
    assert (row.lag_1_sales, row.lag_3_sales, row.rolling_3_mean, row[TARGET]) == (
        3,
        None,
        3,
        None,
    )
    assert row.rolling_7_std == pytest.approx(np.std([1, 3, 5]))
    extended_df = feature_table(
        make_sales_series(spark, {1: 1, 2: 3, 9: 5, 10: 99})
    ).where(F.col("dt") <= june(9))
    assert_same_rows(
        collect_tuples(extended_df.drop(TARGET)), collect_tuples(base_df.drop(TARGET))
    )


def test_features_are_exported_in_key_order(spark, small, warehouse, many_partitions):
    outcome = jobs.publish_features(load_facts(spark, small), warehouse)
    files = sorted(Path(outcome.exports[tables.FEATURES]).glob("*.parquet"))
    keys = [
        key
        for path in files
        for key in collect_tuples(pq.read_table(path, columns=list(DAILY_KEY)))
    ]
    assert len(files) > 1 and keys == sorted(set(keys))
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "SNAPPY"
    assert outcome.reports["filled features"].first().row_count == len(keys)


def test_feature_job_parallelism_scales_with_input_size(
    spark, awkward, warehouse, monkeypatch
):
    conf_keys = (
        "files.maxPartitionBytes",
        "adaptive.coalescePartitions.initialPartitionNum",
    )

    def get_partition_conf():
        return [spark.conf.get(f"spark.sql.{key}", None) for key in conf_keys]

    def spy_replace(self, table, *args, **kwargs):
        conf_by_table[table] = get_partition_conf()
        return original_replace(self, table, *args, **kwargs)

    original_conf = get_partition_conf()
    conf_by_table = {}
    original_replace = type(warehouse).replace
    monkeypatch.setattr(type(warehouse), "replace", spy_replace)
    monkeypatch.setattr("shelfcast.sources.files.total_bytes", lambda *_: 80 << 20)
    jobs.publish_features(load_facts(spark, awkward), warehouse)
    assert (
        conf_by_table[tables.FEATURES] == [str(8 << 20), "20"]
        and get_partition_conf() == original_conf
    )


def test_split_follows_the_given_cutoffs(spark, warehouse):
    features_df = feature_table(
        make_sales_series(spark, dict.fromkeys(range(1, 8), 2), out_for=1)
    )
    outcome = jobs.publish_split(features_df, warehouse, Cutoffs(june(3), june(5)))
    assert collect_tuples(outcome.result) == [
        ("train", 3, june(1), june(3), 60.0),
        ("test", 2, june(4), june(5), 40.0),
    ]
    assert warehouse.read(tables.TRAINING_SET).columns == features_df.columns
    assert_same_rows(
        collect_tuples(outcome.reports["rows per risk"]),
        [("MEDIUM", 1, 2), ("HIGH", 1, 2)],
    )
    with pytest.raises(ValueError):
        Cutoffs(june(3), june(3))


def test_evaluation_week_extends_each_store_product_history(spark):
    history_df = make_sales_series(spark, {24: 1, 25: 2, 26: 77})
    eval_df = make_sales_series(spark, {25: 88, 26: 3, 27: 4}).union(
        make_sales_series(spark, {26: 5, 28: 6}, store_id=1)
    )
    extended_df = predictions.build_extended_features(history_df, eval_df)
    assert_same_rows(
        collect_tuples(
            extended_df.select("store_id", "dt", "lag_1_sales", TARGET, "new_pair")
        ),
        [
            (0, june(25), 1, 3, False),
            (0, june(26), 2, 4, False),
            (1, june(26), None, 6, True),
        ],
    )


def test_seven_row_lookback_reproduces_recent_features_despite_date_gaps(spark):
    days = (*range(1, 11), 14, *range(20, 30))
    facts_df = make_sales_series(spark, {day: day % 7 for day in days}).union(
        make_sales_series(spark, {21: 3}, store_id=1)
    )
    lookback_df = get_facts_with_lookback(facts_df, june(20))
    is_recent = F.col("dt") >= june(20)
    assert sorted(column(lookback_df.where(~is_recent), "dt")) == list(
        map(june, (*range(5, 11), 14))
    )
    assert_same_rows(
        collect_tuples(feature_table(lookback_df).where(is_recent)),
        collect_tuples(feature_table(facts_df).where(is_recent)),
    )


def test_undefined_metrics_are_null(spark):
    schema = f"{TARGET} double, predicted_sales double, sale_amount double, rolling_7_mean double"
    df = make_df(spark, schema, [(0.0, 1.0, 2.0, 3.0)] * 2)
    assert collect_tuples(predictions.compute_error_metrics(df)) == [
        (2, 1.0, 1.0, None, None, 2.0, 3.0)
    ]
    assert collect_tuples(predictions.compute_error_metrics(df.limit(0))) == [
        (0, *[None] * 6)
    ]


def test_training_is_deterministic_and_saved_model_preserves_predictions(
    spark, awkward, warehouse
):
    jobs.publish_split(tables.load_features(spark, awkward), warehouse)
    train_df = warehouse.read(tables.TRAINING_SET)
    test_df = warehouse.read(tables.TEST_SET)
    train_outcome = jobs.train_model(train_df, warehouse, SMALL_FOREST)
    loaded_model = tables.load_model(warehouse)
    publish_outcome = jobs.publish_predictions(loaded_model, test_df, warehouse)
    retrained_model = model.train(train_df.repartition(3), SMALL_FOREST)
    assert_same_rows(
        collect_tuples(predictions.predict_with_model(retrained_model, test_df)),
        collect_tuples(publish_outcome.result),
    )

    metrics_dir = jobs.evaluate_model(loaded_model, test_df, warehouse).exports[
        tables.METRICS
    ]
    assert list(read_exported_csv(metrics_dir).metric) == ["mae", "rmse", "r2", "mape"]
    assert set(
        read_exported_csv(train_outcome.exports[tables.IMPORTANCES]).feature
    ) == set(model.MODEL_FEATURES)
    assert (
        len(read_exported_csv(publish_outcome.exports[tables.PREDICTIONS]))
        == test_df.count()
    )
    with pytest.raises(ValueError, match="empty"):
        model.train(train_df.limit(0))


def test_explicit_model_path_skips_training(spark, awkward, warehouse, monkeypatch):
    with pytest.raises(FileNotFoundError):
        queries.demand_model_score(spark, awkward, model=warehouse.root)
    jobs.train_model(tables.load_test_set(spark, awkward), warehouse, SMALL_FOREST)
    monkeypatch.delattr(model, "train")
    assert (
        queries.demand_model_score(
            spark.newSession(), awkward, model=warehouse.root
        ).count()
        > 0
    )


def test_predicts_rare_high_volume_sales_accurately(spark):
    # Synthetic sales: 0.2% of the rows sell 30 units, 0.2% sell 12 and the rest up to 3.
    base_sales_expr = (
        "CASE id % 500 WHEN 0 THEN 30 WHEN 1 THEN 12 ELSE id % 3001 / 1000 END"
    )
    sales_exprs = (
        f"decimal({base_sales_expr}) + id % 97 / 1000 AS {name}"
        for name in (*model.SALES_FEATURES, TARGET)
    )
    constant_exprs = (f"0 AS {name}" for name in model.MODEL_FEATURES[7:])
    df = spark.range(150_000).selectExpr(
        *(f"id AS {name}" for name in DAILY_KEY), *sales_exprs, *constant_exprs
    )
    scored_df = model.predict(model.train(df, model.ForestSettings(trees=3)), df)
    assert column(scored_df.where("store_id < 2"), "predicted_sales") == pytest.approx(
        [30, 12], rel=0.02
    )


class TestFullForest:
    """Tests for the random forest with default settings, trained once on the medium dataset."""

    def test_recent_sales_dominate_feature_importance(self, spark, medium):
        importances_pdf = (
            queries.demand_model_train(spark, medium).toPandas().set_index("feature")
        )
        assert list(importances_pdf.importance_rank) == list(range(1, 20))
        assert (
            importances_pdf.importance.is_monotonic_decreasing
            and importances_pdf.importance.min() >= 0
        )
        assert importances_pdf.importance.sum() == pytest.approx(1)
        assert importances_pdf.importance[list(model.MODEL_FEATURES[:7])].sum() > 0.5

    def test_outperforms_both_baselines_on_test_set(self, spark, medium):
        scored_df = queries.demand_model_score(spark, medium)
        compared_columns = "store_id, product_id, dt, actual_sales, stockout_risk"
        expected_sql = f"SELECT {compared_columns} FROM ({catalog.sql('test_days')})"
        assert_matches_sql(scored_df.drop("predicted_sales"), expected_sql, medium)

        pairs = collect_tuples(scored_df.select("actual_sales", "predicted_sales"))
        actual, predicted = np.array(pairs, dtype=float).T
        error, has_sales = actual - predicted, actual != 0
        metrics = queries.demand_model_evaluate(spark, medium).first()
        assert metrics.test_rows == len(actual) >= 1000
        assert metrics.mae == pytest.approx(np.abs(error).mean())
        assert metrics.rmse == pytest.approx(np.sqrt((error**2).mean()))
        assert metrics.r2 == pytest.approx(1 - (error**2).mean() / actual.var())
        assert metrics.mape == pytest.approx(
            100 * np.abs(error[has_sales] / actual[has_sales]).mean()
        )
        assert (
            metrics.mae < metrics.average_mae < metrics.naive_mae and metrics.r2 > 0.5
        )

        errors_by_risk_pdf = queries.demand_model_errors_by_risk(
            spark, medium
        ).toPandas()
        assert np.average(
            errors_by_risk_pdf.mae, weights=errors_by_risk_pdf.test_rows
        ) == pytest.approx(metrics.mae)

    def test_outperforms_both_baselines_on_evaluation_week(self, spark, medium):
        scored_df = queries.eval_week_scoring(spark, medium)
        expected_sql = f"""
            WITH facts AS (
                FROM ({catalog.sql("complete_reports")})
                WHERE (dataset = 'eval') = (dt > DATE '2024-06-25')
                QUALIFY row_number() OVER (
                    PARTITION BY store_id, product_id, dt ORDER BY record_id DESC
                ) = 1
            )
            SELECT store_id, product_id, dt,
                   lead(sale_amount) OVER pair AS actual_sales,
                   sale_amount AS naive_sales,
                   min(dt) OVER pair > DATE '2024-06-25' AS new_pair
            FROM facts
            WINDOW pair AS (PARTITION BY store_id, product_id ORDER BY dt)
            QUALIFY dt >= DATE '2024-06-25' AND actual_sales IS NOT NULL
        """
        assert_matches_sql(scored_df.drop("predicted_sales"), expected_sql, medium)
        mae_gain_expr = "avg(abs(actual_sales - naive_sales) - abs(actual_sales - predicted_sales)) AS gain"
        assert column(scored_df.selectExpr(mae_gain_expr), "gain")[0] > 0
        features_df = predictions.build_extended_features(
            load_facts(spark, medium), load_evaluation_facts(spark, medium)
        )
        rolling_baseline_df = scored_df.join(features_df, list(DAILY_KEY)).withColumn(
            "naive_sales", F.col("rolling_7_mean")
        )
        assert column(rolling_baseline_df.selectExpr(mae_gain_expr), "gain")[0] > 0

    def test_next_day_replenishment_has_no_future_leakage(
        self, spark, medium, warehouse
    ):
        def run_replenishment(day):
            df = next_day_replenishment(
                spark, medium, closing_day=day, output=warehouse.root
            )
            return df.toPandas().set_index(["store_id", "product_id"])

        _ = run_replenishment(june(28))
        earlier_pdf = run_replenishment(june(28))
        latest_pdf = run_replenishment(june(32))
        scored_df = queries.eval_week_scoring(spark, medium).where(
            F.col("dt") == june(28)
        )
        for store_id, product_id, predicted_sales in collect_tuples(
            scored_df.select("store_id", "product_id", "predicted_sales")
        ):
            assert earlier_pdf.predicted_sales[store_id, product_id] == predicted_sales
        assert set(latest_pdf.forecast_date) == {
            june(33)
        } and not latest_pdf.isna().any(axis=None)
        assert latest_pdf.predicted_sales.corr(latest_pdf.rolling_7_mean) > 0.8
        assert latest_pdf.predicted_sales.sum() == pytest.approx(
            latest_pdf.rolling_7_mean.sum(), rel=0.25
        )
        assert warehouse.read("next_day_replenishment").count() == len(
            earlier_pdf
        ) + len(latest_pdf)
