"""Tests for shuffles and recomputation in expensive query plans, including plans for writes."""

import re

import pytest

from shelfcast import catalog
from shelfcast.forecasting import jobs, model, saved
from shelfcast.forecasting.tables import load_test_set
from tests.support import physical_plan, recorded_plans


@pytest.fixture
def plans_of(spark, awkward):
    def capture_plans(query_name):
        with recorded_plans() as plans:
            plans.append(physical_plan(catalog.queries()[query_name](spark, awkward)))
        return plans

    return capture_plans


@pytest.fixture
def untrained(monkeypatch, warehouse):
    """Start without a cached session model and patch training to fit a single tree."""
    original_train = model.train
    single_tree_settings = model.ForestSettings(trees=1)
    monkeypatch.setattr(saved, "_kept_for", lambda *_: warehouse)
    monkeypatch.setattr(
        model, "train", lambda df, _: original_train(df, single_tree_settings)
    )


def test_raw_profile_does_not_shuffle_hourly_arrays(plans_of):
    (plan,) = plans_of("raw_dataset_profile")
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert any("sale_amount" in key for key in grouping_keys) and not any(
        "hours_" in key for key in grouping_keys
    )


def test_hourly_profile_compares_arrays_only_for_duplicate_keys(plans_of):
    duplicate_keys_plan, aggregation_plan = plans_of("hourly_stock_profile")
    assert "hours_sale" not in duplicate_keys_plan
    unique_branch, duplicate_branch = aggregation_plan.split("SortAggregate", 1)
    assert re.search("BroadcastHashJoin.*LeftAnti", unique_branch)
    assert "hashpartitioning(store_id#" in unique_branch
    assert re.search("BroadcastHashJoin.*LeftSemi", duplicate_branch)


def test_train_test_split_computes_features_once(plans_of):
    assert (
        sum("windowspecdefinition" in plan for plan in plans_of("train_test_split"))
        == 1
    )


def test_product_advice_does_not_collect_store_lists(plans_of):
    plans = plans_of("product_status_advice")
    assert len(plans) > 1 and not any("collect_" in plan for plan in plans)


def test_evaluation_computes_and_scores_test_set_once(spark, awkward, warehouse):
    test_df = load_test_set(spark, awkward)
    forest = model.train(test_df, model.ForestSettings(trees=1))
    with recorded_plans() as plans:
        jobs.evaluate_model(forest, test_df, warehouse)
    assert sum("windowspecdefinition" in plan for plan in plans) == 1


@pytest.mark.parametrize("name", ["demand_model_score", "demand_model_errors_by_risk"])
def test_training_and_scoring_compute_features_once(plans_of, untrained, name):
    assert sum("stddev_pop" in plan for plan in plans_of(name)) == 1


def test_next_day_replenishment_scans_history_once_and_limits_lookback(
    plans_of, untrained
):
    (scoring_plan,) = (
        plan for plan in plans_of("next_day_replenishment") if "mean_of_trees" in plan
    )
    assert (
        len(re.findall("FileScan.*record_id", scoring_plan)) == 1
        and "WindowGroupLimit" in scoring_plan
    )


def test_eval_week_scoring_scans_history_once_and_limits_lookback(plans_of, untrained):
    (scoring_plan,) = (
        plan for plan in plans_of("eval_week_scoring") if "mean_of_trees" in plan
    )
    assert (
        len(re.findall("FileScan.*record_id", scoring_plan)) == 1
        and "WindowGroupLimit" in scoring_plan
    )


def test_end_to_end_pipeline_scores_test_set_once(plans_of, untrained):
    assert (
        sum("mean_of_trees" in plan for plan in plans_of("replenishment_end_to_end"))
        == 1
    )
