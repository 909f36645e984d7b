"""Tests for random forest training: correctness against brute force and number of data passes."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from shelfcast.forecasting import forest, tree_nodes
from shelfcast.forecasting.forest_format import Forest
from shelfcast.forecasting.tree_nodes import Branch, Splitter
from tests.support import collect_tuples


@pytest.fixture
def rows(spark):
    return spark.range(3000, numPartitions=2).selectExpr(
        "array(double(id % 17), double(id % 5)) AS inputs",
        "double(id % 17 * (id % 5) + id % 7) AS target",
        "xxhash64(id) AS row_hash",
    )


def test_every_split_maximizes_variance_reduction():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 6, (400, 3))
    weights = rng.integers(1, 4, 400)
    targets = (bins[:, 0] * bins[:, 1] + rng.integers(0, 9, 400)).astype(float)
    splitter = Splitter(np.tile(np.arange(6) + 0.5, (3, 1)), 4, 20, 0.1)
    nodes = list(splitter.subtree(Branch((), 0, 1), bins, targets, weights))
    indices_by_node = {1: np.arange(400).repeat(weights)}
    for _, node, count, total, _, feature, threshold, gain in sorted(nodes):
        indices = indices_by_node.pop(node)
        values = targets[indices]
        split_masks = [
            column <= split_bin for column in bins[indices].T for split_bin in range(6)
        ]
        gains = [
            values.var()
            - sum(mask.mean() * values[mask].var() for mask in (left_mask, ~left_mask))
            for left_mask in split_masks
            if 20 <= left_mask.sum() <= len(indices) - 20
        ]
        assert (count, total) == (len(indices), values.sum())
        assert (feature is None) == (node >= 16 or max(gains, default=0) < 0.1)
        if feature is not None:
            assert gain == pytest.approx(max(gains))
            left_mask = bins[indices, feature] <= threshold
            indices_by_node |= {
                2 * node: indices[left_mask],
                2 * node + 1: indices[~left_mask],
            }
    assert len(nodes) > 10 and not indices_by_node


def test_small_branches_skip_histogram_passes_without_changing_trees(rows, monkeypatch):
    settings = forest.ForestSettings(trees=2, max_depth=5, min_leaf_rows=20)
    passes = []
    original_histograms = forest._histograms
    monkeypatch.setattr(
        forest,
        "_histograms",
        lambda *args: passes.append(1) or original_histograms(*args),
    )
    baseline_nodes = sorted(
        collect_tuples(forest.train_trees(rows, settings, 3000, 1.0))
    )
    assert len(passes) == 1 and len(baseline_nodes) > 60
    monkeypatch.setattr(forest, "_MOST_ROWS_PER_GROUP", 900)
    monkeypatch.setattr(forest, "_ROWS_PER_SHUFFLE", 3500)
    assert (
        sorted(
            collect_tuples(forest.train_trees(rows.repartition(3), settings, 3000, 1.0))
        )
        == baseline_nodes
    )
    assert len(passes) > 3


def test_loading_spark_ml_forest_preserves_predictions(spark, rows, tmp_path):
    rows = rows.withColumn("features", array_to_vector("inputs"))
    spark_ml_model = RandomForestRegressor(labelCol="target", numTrees=3).fit(rows)
    spark_ml_model.save(str(tmp_path / "model"))
    loaded_model = Forest.load(spark, str(tmp_path / "model"))
    prediction_col = loaded_model.prediction(F.col("inputs")[0], F.col("inputs")[1])
    expected, actual = zip(
        *spark_ml_model.transform(rows).select("prediction", prediction_col).collect()
    )
    assert actual == expected
    assert loaded_model.importances() == pytest.approx(
        dict(enumerate(spark_ml_model.featureImportances))
    )


def test_training_computes_each_input_row_once(spark, rows):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    settings = forest.ForestSettings(trees=1, max_depth=1)
    forest.train_trees(rows.mapInArrow(count_rows, rows.schema), settings, 3000, 1.0)
    assert row_counter.value == 3000


@pytest.mark.parametrize("size", [9, 700, 70_000])
def test_histograms_use_per_tree_bootstrap_samples(size):
    rng = np.random.default_rng(2)
    bin_counts = (30, 1, 4, 50, 2)
    seeds = (1, 2**63 + 77)
    edges = np.where(
        np.arange(50) < np.array(bin_counts)[:, None] - 1, np.arange(50) + 0.5, np.inf
    )
    columns = np.stack(
        [rng.integers(0, num_bins, size, np.uint8) for num_bins in bin_counts]
    )
    targets = rng.integers(-9, 99, size).astype(float)
    hashes = rng.integers(0, 2**64, size, np.uint64)
    histograms = Splitter(edges, 4, 20, 0.1).histograms(seeds, columns, targets, hashes)
    for seed, histogram in zip(seeds, histograms, strict=True):
        indices = np.arange(size).repeat(
            tree_nodes.compute_bootstrap_weights(seed, hashes)
        )
        expected_bin_stats = [
            np.bincount(column, None, num_bins)
            + 1j * np.bincount(column, targets[indices], num_bins)
            for column, num_bins in zip(columns[:, indices], bin_counts)
        ]
        assert list(histogram) == [
            *np.concatenate(expected_bin_stats),
            (targets[indices] ** 2).sum(),
        ]


def test_subtree_is_independent_of_node_batch_size(monkeypatch):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 20, (3000, 3))
    weights = rng.integers(0, 3, 3000)
    targets = (9 * bins.sum(axis=1) + rng.integers(0, 9, 3000)).astype(float)
    splitter = Splitter(np.tile(np.arange(20) + 0.5, (3, 1)), 20, 2, 0.1)
    batched_nodes = sorted(splitter.subtree(Branch((), 0, 1), bins, targets, weights))
    monkeypatch.setattr(tree_nodes, "_NODES_AT_ONCE", 1)
    assert (
        sorted(splitter.subtree(Branch((), 0, 1), bins, targets, weights))
        == batched_nodes
    )
    assert len(batched_nodes) > 1000


def test_rare_values_are_binned_with_nearest_frequent_value(spark):
    df = spark.range(4000, numPartitions=2).selectExpr(
        "array(double(if(id % 2 = 0, id % 4 * 2000, id))) AS inputs",
        "double(inputs[0] > 2000) AS target",
        "xxhash64(id) AS row_hash",
    )
    nodes_df = forest.train_trees(
        df, forest.ForestSettings(trees=1, bins=2), 4000, 0.25
    )
    nodes = collect_tuples(nodes_df.selectExpr("node", "threshold", "total / count"))
    root, *leaves = sorted(nodes)
    assert root[:2] == (1, 2000) and leaves == [(2, None, 0), (3, None, 1)]
