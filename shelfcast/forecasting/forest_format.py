"""A trained forest represented as a table of nodes, which Spark saves, loads and summarises.

A forest trained on a large dataset has millions of nodes. As Spark ML objects, they would be
collected on the driver and copied to every task; scoring here broadcasts only 17 bytes per node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The driver collects the trees in batches of about this many nodes.
_NODES_PER_FETCH = 4_000_000
# Filtering out rows that have reached a leaf costs more than a few no-op traversal steps.
_STEPS_PER_PASS = 3


@dataclass(frozen=True)
class Forest:
    """Regression trees whose ``nodes`` use Spark ML's storage schema, so its forests load too."""

    nodes: DataFrame

    @classmethod
    def of(cls, trained_nodes: DataFrame) -> Forest:
        """Build a forest from ``train_trees`` output, renumbering nodes breadth-first from 0."""
        level_order = Window.partitionBy("tree").orderBy("node")
        is_split = F.isnotnull("feature")
        count = F.col("count")
        right_child = (2 * F.count("feature").over(level_order)).cast("int")
        mean = F.col("total") / count
        node_data = F.struct(
            (F.row_number().over(level_order) - 1).alias("id"),
            mean.alias("prediction"),
            F.greatest(F.col("squares") / count - mean * mean, F.lit(0.0)).alias(
                "impurity"
            ),
            F.array("count", "total", "squares").alias("impurityStats"),
            count.cast("bigint").alias("rawCount"),
            F.coalesce("gain", F.lit(-1.0)).alias("gain"),
            F.when(is_split, right_child - 1).otherwise(-1).alias("leftChild"),
            F.when(is_split, right_child).otherwise(-1).alias("rightChild"),
            F.struct(
                F.coalesce("feature", F.lit(-1)).alias("featureIndex"),
                F.array_compact(F.array("threshold")).alias(
                    "leftCategoriesOrThreshold"
                ),
                F.lit(-1).alias("numCategories"),
            ).alias("split"),
        )
        return cls(
            trained_nodes.select(
                F.col("tree").alias("treeID"), node_data.alias("nodeData")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        return cls(spark.read.parquet(f"{folder}/data"))

    def save(self, folder: str) -> None:
        self.nodes.write.parquet(f"{folder}/data")

    def importances(self) -> dict[int, float]:
        """Map each used feature's index to its mean share of a tree's squared-error reduction."""
        # Sum as decimals so the result doesn't depend on the order of addition.
        reduction = F.expr("nodeData.gain * nodeData.rawCount").cast("decimal(38,6)")
        reductions = (
            self.nodes.where("nodeData.leftChild >= 0")
            .groupBy("treeID", F.col("nodeData.split.featureIndex").alias("feature"))
            .agg(F.sum(reduction).alias("amount"))
            .toPandas()
            .astype({"amount": float})
            .sort_values(["treeID", "feature"])
        )
        shares = reductions.amount / reductions.groupby("treeID").amount.transform(
            "sum"
        )
        return (shares.groupby(reductions.feature).sum() / shares.sum()).to_dict()

    def prediction(self, *inputs: Column) -> Column:
        """Return a column with the mean prediction of all trees. ``inputs`` must be non-null."""
        broadcast_trees = self._trees

        def predict_batch(*columns):
            values = np.column_stack(columns)
            total = np.zeros(len(columns[0]))
            for features, node_values, children in broadcast_trees.value:
                active_rows = np.arange(len(total))
                node_by_row = np.zeros(len(total), np.intp)
                while len(active_rows):
                    node_ids = node_by_row.take(active_rows)
                    offsets = active_rows * len(columns)
                    for _ in range(_STEPS_PER_PASS):
                        goes_left = values.take(
                            offsets + features.take(node_ids)
                        ) <= node_values.take(node_ids)
                        node_ids = children.take(
                            node_ids + node_ids + goes_left
                        ).astype(np.intp)
                    node_by_row[active_rows] = node_ids
                    active_rows = active_rows.compress(features.take(node_ids) >= 0)
                total += node_values.take(node_by_row)
            return pd.Series(total / len(broadcast_trees.value))

        return F.pandas_udf(predict_batch, "double")(*inputs)

    @cached_property
    def _trees(self) -> Broadcast:
        """Broadcast each tree as per-node arrays: feature, threshold or leaf prediction, children.

        The right child comes first, and both child pointers of a leaf refer to the leaf itself.
        """
        flat_nodes = self.nodes.select("treeID", "nodeData.*").selectExpr(
            "treeID",
            "id",
            "tinyint(split.featureIndex)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), prediction)",
            "if(rightChild < 0, id, rightChild)",
            "if(leftChild < 0, id, leftChild)",
        )
        num_batches = flat_nodes.count() // _NODES_PER_FETCH + 1
        trees = {}
        for batch_id in range(num_batches):
            batch = (
                flat_nodes.where(F.col("treeID") % num_batches == batch_id)
                .toArrow()
                .to_pandas()
            )
            for tree_id, nodes in batch.groupby("treeID"):
                ordered = nodes.sort_values("id").drop(columns=["treeID", "id"])
                features, node_values, *children = (
                    ordered[name].to_numpy(copy=True) for name in ordered
                )
                trees[tree_id] = features, node_values, np.column_stack(children)
        return flat_nodes.sparkSession.sparkContext.broadcast(
            [trees[tree_id] for tree_id in sorted(trees)]
        )
