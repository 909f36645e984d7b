"""Train a random forest regressor from histograms that Spark aggregates over all rows.

Spark ML's trainer caches a weight and a node per row and tree, and visits each of them in every
pass. This trainer caches each row as one byte per feature and derives its bootstrap weights from
its hash. Each pass computes a histogram only for the smaller child of a split, and subtracts it
from the parent's to get the sibling's. The many small branches need no further passes: their rows
are shuffled once, and each group's subtrees are trained locally. Trees mostly have the same upper
splits, so branches with the same path share one copy of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.forecasting.tree_nodes import (
    Branch,
    Splitter,
    compute_bootstrap_weights,
    partition_rows_by_path,
)
from shelfcast.session import releasing_shuffles, materialize_parquet

# A node's children have IDs ``2 * node`` and ``2 * node + 1``. Leaves have a null ``feature``.
_NODE_TYPE = pa.struct(
    [
        ("tree", pa.int32()),
        ("node", pa.int64()),
        *((name, pa.float64()) for name in ("count", "total", "squares")),
        ("feature", pa.int32()),
        *((name, pa.float64()) for name in ("threshold", "gain")),
    ]
)
_BLOCK_SCHEMA = "bins binary, targets binary, hashes binary"
# These limits bound task memory and shuffle size. They don't affect the trained trees.
_BRANCHES_PER_PASS = 1024
_MIN_ROWS_PER_GROUP = 20_000
_MOST_ROWS_PER_GROUP = 1_000_000
_GROUPS_PER_TREE = 128
_ROWS_PER_SHUFFLE = 200_000_000
_BRANCHES_PER_GROUP = 12
_ROWS_PER_TASK = 1_000_000
_DRAWS_PER_TASK = 4_000_000
_BLOCKS_PER_BATCH = 128
_MAX_SUPPORTED_DEPTH = 30


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A node is split only if that lowers its variance by ``min_gain`` times the variance of all
    targets. Trees therefore stop early for the many slow sellers, where a split would only fit
    noise, and grow deep for the few fast sellers, where more rows produce larger trees.
    """

    trees: int = 100
    max_depth: int = 20
    seed: int = 42
    min_gain: float = 0.0025
    min_leaf_rows: int = 100
    bins: int = 96

    def __post_init__(self) -> None:
        too_small = (
            min(self.trees, self.min_leaf_rows, self.bins - 1) < 1 or self.min_gain < 0
        )
        if too_small or not 0 <= self.max_depth <= _MAX_SUPPORTED_DEPTH:
            raise ValueError(f"No forest can be grown with {self}")


def train_trees(
    rows: DataFrame, settings: ForestSettings, size: int, variance: float
) -> DataFrame:
    """Train all trees and return their nodes.

    ``rows`` must have ``inputs`` (doubles), ``target`` and a 64-bit ``row_hash``. ``size`` is the
    row count and ``variance`` is the target variance. If the targets are integers, their sums are
    exact, and the trees don't depend on how the rows are partitioned or ordered.
    """
    edges, blocks = _build_binned_blocks(
        rows, settings.bins, _choose_task_count(rows, size / _ROWS_PER_TASK)
    )
    try:
        min_gain = settings.min_gain * variance
        splitter = Splitter(edges, settings.max_depth, settings.min_leaf_rows, min_gain)
        nodes, small_branches = _split_large_branches(blocks, splitter, settings, size)
        upper_nodes = pa.Table.from_struct_array(pa.array(nodes, _NODE_TYPE))
        with releasing_shuffles(rows.sparkSession):
            subtrees = [
                materialize_parquet(_train_subtrees(blocks, splitter, batch))
                for batch in _batch_branches_for_shuffle(small_branches)
            ]
        return reduce(
            DataFrame.unionByName,
            subtrees,
            rows.sparkSession.createDataFrame(upper_nodes),
        )
    finally:
        blocks.unpersist()


def _split_large_branches(
    blocks: DataFrame, splitter: Splitter, settings: ForestSettings, size: int
) -> tuple[list[tuple], dict[Branch, float]]:
    """Return the upper nodes of all trees and the row count of each small branch left to split."""
    rng = Random(settings.seed)
    nodes = []
    small_branches = {}
    max_group_rows = min(
        max(size // _GROUPS_PER_TREE, _MIN_ROWS_PER_GROUP), _MOST_ROWS_PER_GROUP
    )

    def make_root_entry(tree_id: int) -> tuple:
        return Branch((), tree_id, rng.getrandbits(64) | 1), None, None

    # Entries are (branch, larger sibling, parent histogram); the last two are None for a root.
    pending = list(map(make_root_entry, range(settings.trees)))
    while pending:
        pending, batch = pending[:-_BRANCHES_PER_PASS], sorted(
            pending[-_BRANCHES_PER_PASS:]
        )
        histograms = _histograms(blocks, splitter, [branch for branch, _, _ in batch])
        for (smaller, larger, parent_hist), smaller_hist in zip(batch, histograms):
            if not (larger or smaller_hist.any()):
                # A bootstrap sample of very few rows can be empty, so resample.
                pending.append(make_root_entry(smaller.tree))
                continue
            siblings = [
                (smaller, smaller_hist.copy()),
                *([(larger, parent_hist - smaller_hist)] if larger else []),
            ]
            for branch, histogram in siblings:
                node, children = splitter.split(branch, histogram)
                _, _, row_count, *_ = node
                if children and row_count <= max_group_rows:
                    small_branches[branch] = row_count
                    continue
                nodes.append(node)
                if children:
                    pending.append((*children, histogram))
    return nodes, small_branches


def _batch_branches_for_shuffle(
    row_counts: dict[Branch, float],
) -> Iterable[dict[Branch, float]]:
    """Sort the branches and split them into batches with a bounded total row count."""
    batches, cumulative_rows = {}, 0
    for branch in sorted(row_counts):
        batches.setdefault(cumulative_rows // _ROWS_PER_SHUFFLE, {})[branch] = (
            row_counts[branch]
        )
        cumulative_rows += row_counts[branch]
    return batches.values()


def _choose_task_count(rows: DataFrame, min_tasks: float) -> int:
    """Round ``min_tasks`` up to a multiple of the core count, so the last wave uses all cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(ceil(min_tasks / cores), 1)


def _encode_blocks(rows: DataFrame) -> DataFrame:
    """Pack each Arrow batch into one block, dictionary-encoding each feature against ``values``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = batch["inputs"].flatten().to_numpy().reshape(len(batch), -1)
            encoded = [
                pa.array(column).dictionary_encode() for column in inputs.T.copy()
            ]
            codes = np.stack([column.indices.to_numpy() for column in encoded])
            block = {
                "values": [column.dictionary.to_numpy() for column in encoded],
                "counts": list(map(np.bincount, codes)),
                "codes": codes.astype(np.min_scalar_type(codes.max())).tobytes(),
                "targets": batch["target"].to_numpy().tobytes(),
                "hashes": batch["row_hash"].to_numpy().tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block])

    value_counts_schema = "values array<array<double>>, counts array<array<bigint>>"
    return rows.mapInArrow(
        encode_batches,
        f"{value_counts_schema}, codes binary, targets binary, hashes binary",
    )


def _compute_bin_edges(encoded: DataFrame, bins: int) -> np.ndarray:
    """Compute each feature's upper bin edges, padded with infinity.

    The ``bins`` most frequent values each get their own bin; other values go to the nearest one.
    """
    value_counts = encoded.select(
        F.posexplode(F.arrays_zip("values", "counts")).alias("feature", "tally")
    )
    pairs = F.inline(F.arrays_zip("tally.values", "tally.counts")).alias(
        "value", "count"
    )
    by_frequency = Window.partitionBy("feature").orderBy(
        F.desc("count"), F.xxhash64("value")
    )
    feature_centres = (
        value_counts.select("feature", pairs)
        .groupBy("feature", "value")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", F.row_number().over(by_frequency))
        .where(F.col("place") <= bins)
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list("value")))
        .collect()
    )
    edges = np.full(
        (len(feature_centres), max(len(centres) for _, centres in feature_centres)),
        np.inf,
    )
    for feature, centres in feature_centres:
        edges[feature, : len(centres) - 1] = np.add(centres[:-1], centres[1:]) / 2
    return edges


def _build_binned_blocks(
    rows: DataFrame, bins: int, num_partitions: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the bin edges and cached blocks of binned rows, scanning the input only once."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                block = batch.slice(index, 1)
                bin_lookups = list(
                    map(np.searchsorted, edges, block["values"][0].as_py())
                )
                code_dtype = np.min_scalar_type(max(map(len, bin_lookups)) - 1)
                codes = np.frombuffer(block["codes"][0].as_buffer(), code_dtype)
                columns = np.stack(
                    list(map(np.take, bin_lookups, codes.reshape(len(edges), -1)))
                )
                packed = columns.astype(np.min_scalar_type(edges.shape[1])).tobytes()
                yield block.select(["targets", "hashes"]).add_column(
                    0, "bins", pa.array([packed])
                )

    encoded = _encode_blocks(rows).repartition(num_partitions).persist()
    try:
        edges = _compute_bin_edges(encoded, bins)
        blocks = encoded.drop("counts").mapInArrow(bin_batches, _BLOCK_SCHEMA).persist()
        blocks.count()
        return edges, blocks
    finally:
        encoded.unpersist()


def _make_block_decoder(edges: np.ndarray) -> Callable:
    """Return a task-side function that decodes blocks into per-feature bins, targets and hashes."""
    bin_dtype = np.min_scalar_type(edges.shape[1])

    def decode_blocks(blocks: Iterable[tuple]) -> tuple[np.ndarray, ...]:
        bins, targets, hashes = (
            [np.frombuffer(chunk.as_buffer(), dtype) for chunk in column]
            for column, dtype in zip(zip(*blocks), (bin_dtype, np.float64, np.uint64))
        )
        columns = [chunk.reshape(len(edges), -1) for chunk in bins]
        return np.hstack(columns), np.hstack(targets), np.hstack(hashes)

    return decode_blocks


def _group_by_path(branches: Iterable[Branch], max_size: int) -> list[list[Branch]]:
    """Group consecutive branches that share a path, with at most ``max_size`` per group."""
    runs = (list(run) for _, run in groupby(branches, lambda branch: branch.path))
    return [
        run[start : start + max_size]
        for run in runs
        for start in range(0, len(run), max_size)
    ]


def _make_group_reader(
    groups: Sequence[Sequence[Branch]], edges: np.ndarray
) -> Callable:
    """Return a task-side function that reads binned blocks in chunks and yields rows by group."""
    paths = [group[0].path for group in groups]
    decode_blocks = _make_block_decoder(edges)

    def read_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        blocks = (block for batch in batches for block in zip(*batch.columns))
        while chunk := list(islice(blocks, _BLOCKS_PER_BATCH)):
            yield from partition_rows_by_path(paths, *decode_blocks(chunk))

    return read_groups


def _histograms(
    blocks: DataFrame, splitter: Splitter, branches: Sequence[Branch]
) -> np.ndarray:
    """Compute each branch's histogram in one pass over all rows."""
    groups = _group_by_path(branches, len(branches))
    sample_seeds = [[branch.sample for branch in group] for group in groups]
    read_groups = _make_group_reader(groups, splitter.edges)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, *arrays in read_groups(batches):
            sums = splitter.histograms(sample_seeds[group_id], *arrays)
            yield pa.record_batch({"place": [group_id], "sums": [sums.tobytes()]})

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for group_id, sums in zip(batch["place"].to_pylist(), batch["sums"]):
                totals[group_id] = totals.get(group_id, 0) + np.frombuffer(
                    sums.as_buffer(), complex
                )
        if totals:
            packed = [sums.tobytes() for sums in totals.values()]
            yield pa.record_batch({"place": list(totals), "sums": packed})

    partials = blocks.mapInArrow(compute_partials, "place bigint, sums binary")
    totals = partials.repartition(_choose_task_count(blocks, 1), "place").mapInArrow(
        merge_partials, partials.schema
    )
    histograms = [np.zeros(len(group) * splitter.cells, complex) for group in groups]
    for group_id, sums in totals.collect():
        histograms[group_id] = np.frombuffer(sums, complex)
    return np.concatenate(histograms).reshape(len(branches), -1)


def _train_subtrees(
    blocks: DataFrame, splitter: Splitter, row_counts: dict[Branch, float]
) -> DataFrame:
    """Train the subtrees of small branches in one shuffle of just their rows; return the nodes."""
    groups = _group_by_path(row_counts, _BRANCHES_PER_GROUP)
    read_groups = _make_group_reader(groups, splitter.edges)
    decode_blocks = _make_block_decoder(splitter.edges)
    block_columns = blocks.columns

    def emit_group_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            (group_id, *map(np.ndarray.tobytes, arrays))
            for group_id, *arrays in read_groups(batches)
        )
        while chunk := list(islice(records, 8)):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), names=["place", *block_columns]
            )

    def train_group(group_blocks: pa.Table) -> pa.Table:
        columns, targets, hashes = decode_blocks(
            zip(*group_blocks.select(block_columns).columns)
        )
        subtrees = (
            splitter.subtree(
                branch,
                columns.T,
                targets,
                compute_bootstrap_weights(branch.sample, hashes),
            )
            for branch in groups[group_blocks["place"][0].as_py()]
        )
        nodes = [pa.array(list(subtree), _NODE_TYPE) for subtree in subtrees]
        return pa.Table.from_struct_array(pa.concat_arrays(nodes))

    # Spark would size these partitions by bytes, which doesn't reflect how many trees share them.
    num_partitions = _choose_task_count(
        blocks, sum(row_counts.values()) / _DRAWS_PER_TASK
    )
    keyed_blocks = blocks.mapInArrow(
        emit_group_blocks, f"place bigint, {_BLOCK_SCHEMA}"
    )
    partitioned = keyed_blocks.withColumn(
        "place", F.col("place").cast("int")
    ).repartitionById(num_partitions, "place")
    return partitioned.groupBy("place").applyInArrow(
        train_group, from_arrow_type(_NODE_TYPE)
    )
