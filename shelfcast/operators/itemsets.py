"""Frequent itemset mining with the count distribution algorithm (Agrawal and Shafer, 1996).

Baskets are never shuffled. For each itemset size, every task counts the one-item extensions of the
current frequent itemsets in its own partition, and only those counts are shuffled and summed.
Baskets aren't exploded into item pairs, very common items don't cause skew, and task memory
doesn't grow with the data as it would with an FP-tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.reshape import union_by_name
from shelfcast.session import materialize

ITEMSETS_PER_PASS = 100_000
ITEMS_PER_BLOCK = 2_000_000


def find_frequent_itemsets(
    baskets: DataFrame,
    min_count: int,
    max_size: int | None = None,
    sets_per_pass: int = ITEMSETS_PER_PASS,
) -> DataFrame:
    """Return itemsets in at least ``min_count`` baskets, with that count as ``transactions``.

    ``baskets.items`` must hold distinct bigints in ascending order. The baskets are scanned once
    per itemset size, so they should be materialized. At most ``sets_per_pass`` itemsets are sent
    to the tasks at a time; exceeding that adds passes but doesn't change the result.
    """
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    counts = counts.select(
        F.array("item").alias("items"), F.col("count").alias("transactions")
    )
    levels = []
    while True:
        levels.append(materialize(counts.filter(F.col("transactions") >= min_count)))
        if len(levels) == max_size:
            break
        itemsets = levels[-1].select("items")
        prefixes = [row[0] for row in itemsets.limit(sets_per_pass + 1).collect()]
        if len(prefixes) > sets_per_pass:
            chunks = _iter_chunks(itemsets, sets_per_pass)
            counts = union_by_name(
                materialize(_extend_itemsets(baskets, chunk, min_count))
                for chunk in chunks
            )
        elif len(prefixes) > len(levels):
            counts = _extend_itemsets(
                baskets, prefixes, min_count, only_items=np.unique(prefixes)
            )
        else:
            # Apriori property: a frequent (k + 1)-itemset needs k + 1 frequent subsets of size k.
            break
    return union_by_name(levels)


def _iter_chunks(itemsets: DataFrame, size: int) -> Iterator[list[list[int]]]:
    rows = itemsets.toLocalIterator()
    while chunk := [row[0] for row in islice(rows, size)]:
        yield chunk


def _extend_itemsets(
    baskets: DataFrame,
    prefixes: list[list[int]],
    min_count: int,
    only_items: np.ndarray | None = None,
) -> DataFrame:
    """Return the frequent itemsets formed by appending one greater item to a prefix."""
    counter = _make_extension_counter(np.array(prefixes, dtype=np.int64), only_items)
    return (
        baskets.select("items")
        .mapInArrow(counter, "items array<bigint>, transactions bigint")
        .groupBy("items")
        .agg(F.sum("transactions").alias("transactions"))
        .filter(F.col("transactions") >= min_count)
    )


def _make_extension_counter(
    prefixes: np.ndarray, only_items: np.ndarray | None
) -> Callable:
    """Build the ``mapInArrow`` function as a closure, so workers don't need this package."""

    def count_block(block: list[pa.ListArray]) -> Iterator[np.ndarray]:
        """Yield a matrix per prefix, with a (prefix..., added item, count) row per extension."""
        baskets = pa.concat_arrays(block)
        items, basket_ids = (
            baskets.flatten().to_numpy(),
            baskets.value_parent_indices().to_numpy(),
        )
        if only_items is not None:
            mask = np.isin(items, only_items)
            items, basket_ids = items[mask], basket_ids[mask]
        basket_ends = np.cumsum(np.bincount(basket_ids))
        order = np.argsort(items, kind="stable")
        starts, stops = (
            np.searchsorted(items[order], prefixes, side) for side in ("left", "right")
        )
        for prefix, start, stop in zip(prefixes, starts, stops):
            *other_positions, positions = (
                order[begin:end] for begin, end in zip(start, stop)
            )
            for other in other_positions:
                positions = positions[np.isin(basket_ids[positions], basket_ids[other])]
            # Baskets are sorted, so all greater items come after the prefix's last item.
            tail_sizes = basket_ends[basket_ids[positions]] - positions - 1
            offsets = np.repeat(
                positions + 1 - (np.cumsum(tail_sizes) - tail_sizes), tail_sizes
            )
            added, counts = np.unique(
                items[offsets + np.arange(offsets.size)], return_counts=True
            )
            yield np.column_stack([np.tile(prefix, (added.size, 1)), added, counts])

    def rebatch(arrays: Iterator, size_of: Callable) -> Iterator[list]:
        buffer, size = [], 0
        for array in arrays:
            buffer.append(array)
            size += size_of(array)
            if size >= ITEMS_PER_BLOCK:
                yield buffer
                buffer, size = [], 0
        if size:
            yield buffer

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(
            (batch[0] for batch in batches), lambda array: len(array.flatten())
        ):
            for matrices in rebatch(count_block(block), np.size):
                counts = np.concatenate(matrices)
                itemsets = pa.FixedSizeListArray.from_arrays(
                    counts[:, :-1].ravel(), len(prefixes[0]) + 1
                )
                columns = [itemsets.cast(pa.list_(pa.int64())), pa.array(counts[:, -1])]
                yield pa.record_batch(columns, names=["items", "transactions"])

    return count_partition
