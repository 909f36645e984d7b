"""Detect documents that contain exact or approximate matches of benchmark passages.

The benchmark is sent to the executors in size-bounded blocks, with one corpus scan per block, so
no text is shuffled. Matching ignores case, punctuation and whitespace. ``MatchTolerance`` sets the
passage length and maximum edit distance: by default 80 characters with up to 8 edits, which
guarantees that any 95-character span of a benchmark item is detected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sizes_to_offsets
from shelfcast.llm.documents import (
    KEY_TYPE,
    filter_by_text,
    key,
    text,
    iter_text_blocks,
    to_utf8_texts,
)
from shelfcast.llm.qgram_filter import (
    PassageIndex,
    MatchTolerance,
    build_folding_table,
    normalise,
)
from shelfcast.operators.reshape import union_by_name
from shelfcast.session import materialize_parquet

BENCHMARK_BLOCK_CHARS = 2_000_000

_SCAN_BLOCK_BYTES = 1 << 19
_OCCURRENCE_SCHEMA = (
    f"doc {KEY_TYPE}, item_id bigint, start bigint, stop bigint, edits bigint"
)

_BenchmarkItems = list[tuple[int | None, str]]


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BENCHMARK_BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``overlaps`` for each input row.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Each matched item yields
    one overlap: its ``item_id``, the ``start`` and ``stop`` character offsets spanning its matches
    (accurate to within the edit distance), and the minimum ``edits`` of any match.

    Null and empty texts on either side never match, and long documents are scanned in full.
    Duplicate documents each get a row, and duplicate items count once. Null ids are preserved.
    An empty benchmark flags no documents. ``block_chars`` does not affect the result.
    """
    overlap = F.struct("item_id", "start", "stop", "edits")
    overlaps_by_doc = (
        _find_overlaps(documents, benchmark, tolerance, block_chars)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(overlap)).alias("overlaps"))
    )
    return (
        documents.select(key())
        .join(overlaps_by_doc, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("overlaps").isNotNull().alias("contaminated"),
            F.coalesce("overlaps", F.array()).alias("overlaps"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BENCHMARK_BLOCK_CHARS,
) -> DataFrame:
    """Drop documents that contain a benchmark passage, preserving all columns."""
    folding = build_folding_table()
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        # Materialise between filters so a task holds only one benchmark block at a time.
        remaining = materialize_parquet(documents) if block_index else documents
        predicate_factory = partial(
            _make_decontamination_filter, items, tolerance, folding
        )
        documents = filter_by_text(remaining, predicate_factory, _SCAN_BLOCK_BYTES)
    return documents


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_chars: int,
) -> DataFrame:
    texts = to_utf8_texts(documents)
    folding = build_folding_table()
    block_overlaps = [
        materialize_parquet(
            _merge_occurrences(
                texts.mapInArrow(
                    partial(_scan_partition, items, tolerance, folding),
                    _OCCURRENCE_SCHEMA,
                )
            )
        )
        for items in _iter_benchmark_blocks(benchmark, block_chars)
    ]
    return _merge_occurrences(union_by_name(block_overlaps))


def _merge_occurrences(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("doc", "item_id").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.min("edits").alias("edits"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[_BenchmarkItems]:
    items, n_chars = [], 0
    rows = benchmark.select(F.col("item_id").cast("bigint"), text())
    for item_id, content in rows.toLocalIterator():
        if items and n_chars + len(content) > block_chars:
            yield items
            items, n_chars = [], 0
        items.append((item_id, content))
        n_chars += len(content) + 1
    yield items


def _make_decontamination_filter(
    items: _BenchmarkItems, tolerance: MatchTolerance, folding: np.ndarray
) -> Callable[[pa.Array], np.ndarray]:
    index = PassageIndex(
        normalise([content for _, content in items], folding), tolerance
    )

    def is_clean(texts: pa.Array) -> np.ndarray:
        clean_mask = np.ones(len(texts), bool)
        for matched_rows, *_ in index.occurrences(
            normalise(texts.to_pylist(), folding)
        ):
            clean_mask[matched_rows] = False
        return clean_mask

    return is_clean


def _scan_partition(
    items: _BenchmarkItems,
    tolerance: MatchTolerance,
    folding: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
    index = PassageIndex(
        normalise([content for _, content in items], folding), tolerance
    )
    for block in iter_text_blocks(batches, _SCAN_BLOCK_BYTES):
        decoded = [
            content.decode(errors="replace") for content in block["text"].to_pylist()
        ]
        texts = normalise(decoded, folding)
        text_offsets = sizes_to_offsets(list(map(len, decoded)))
        for row_indices, item_indices, starts, stops, edits in index.occurrences(texts):
            yield pa.record_batch(
                {
                    "doc": block["doc"].take(row_indices),
                    "item_id": item_ids.take(item_indices),
                    "start": texts.origins[starts] - text_offsets[row_indices],
                    "stop": texts.origins[stops - 1] + 1 - text_offsets[row_indices],
                    "edits": edits,
                }
            )
