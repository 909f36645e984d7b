"""Exact substring deduplication: use suffix arrays to remove long byte strings that repeat.

A *window* is the ``min_bytes``-byte substring at a given offset of a text. Comparing every pair of
shards in a corpus would be quadratic, so the corpus is sharded by content:

1. A window's *anchor* is its minimizer, the smallest hash of its short substrings; equal windows
   have equal anchors. Adjacent windows usually share an anchor and form an *excerpt*. If an anchor
   occurs only once in the corpus, its windows are unique and are not searched further.
2. The remaining excerpts are sharded by anchor. Each shard's suffix array and longest common
   prefix (LCP) array identify its duplicate windows.
3. A skewed anchor, too frequent for one shard, is split across several. Each emits its distinct
   windows in suffix order, and these sorted runs are merged by binary search.

Hashes are only used for routing; bytes are compared before removal, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Generator, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    hash_ngrams,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_starts,
)
from shelfcast.llm.documents import KEY_TYPE, map_blocks, to_utf8_texts
from shelfcast.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    build_suffix_array,
)
from shelfcast.operators.joins import lookup_join
from shelfcast.session import releasing_shuffles, materialize_parquet

MIN_BYTES = 200
SHARD_BYTES = 1 << 19

_WINDOWS_PER_EXCERPT = 2048
_BUCKETS_PER_SHARD = 16
_HASH_BLOCK_BYTES = 1 << 17
_SPAN_SCHEMA = f"doc {KEY_TYPE}, start int, stop int"
# A sorted run of windows with their spans or, if windows is null, confirmed duplicate spans.
_SEARCH_RESULT_SCHEMA = (
    f"bucket bigint, windows binary, places array<struct<{_SPAN_SCHEMA}>>"
)
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))

_SortedRun = tuple[np.ndarray, pa.StructArray]


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans
    (start, stop), the ``kept`` bytes, and those bytes decoded as ``text``, where a partially
    removed character becomes U+FFFD. All occurrences are removed, including the first, repeats
    within one document and overlapping repeats. Matches never cross document boundaries.

    Nothing is removed from null, empty or short texts, and long texts are searched in full.
    Duplicate rows count as repeats. A null ``doc_id`` is preserved; empty input returns no rows.
    ``shard_bytes`` sets how much text a task sorts at a time and never changes the result.
    """
    if not 0 < min_bytes <= shard_bytes <= MAX_SHARD_BYTES // 3:
        raise ValueError(
            f"Expected 0 < min_bytes <= shard_bytes <= {MAX_SHARD_BYTES // 3}."
        )
    texts = to_utf8_texts(documents)
    with releasing_shuffles(documents.sparkSession):
        candidates = materialize_parquet(
            _find_candidate_excerpts(texts, min_bytes, shard_bytes)
        )
    excerpts = map_blocks(
        texts.join(candidates, "doc"),
        _extract_excerpts,
        f"anchor bigint, shards int, doc {KEY_TYPE}, start int, text binary",
    )
    spans = (
        excerpts.repartition("anchor", F.pmod(F.xxhash64("doc", "start"), "shards"))
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, min_bytes, shard_bytes), _SEARCH_RESULT_SCHEMA
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_merge_shards, min_bytes), _SPAN_SCHEMA)
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )
    cleaned = map_blocks(
        texts.join(spans, "doc", "left"),
        _remove_spans,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: int, stop: int>>, kept binary",
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _find_candidate_excerpts(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return each document's ``excerpts`` whose anchor repeats, with the anchor's shard count."""
    excerpts = map_blocks(
        texts,
        partial(_locate_excerpts, min_bytes),
        f"anchor bigint, occurrences int, {_SPAN_SCHEMA}",
        _HASH_BLOCK_BYTES,
    )
    num_shards = F.ceil(F.sum(F.col("stop") - F.col("start")) / shard_bytes).cast("int")
    repeated_anchors = (
        excerpts.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"), num_shards.alias("shards"))
        .filter(F.col("total") > 1)
    )
    return (
        lookup_join(excerpts, repeated_anchors.drop("total"), ["anchor"])
        .groupBy("doc")
        .agg(
            F.collect_set(F.struct("anchor", "shards", "start", "stop")).alias(
                "excerpts"
            )
        )
    )


def _locate_excerpts(min_bytes: int, block: pa.RecordBatch) -> dict:
    data, offsets = get_binary_buffers(block["text"])
    width = max(1, min_bytes // 4)
    anchors = hashes = hash_ngrams(data, width).view(np.int64)
    while width < min_bytes:
        step = min(width - max(1, min_bytes // 4) + 1, min_bytes - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    num_chunks = -(-np.diff(offsets) // _WINDOWS_PER_EXCERPT)
    chunk_starts = np.repeat(
        offsets[:-1], num_chunks
    ) + _WINDOWS_PER_EXCERPT * concat_ranges(0, num_chunks)
    first = np.sort(np.concatenate([find_run_starts(anchors), chunk_starts]))
    row = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(np.append(first, len(data))[1:] - 1, offsets[row + 1] - min_bytes)
    first, last, row = (column[last >= first] for column in (first, last, row))

    # If the anchor slides out of the window but the excerpt continues, the anchor occurs again.
    exit_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
    occurrences = (
        1
        + np.searchsorted(exit_positions, last)
        - np.searchsorted(exit_positions, first)
    )
    return {
        "anchor": anchors[first],
        "occurrences": occurrences.astype(np.int32),
        "doc": block["doc"].take(row),
        "start": (first - offsets[row]).astype(np.int32),
        "stop": (last + min_bytes - offsets[row]).astype(np.int32),
    }


def _extract_excerpts(block: pa.RecordBatch) -> dict:
    texts = block["text"].to_pylist()
    row = np.repeat(np.arange(len(texts)), block["excerpts"].value_lengths().to_numpy())
    anchor, num_shards, start, stop = block["excerpts"].flatten().flatten()
    spans = zip(row.tolist(), start.to_numpy().tolist(), stop.to_numpy().tolist())
    excerpts = pa.array(
        [texts[index][begin:end] for index, begin, end in spans], pa.binary()
    )
    doc = block["doc"].take(row)
    return {
        "anchor": anchor,
        "shards": num_shards,
        "doc": doc,
        "start": start,
        "text": excerpts,
    }


def _shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group excerpts, sorted by anchor, into shards. Only skewed anchors may span shards."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch])
        can_split = rows["shards"].to_numpy() > 1
        can_split[find_run_starts(rows["anchor"].to_numpy())] = True
        bounds = np.append(np.flatnonzero(can_split), len(rows))
        sizes = np.diff(get_binary_buffers(rows["text"])[1][bounds])
        shards = [
            rows[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in chunk_by_size(sizes, shard_bytes)
        ]
        yield from shards[:-1]
        remainder = shards[-1:]
    yield from remainder


def _search_shards(
    min_bytes: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches, shard_bytes):
        # Sort each distinct excerpt once and weight it by its occurrence count.
        encoded = shard["text"].dictionary_encode()
        row_to_excerpt = encoded.indices.to_numpy()
        _, first_row, counts = np.unique(
            row_to_excerpt, return_index=True, return_counts=True
        )
        data, offsets = get_binary_buffers(encoded.dictionary)
        pos_to_excerpt = np.repeat(
            np.arange(len(counts), dtype=np.int32), np.diff(offsets)
        )

        suffix_array = build_suffix_array(data)
        group_ids = np.cumsum(build_lcp_array(data, suffix_array) < min_bytes)
        in_bounds = np.flatnonzero(
            suffix_array + min_bytes <= offsets[1:][pos_to_excerpt[suffix_array]]
        )
        windows = suffix_array[in_bounds]
        group_ids = group_ids[in_bounds]
        is_repeated = np.zeros(len(data), bool)
        is_repeated[windows] = (
            np.bincount(group_ids, counts[pos_to_excerpt[windows]])[group_ids] > 1
        )
        yield _collect_repeated_spans(
            shard, row_to_excerpt, offsets, is_repeated, min_bytes
        )

        distinct = windows[find_run_starts(group_ids)]
        skewed = distinct[
            shard["shards"].to_numpy()[first_row][pos_to_excerpt[distinct]] > 1
        ]
        if len(skewed):
            sources = shard.drop_columns("text").take(first_row[pos_to_excerpt[skewed]])
            yield _build_sorted_runs(
                data,
                skewed,
                sources,
                skewed - offsets[pos_to_excerpt[skewed]],
                min_bytes,
            )


def _places(doc: pa.Array, start: np.ndarray, stop: np.ndarray) -> pa.StructArray:
    columns = [doc, pa.array(start, pa.int32()), pa.array(stop, pa.int32())]
    return pa.StructArray.from_arrays(columns, ["doc", "start", "stop"])


def _collect_repeated_spans(
    shard: pa.RecordBatch,
    row_to_excerpt: np.ndarray,
    offsets: np.ndarray,
    is_repeated: np.ndarray,
    min_bytes: int,
) -> pa.RecordBatch:
    """Return one result row with every span of repeated windows, in every copy of its excerpt."""
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    first_run = np.searchsorted(run_ends, offsets[:-1], "right")[row_to_excerpt]
    counts = np.searchsorted(run_starts, offsets[1:])[row_to_excerpt] - first_run
    row = np.repeat(np.arange(len(shard)), counts)
    run = concat_ranges(first_run, counts)
    begin = offsets[row_to_excerpt[row]]
    end = offsets[row_to_excerpt[row] + 1]
    shift = shard["start"].to_numpy()[row] - begin
    start = np.maximum(run_starts[run], begin) + shift
    stop = np.minimum(run_ends[run] - 1 + min_bytes, end) + shift
    spans = pa.ListArray.from_arrays(
        [0, len(row)], _places(shard["doc"].take(row), start, stop)
    )
    result = {
        "bucket": shard["anchor"][:1],
        "windows": pa.nulls(1, pa.binary()),
        "places": spans,
    }
    return pa.record_batch(result)


def _build_sorted_runs(
    data: np.ndarray,
    windows: np.ndarray,
    sources: pa.RecordBatch,
    offset_in_source: np.ndarray,
    min_bytes: int,
) -> pa.RecordBatch:
    """Hash-partition suffix-ordered windows into a few buckets per shard of their anchor."""
    hashes = (hash_ngrams(data, min_bytes)[windows] >> np.uint64(32)).astype(np.int64)
    num_shards = sources["shards"].to_numpy().astype(np.int64)
    bucket = sources["anchor"].to_numpy() + hashes % (_BUCKETS_PER_SHARD * num_shards)
    order = np.argsort(bucket, kind="stable")
    bounds = np.append(find_run_starts(bucket[order]), len(order))
    window_bytes = np.lib.stride_tricks.sliding_window_view(data, min_bytes)[
        windows[order]
    ]
    start = sources["start"].to_numpy() + offset_in_source
    spans = _places(sources["doc"], start, start + min_bytes).take(order)
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]],
            "windows": build_binary_array(window_bytes.ravel(), bounds * min_bytes),
            "places": pa.ListArray.from_arrays(bounds, spans),
        }
    )


def _merge_shards(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicate spans, plus the spans of windows shared by two runs in a bucket."""
    results = (
        result
        for batch in batches
        for result in zip(
            batch["bucket"].to_pylist(), batch["windows"], batch["places"]
        )
    )
    for _, bucket in groupby(results, itemgetter(0)):
        # Merge runs of similar size to limit the number of merges per window.
        pending: list[_SortedRun] = []
        for _, windows, spans in bucket:
            if not windows.is_valid:
                yield pa.RecordBatch.from_struct_array(spans.values)
                continue
            run = np.frombuffer(windows.as_buffer(), f"S{min_bytes}"), spans.values
            while pending and len(pending[-1][0]) <= 2 * len(run[0]):
                run = yield from _merge_runs(pending.pop(), run)
            pending.append(run)
        while len(pending) > 1:
            pending.append((yield from _merge_runs(pending.pop(-2), pending.pop())))


def _merge_runs(
    left: _SortedRun, right: _SortedRun
) -> Generator[pa.RecordBatch, None, _SortedRun]:
    """Yield both spans of each shared window, and return the sorted union of the runs."""
    (left_windows, left_spans), (right_windows, right_spans) = left, right
    spans = pa.concat_arrays([left_spans, right_spans])
    insert_at = np.searchsorted(left_windows, right_windows)
    is_shared = left_windows.take(insert_at, mode="clip") == right_windows
    shared = np.flatnonzero(is_shared)
    new = np.flatnonzero(~is_shared)
    if len(shared):
        duplicate_indices = np.concatenate(
            [insert_at[shared], len(left_windows) + shared]
        )
        yield pa.RecordBatch.from_struct_array(spans.take(duplicate_indices))
    union = np.insert(
        np.arange(len(left_windows)), insert_at[new], len(left_windows) + new
    )
    return np.concatenate([left_windows, right_windows])[union], spans.take(union)


def _remove_spans(block: pa.RecordBatch) -> dict:
    texts = block["text"].to_pylist()
    spans = block["spans"]
    pairs = list(
        zip(*(column.to_numpy().tolist() for column in spans.flatten().flatten()))
    )
    bounds = sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    removed = [_merge_spans(pairs[begin:end]) for begin, end in zip(bounds, bounds[1:])]
    cleaned = []
    for text, doc_spans in zip(texts, removed):
        offsets = [0, *(offset for span in doc_spans for offset in span), len(text)]
        cleaned.append(
            b"".join(text[begin:end] for begin, end in zip(offsets[::2], offsets[1::2]))
        )
    return {
        "doc_id": block["doc"].field("doc_id"),
        "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
        "removed": pa.array(removed, _SPAN_LIST_TYPE),
        "kept": pa.array(cleaned, pa.binary()),
    }


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged
