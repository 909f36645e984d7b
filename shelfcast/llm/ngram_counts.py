"""Count the words and n-grams of a corpus into the hash tables of a Kneser-Ney model.

There is one shuffle for the vocabulary and one per order, highest first. Each is keyed by the hash
of the whole n-gram and follows map-side aggregation, so frequent words and contexts do not cause
partition skew. Counts are shuffled as compressed columnar payloads of about four bytes per n-gram;
one Spark row per n-gram would take several times the corpus size. To keep payloads large, a sender
writes to at most ``fan_out`` shards; with more shards, rows are routed through several stages. Each
stage is materialized and the previous one released, so extra stages need no extra disk space.

Every n-gram has five counts. The first is its occurrence count at the highest order, or its
continuation count (distinct preceding words) at lower orders. The other four describe it as a
context: the sum of its successors' counts, and the number of successors with a count of one, two,
and three or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    get_binary_buffers,
    sizes_to_offsets,
    find_run_starts,
    runs,
    hash_spans,
    find_word_spans,
)
from shelfcast.llm.documents import iter_text_blocks
from shelfcast.llm.hash_arrays import (
    HashTable,
    downcast_counts,
    hash_rows,
    assign_shards,
    write_shard,
)
from shelfcast.session import materialize_steps

_PAYLOAD_SCHEMA = "shard bigint, rows binary"
_ZSTD_LEVEL = 1

# Sentinel hashes for the start-of-text and end-of-text tokens.
_START, _END = np.uint64(1), np.uint64(2)


@dataclass(frozen=True)
class ShardLayout:
    """Storage location, shard counts and text size per shard for a model's tables."""

    folder: str
    order: int
    word_shards: int
    ngram_shards: int
    shard_text_bytes: int
    fan_out: int

    def place(self, order: int | None = None) -> tuple[str, int]:
        """Return the folder and shard count of an order's table or, by default, the vocabulary."""
        num_shards = self.word_shards if order in (None, 1) else self.ngram_shards
        return (
            f"{self.folder}/{f'{order}-grams' if order else 'vocabulary'}",
            num_shards,
        )

    def spans(self, order: int | None = None) -> list[int]:
        """Return the width of the shard range each shuffle stage routes a row to; the last is 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.place(order)[1]:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


class _Counts(NamedTuple):
    """Distinct keys in ascending order, with their word columns and aggregated counts."""

    keys: np.ndarray
    words: list[np.ndarray]
    counts: list[np.ndarray]


_ShardHandler = Callable[[int, _Counts], pa.RecordBatch]


class TokenizedBlock(NamedTuple):
    """A block of texts, each encoded as ``padding`` start tokens, its words and an end token."""

    hashes: np.ndarray
    sequence: np.ndarray
    is_padding: np.ndarray
    per_text: np.ndarray


def tokenize(texts: pa.Array, padding: int) -> TokenizedBlock:
    """Tokenize texts into distinct token ``hashes`` and one ``sequence`` of indices into them.

    A-Z is lowercased and words are split on ASCII whitespace.
    """
    data, offsets = get_binary_buffers(texts)
    data = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    starts, sizes = find_word_spans(
        (data != ord(" ")) & (data - np.uint8(9) > 4), offsets
    )
    word_counts = np.diff(np.searchsorted(starts, offsets))
    token_offsets = sizes_to_offsets(word_counts + padding + 1)
    hashes = np.full(token_offsets[-1], _START)
    sentinels_before = np.repeat(
        (padding + 1) * np.arange(len(word_counts)) + padding, word_counts
    )
    hashes[np.arange(len(starts)) + sentinels_before] = hash_spans(data, starts, sizes)
    hashes[token_offsets[1:] - 1] = _END
    encoded = pa.array(hashes).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    sequence = encoded.indices.to_numpy()
    return TokenizedBlock(unique_hashes, sequence, hashes == _START, word_counts + 1)


def write_counts(texts: DataFrame, layout: ShardLayout) -> None:
    """Write the vocabulary and the n-gram count tables of every order for ``texts.text``."""
    texts = texts.select("text")
    word_payloads = texts.mapInArrow(partial(_count_words, layout), _PAYLOAD_SCHEMA)
    materialize_steps(
        word_payloads,
        _build_shuffle_stages(layout, None, partial(_store_vocabulary, layout)),
    )

    stages = []
    for order in range(layout.order, 0, -1):
        stages += _build_shuffle_stages(
            layout, order, partial(_store_ngram_shard, layout, order)
        )
    materialize_steps(
        texts.mapInArrow(partial(_count_ngrams, layout), _PAYLOAD_SCHEMA), stages
    )


def _build_shuffle_stages(
    layout: ShardLayout, order: int | None, write_handler: _ShardHandler
) -> list[Callable]:
    """Build the shuffle stages that route payloads to their shards, ending in ``write_handler``."""
    routing_handlers = [
        partial(_build_payloads, layout, order, span=span)
        for span in layout.spans(order)[1:]
    ]
    return [
        partial(_run_shuffle_stage, layout, order, handle)
        for handle in [*routing_handlers, write_handler]
    ]


def _run_shuffle_stage(
    layout: ShardLayout, order: int | None, handle: _ShardHandler, parcels: DataFrame
) -> DataFrame:
    """Call ``handle`` with the id and aggregated counts of every shard, including empty ones."""
    num_word_cols = order or 1
    num_count_cols = 1 if order in (None, layout.order) else 5

    def reduce_shard(group: pa.Table) -> pa.Table:
        columns = _decompress_columns(
            group["rows"].drop_null().to_pylist(), num_word_cols + num_count_cols
        )
        rows = _aggregate_counts(
            order, columns[:num_word_cols], columns[num_word_cols:]
        )
        return pa.Table.from_batches([handle(group["shard"][0].as_py(), rows)])

    shard_ids = parcels.sparkSession.range(0, layout.place(order)[1], 1, 1)
    by_shard = parcels.union(shard_ids.select("id", F.lit(None))).groupBy("shard")
    return by_shard.applyInArrow(reduce_shard, _PAYLOAD_SCHEMA)


def _iter_numbered_blocks(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.Array]]:
    """Yield shard-sized text blocks with sender ids that balance load over intermediate shards."""
    blocks = (
        block["text"] for block in iter_text_blocks(batches, layout.shard_text_bytes)
    )
    return enumerate(blocks, TaskContext.get().partitionId() * int(GOLDEN_GAMMA))


def _count_words(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sender, texts in _iter_numbered_blocks(layout, batches):
        tokens = tokenize(texts, padding=1)
        rows = _aggregate_counts(None, [tokens.hashes], [np.bincount(tokens.sequence)])
        yield _build_payloads(layout, None, sender, rows)


def _store_vocabulary(layout: ShardLayout, shard: int, rows: _Counts) -> pa.RecordBatch:
    """Write each word's 1-based id and count. More frequent words get smaller ids."""
    (counts,), (folder, num_shards) = rows.counts, layout.place()
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts, kind="stable")[::-1]] = np.arange(len(counts))
    write_shard(
        folder,
        shard,
        rows.keys,
        [1 + ranks * num_shards + shard, counts],
        whole_keys=True,
    )
    return _to_payload_batch([], [])


def _count_ngrams(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = HashTable(*layout.place())
    for sender, texts in _iter_numbered_blocks(layout, batches):
        tokens = tokenize(texts, layout.order - 1)
        word_ids = downcast_counts(vocabulary.look_up(tokens.hashes)[0])[
            tokens.sequence
        ]
        ends = np.flatnonzero(~tokens.is_padding)
        words = [word_ids[ends - lag] for lag in reversed(range(layout.order))]
        rows = _aggregate_counts(layout.order, words, [np.ones(len(ends), np.uint8)])
        yield _build_payloads(layout, layout.order, sender, rows)


def _store_ngram_shard(
    layout: ShardLayout, order: int, shard: int, rows: _Counts
) -> pa.RecordBatch:
    """Write one shard's n-grams and emit their partial counts for the next lower order."""
    write_shard(layout.place(order)[0], shard, rows.keys, rows.counts)
    if order == 1:
        return _to_payload_batch([], [])

    is_observed = rows.counts[0] > 0
    words = [column[is_observed] for column in rows.words]
    counts = rows.counts[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    continuation_cols = [*words[1:], zeros + 1, zeros, zeros, zeros, zeros]
    context_cols = [*words[:-1], zeros, counts, counts == 1, counts == 2, counts >= 3]
    columns = [np.concatenate(pair) for pair in zip(continuation_cols, context_cols)]
    lower_order_counts = _aggregate_counts(
        order - 1, columns[: order - 1], columns[order - 1 :]
    )
    return _build_payloads(layout, order - 1, shard, lower_order_counts)


def _aggregate_counts(
    order: int | None, words: list[np.ndarray], counts: list[np.ndarray]
) -> _Counts:
    """Sum counts by n-gram, or by word hash if ``order`` is None."""
    keys = hash_rows(words) if order else words[0].astype(np.uint64)
    sort_idx = np.argsort(keys)
    starts = find_run_starts(keys[sort_idx])
    sums = [
        downcast_counts(np.add.reduceat(column[sort_idx], starts, dtype=np.uint64))
        for column in counts
    ]
    unique_idx = sort_idx[starts]
    return _Counts(keys[unique_idx], [column[unique_idx] for column in words], sums)


def _build_payloads(
    layout: ShardLayout,
    order: int | None,
    sender: int,
    rows: _Counts,
    span: int | None = None,
) -> pa.RecordBatch:
    """Build one payload per non-empty range of ``span`` shards, routed to a shard in that range."""
    num_shards, span = layout.place(order)[1], span or layout.spans(order)[0]
    span_ids = assign_shards(rows.keys, num_shards, span)
    sort_idx = np.argsort(rows.words[0])
    sort_idx = sort_idx[np.argsort(span_ids[sort_idx], kind="stable")]
    span_ids, columns = span_ids[sort_idx], [
        downcast_counts(column)[sort_idx] for column in rows.words + rows.counts
    ]
    groups = list(runs(span_ids))
    span_starts = [int(span_ids[group.start]) * span for group in groups]
    payloads = [
        _compress_columns([column[group] for column in columns]) for group in groups
    ]
    return _to_payload_batch(
        [start + sender % min(span, num_shards - start) for start in span_starts],
        payloads,
    )


def _to_payload_batch(shard_ids: list[int], parcels: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(shard_ids, pa.int64()), pa.array(parcels, pa.binary())]
    return pa.record_batch(columns, names=["shard", "rows"])


def _compress_columns(columns: list[np.ndarray]) -> bytes:
    """Serialize columns, delta-encoding the first and compressing each byte plane separately."""
    columns[0] = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    planes = {
        f"{col_idx}.{byte_idx}": np.ascontiguousarray(
            column.view(np.uint8)[byte_idx :: column.itemsize]
        )
        for col_idx, column in enumerate(columns)
        for byte_idx in range(column.itemsize)
    }
    batch = pa.record_batch(planes)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", _ZSTD_LEVEL), use_threads=False
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _decompress_columns(parcels: list[bytes], num_columns: int) -> list[np.ndarray]:
    """Decompress the payloads and concatenate them, in order, into ``num_columns`` columns."""
    column_chunks = [[np.zeros(0, np.uint8)] for _ in range(num_columns)]
    for payload in parcels:
        reader = pa.ipc.open_stream(
            payload, options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        batch, planes = reader.read_next_batch(), [[] for _ in range(num_columns)]
        for name, plane in zip(batch.schema.names, batch.columns):
            planes[int(name.partition(".")[0])].append(plane.to_numpy())
        columns = [
            np.stack(col_planes, axis=1).view(f"<u{len(col_planes)}").ravel()
            for col_planes in planes
        ]
        columns[0] = np.cumsum(columns[0], dtype=columns[0].dtype)
        for chunks, column in zip(column_chunks, columns):
            chunks.append(column)
    return [np.concatenate(chunks) for chunks in column_chunks]
