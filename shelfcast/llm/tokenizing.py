"""Tokenize documents into chunks of token ids using the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    sizes_to_offsets,
    concat_ranges,
)
from shelfcast.llm.documents import iter_text_blocks, to_utf8_texts

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 512
_SEPARATOR = b"^"
_WHITESPACE_PROBE = b" Two  words,\tit's\r\n3 4\x0b.\x0cend "


class Encoder:
    """Encodes UTF-8 texts as token ids, without special tokens.

    If the tokenizer discards whitespace, a word's ids don't depend on its context, so each distinct
    word is tokenized once and cached, which is several times faster. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.binary())
        self._separator = np.frombuffer(self._whole(_SEPARATOR), ID_TYPE)
        per_word_ids = b"".join(map(self._whole, _WHITESPACE_PROBE.split()))
        self._by_word = len(self._separator) == 1 and per_word_ids == self._whole(
            _WHITESPACE_PROBE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
            dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
            data, offsets = get_binary_buffers(
                self._cached(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            encoded = [self._whole(text) for text in texts.to_pylist()]
            data, offsets = get_binary_buffers(pa.array(encoded, pa.large_binary()))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _cached(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        positions = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indexes = np.full(len(words), -1)
        cache_indexes[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = words.filter(cache_indexes < 0)
        cache_indexes[cache_indexes < 0] = len(self._words) + np.arange(len(misses))
        uncached_words = misses.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            ids += self._each(uncached_words[start : start + _WORDS_PER_CALL])
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.binary())])
        return self._ids.take(cache_indexes)

    def _each(self, words: list[bytes]) -> list[bytes]:
        """Tokenize words in one call, joined by a rare separator; bisect if any word contains it."""
        joined_ids = self._whole((b" " + _SEPARATOR + b" ").join(words))
        if len(words) == 1:
            return [joined_ids]
        sep_offsets = (
            np.flatnonzero(np.frombuffer(joined_ids, ID_TYPE) == self._separator)
            * ID_TYPE.itemsize
        )
        if len(sep_offsets) != len(words) - 1:
            return self._each(words[: len(words) // 2]) + self._each(
                words[len(words) // 2 :]
            )
        starts = [0, *(sep_offsets + ID_TYPE.itemsize).tolist()]
        return [
            joined_ids[start:stop]
            for start, stop in zip(starts, [*sep_offsets.tolist(), None])
        ]

    def _whole(self, text: bytes) -> bytes:
        strings = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(
            strings, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` offset in the document,
    its ``length`` and its ``ids`` as little-endian uint32. A null or empty text yields only the end
    id, and long texts are not truncated. Duplicate rows and null ``doc_id`` values are preserved,
    and empty input returns no rows. The tokenizer file is only read on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    per_worker = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    return to_utf8_texts(documents).mapInArrow(
        partial(_tokenize_partition, per_worker, capacity, end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _tokenize_partition(
    per_worker: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse a broadcast value across tasks, so storing the encoder there keeps its cache warm.
    if "encoder" not in per_worker.value:
        per_worker.value["encoder"] = Encoder(per_worker.value["definition"])
    encoder = per_worker.value["encoder"]
    for block in iter_text_blocks(batches):
        ids, offsets = encoder.encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        chunk_counts = -(-sizes // capacity)
        row_indexes = np.repeat(np.arange(len(sizes)), chunk_counts)
        chunk_indexes = concat_ranges(0, chunk_counts)
        chunk_lengths = np.minimum(
            capacity, sizes[row_indexes] - chunk_indexes * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc"].field("doc_id").take(row_indexes),
                "piece": chunk_indexes.astype(np.int32),
                "start": chunk_indexes * capacity,
                "length": chunk_lengths,
                "ids": build_binary_array(
                    ids, sizes_to_offsets(chunk_lengths) * ID_TYPE.itemsize
                ),
            }
        )
    pa.default_memory_pool().release_unused()
