"""Document schema conventions and helpers shared by the corpus operators.

Operators require an integer ``doc_id`` and a ``text`` column. Null text is treated as empty. Other
columns are ignored, so their names cannot collide with internal ones. Within an operator, each
document has a composite key of its id and a hash of its text. Rows with null or duplicate ids
therefore still get their own results, and rows with the same id and text each get the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import chunk_by_size

KEY_TYPE = "struct<doc_id: bigint, variant: int>"
BLOCK_BYTES = 1 << 22


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key() -> Column:
    """Return ``doc``, the non-null composite key that identifies a document within an operator."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.hash(text()).alias("variant")).alias("doc")


def to_utf8_texts(documents: DataFrame) -> DataFrame:
    """Select each document's ``doc`` key and its ``text`` as UTF-8 bytes."""
    return documents.select(key(), text().cast("binary").alias("text"))


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the ``doc`` key and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(key(), F.struct("*").alias("row"))


def filter_by_text(
    documents: DataFrame,
    predicate_factory: Callable[[], Callable[[pa.Array], np.ndarray]],
    max_bytes: int,
) -> DataFrame:
    """Filter documents with a predicate on their text, without a shuffle.

    Each task builds the predicate once and applies it to valid UTF-8 in blocks of ``max_bytes``.
    """

    @F.arrow_udf("boolean")
    def apply_predicate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predicate = predicate_factory()
        for block in iter_text_blocks(
            (pa.record_batch({"text": texts}) for texts in columns), max_bytes
        ):
            yield pa.array(predicate(block["text"]))

    return documents.filter(apply_predicate(F.make_valid_utf8(text())))


def fold(n_folds: int = 5) -> Column:
    """Assign a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``max_bytes`` of text; an oversized row gets its own."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_blocks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns by name, to each block of ``texts``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(block))
            for block in iter_text_blocks(batches, max_bytes)
        )

    return texts.mapInArrow(map_partition, schema)
