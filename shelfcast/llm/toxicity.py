"""Score documents for toxicity with a recurrent network trained on a bounded labelled sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.documents import filter_by_text, text, iter_text_blocks
from shelfcast.llm.toxicity_model import ToxicityModel, fit
from shelfcast.operators.reshape import union_by_name
from shelfcast.session import materialize_parquet

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 12 << 20
THRESHOLD = 0.5

# Maximum fraction of the sample for each class: clean (0) and toxic (1).
_CLASS_FRACTIONS = {0: 0.75, 1: 0.25}
_SCORING_BLOCK_BYTES = 2 << 20


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on the texts whose ``doc_id`` has ``labels.toxic`` 0 or 1.

    Sampling is by id hash and is capped at ``sample_rows`` untruncated texts and ``sample_bytes``
    bytes. Texts larger than 1/16 of the byte budget are skipped. Null labels and ids are ignored,
    and an id with conflicting labels is treated as toxic. If either class is missing from the
    sample, as with empty input, the model classifies every text as non-toxic.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = union_by_name(
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(*sample_order)
        .limit(int(fraction * sample_rows))
        for label, fraction in _CLASS_FRACTIONS.items()
    )
    candidates = materialize_parquet(
        documents.select("doc_id", _valid_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= sample_bytes // 16)
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    byte_budget = {
        label: fraction * sample_bytes for label, fraction in _CLASS_FRACTIONS.items()
    }
    selected_ids = []
    sizes = candidates.select(*sample_order, "toxic", F.octet_length("text")).collect()
    for _, doc_id, label, size in sorted(sizes):
        if size <= byte_budget[label]:
            byte_budget[label] -= size
            selected_ids.append(doc_id)
    ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    sample = sorted(candidates.join(F.broadcast(ids), "doc_id").collect())
    return fit([row.text for row in sample], [row.toxic for row in sample])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and ``worst_word`` for each input row.

    ``worst_word`` is the word index at which the most toxic window starts. The score depends only
    on the row's own text, which is never truncated. Null texts and texts without words score 0.
    Null ``doc_id`` values are preserved, and empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), _valid_text())
    schema = "doc_id bigint, score double, worst_word bigint"
    return texts.mapInArrow(partial(_score_partition, model), schema)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below ``threshold``, preserving all columns."""

    def make_predicate() -> Callable[[pa.Array], np.ndarray]:
        scorer = model.scorer()
        return lambda texts: scorer(texts)[0] < threshold

    return filter_by_text(documents, make_predicate, _SCORING_BLOCK_BYTES)


def save(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Write a model as Parquet, one row per array. ``folder`` must not already exist."""
    arrays = model.weights | {
        "evidence_slots": model.evidence_slots,
        "evidence": model.evidence,
    }
    rows = [
        (name, array.shape, array.ravel().astype(float).tolist())
        for name, array in arrays.items()
    ]
    schema = "name string, shape array<int>, values array<double>"
    spark.createDataFrame(rows, schema).write.parquet(folder)


def load(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load the model that ``save`` wrote to ``folder``."""
    rows = spark.read.parquet(folder).collect()
    arrays = {name: np.float32(values).reshape(shape) for name, shape, values in rows}
    slots = arrays.pop("evidence_slots").astype(np.int32)
    evidence = arrays.pop("evidence")
    return ToxicityModel(arrays, slots, evidence)


def _valid_text() -> Column:
    return F.make_valid_utf8(text()).alias("text")


def _score_partition(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scorer = model.scorer()
    for block in iter_text_blocks(batches, _SCORING_BLOCK_BYTES):
        scores, window_starts = scorer(block["text"])
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "score": scores, "worst_word": window_starts}
        )
