"""Perplexity scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model stores every training n-gram, without pruning or quantisation. Workers memory-map its
tables from a shared directory, so scoring requires no shuffle and only a few aggregates are ever
collected to the driver.

    P(w | h) = (count(hw) - D(count(hw)) + backoff_mass(h) * P(w | h')) / total(h)

``h'`` is the context ``h`` without its first word, and ``backoff_mass(h)`` is the sum of the
discounts of the words that follow ``h``. An unseen context backs off to the lower-order
probability. The base case is the uniform distribution over the vocabulary plus one unknown token.
Texts are padded with start tokens, which are never predicted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sizes_to_offsets
from shelfcast.llm.documents import iter_text_blocks, to_utf8_texts
from shelfcast.llm.hash_arrays import HashTable, open_shard, hash_rows
from shelfcast.llm.ngram_counts import ShardLayout, tokenize, write_counts
from shelfcast.session import create_scratch_dir
from shelfcast.sources import files

ORDER = 3
SHARD_TEXT_BYTES = 6 << 20
FAN_OUT = 256

_NGRAM_SHARDS_PER_WORD_SHARD = 8
_METADATA_FILE = "model.json"
# Fallback for when the counts of counts are too sparse to estimate valid discounts.
_DEFAULT_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's table layout, per-order discounts and unigram statistics."""

    layout: ShardLayout
    discounts: list[list[float]]
    train_tokens: int
    vocabulary_size: int
    unigram_total: int
    unigram_reserved: float


def train(
    documents: DataFrame,
    model_dir: str | None = None,
    order: int = ORDER,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train a model on all documents and save it to a new ``model_dir`` (temporary by default).

    Each text is tokenised into words, with A-Z lower-cased, plus one end token. Null and empty
    texts contribute only the end token, and duplicate rows are counted each time. Empty input
    produces a model that treats every token as unknown.

    ``shard_text_bytes`` and ``fan_out`` do not affect scores. Each worker needs about 40 times
    ``shard_text_bytes`` of memory. Increase it for large corpora, as fewer shards score faster.
    """
    if min(order, fan_out) < 2:
        raise ValueError("The order and the fan-out must be at least 2.")
    spark = documents.sparkSession
    texts = to_utf8_texts(documents)
    model_dir = files.qualify_path(
        spark, model_dir or f"{create_scratch_dir(spark)}/model"
    )
    if files.exists(spark, model_dir):
        raise FileExistsError(f"{model_dir} exists already")
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    ngram_shards = 1 + total_bytes // shard_text_bytes
    word_shards = 1 + ngram_shards // _NGRAM_SHARDS_PER_WORD_SHARD
    layout = ShardLayout(
        model_dir, order, word_shards, ngram_shards, shard_text_bytes, fan_out
    )
    write_counts(texts, layout)

    stats = _compute_counts_of_counts(spark, layout)
    discounts = [
        _estimate_discounts(counts_of_counts) for _, _, *counts_of_counts in stats
    ]
    unigram_total, vocab_size, n1, n2, _, _ = stats[0]
    backoff_mass = float(np.dot(discounts[0], [n1, n2, vocab_size - n1 - n2]))
    model = LanguageModel(
        layout, discounts, stats[-1][0], vocab_size, unigram_total, backoff_mass
    )
    files.create_text_file_atomically(
        spark, f"{model_dir}/{_METADATA_FILE}", json.dumps(asdict(model))
    )
    return model


def load(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load the model that ``train`` saved to ``model_dir``."""
    metadata = json.loads(files.read_text(spark, f"{model_dir}/{_METADATA_FILE}"))
    layout = ShardLayout(
        **metadata["layout"] | {"folder": files.qualify_path(spark, model_dir)}
    )
    return LanguageModel(**metadata | {"layout": layout})


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the full text's log10 probability (``score``) and ``perplexity`` for each input row.

    ``n_known`` is how many of the ``n_tokens`` were seen in training. ``base_score`` is a baseline:
    the log10 probability under a unigram model with add-0.5 smoothing. Null or empty text is
    scored as a single end token. Rows are scored independently, a null ``doc_id`` is preserved,
    and empty input returns no rows.
    """
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    scored = to_utf8_texts(documents).mapInArrow(
        partial(_score_partition, model), schema
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _compute_counts_of_counts(
    spark: SparkSession, layout: ShardLayout
) -> list[list[int]]:
    """Return each order's total count, distinct n-gram count and counts of counts for 1 to 4."""

    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for order in range(
                1 if shard_id < layout.word_shards else 2, layout.order + 1
            ):
                shard = open_shard(layout.place(order)[0], shard_id)
                counts, weights = shard.columns[0].astype(np.int64), np.bincount(
                    shard.row_numbers
                )
                measures = [counts, counts > 0, *(counts == k for k in range(1, 5))]
                stats = [order, *(int(weights @ measure) for measure in measures)]
                yield pa.record_batch([[value] for value in stats], names=columns)

    columns = ["order", "total", "ngrams", "once", "twice", "thrice", "four_times"]
    schema = ", ".join(f"`{name}` bigint" for name in columns)
    stats = spark.range(layout.ngram_shards).mapInArrow(compute_shard_stats, schema)
    return [
        list(row[1:])
        for row in sorted(stats.groupBy("order").sum(*columns[1:]).collect())
    ]


def _estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the discounts D1, D2 and D3+ from the numbers of n-grams seen 1 to 4 times."""
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        n - (n + 1) * ratio * counts_of_counts[n] / counts_of_counts[n - 1]
        for n in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _score_partition(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    layout = model.layout
    vocabulary = HashTable(*layout.place())
    tables = [HashTable(*layout.place(order)) for order in range(1, layout.order + 1)]
    base_total = model.train_tokens + 0.5 * (model.vocabulary_size + 1)
    for block in iter_text_blocks(batches, layout.shard_text_bytes // 2):
        tokens = tokenize(block["text"], layout.order - 1)
        word_ids, frequencies = vocabulary.look_up(tokens.hashes)
        is_target = ~tokens.is_padding
        starts = sizes_to_offsets(tokens.per_text)[:-1]
        probs = _compute_token_probabilities(model, tables, word_ids, tokens.sequence)[
            is_target
        ]
        words = tokens.sequence[is_target]
        base_scores = np.log10((frequencies + 0.5) / base_total)
        yield pa.record_batch(
            {
                "doc_id": block["doc"].field("doc_id"),
                "n_tokens": tokens.per_text,
                "n_known": np.add.reduceat(
                    (frequencies > 0)[words], starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(base_scores[words], starts),
                "score": np.add.reduceat(np.log10(probs), starts),
            }
        )


def _compute_token_probabilities(
    model: LanguageModel,
    tables: list[HashTable],
    word_ids: np.ndarray,
    sequence: np.ndarray,
) -> np.ndarray:
    """Compute the probability of each token in ``sequence``, which indexes into ``word_ids``."""
    discounts = np.pad(model.discounts, ((0, 0), (1, 0)))
    counts, total, *successor_counts = tables[0].look_up(hash_rows([word_ids]))
    probs = np.full(len(word_ids), 1 / (model.vocabulary_size + 1))
    if model.unigram_total:
        discounted_counts = counts - discounts[0][np.minimum(counts, 3)]
        probs = (
            discounted_counts + model.unigram_reserved * probs
        ) / model.unigram_total
    probs = probs[sequence]
    token_ids = word_ids[sequence]
    total = total[sequence]
    backoff_mass = _compute_backoff_mass(discounts[1], successor_counts)[sequence]

    for context_len, table in enumerate(tables[1:], 1):
        ngrams = [
            token_ids[i : len(token_ids) - context_len + i]
            for i in range(context_len + 1)
        ]
        counts, *context_stats = table.look_up(hash_rows(ngrams))
        lower_order_probs = probs[context_len:]
        mass = (
            counts
            - discounts[context_len][np.minimum(counts, 3)]
            + backoff_mass[:-1] * lower_order_probs
        )
        np.divide(mass, total[:-1], out=lower_order_probs, where=total[:-1] > 0)
        if context_stats:
            total = context_stats[0]
            backoff_mass = _compute_backoff_mass(
                discounts[context_len + 1], context_stats[1:]
            )
    return probs


def _compute_backoff_mass(
    discounts: np.ndarray, successor_counts: Sequence[np.ndarray]
) -> np.ndarray:
    return sum(
        discount * count for discount, count in zip(discounts[1:], successor_counts)
    )
