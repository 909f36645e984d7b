"""Test the Kneser-Ney model against a pure-Python reference, plus its hash table storage."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyarrow import fs

from shelfcast.llm import language_model, storage
from shelfcast.llm.hash_arrays import HashTable, assign_shards, write_shard
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_tuples

START, END = "start", "end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.sums = {}
        for size in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[size] = [0, 0.5, 1, 1.5]
            if all(n[frequency] for frequency in range(1, 5)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[size] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[size]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = (
            [START] * (self.order - 1) + (text or "").encode().lower().split() + [END]
        )
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        if ngram[:-1] not in self.sums:
            backoff_mass = sum(
                discounts[min(frequency, 3)] for frequency in followers.values()
            )
            self.sums[ngram[:-1]] = backoff_mass, sum(followers.values())
        backoff_mass, total = self.sums[ngram[:-1]]
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / total

    def row(self, doc_id, text):
        ngrams = Counter(self.ngrams(text))
        total = self.words.total() + (len(self.words) + 1) / 2
        counts = [self.words[ngram[-1]] for ngram in ngrams.elements()]
        base_score = math.fsum(math.log10((count + 0.5) / total) for count in counts)
        score = math.fsum(
            n * math.log10(self.probability(ngram)) for ngram, n in ngrams.items()
        )
        return (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def generate_phrase_texts(count):
    rng = Random(7)
    phrases = [generate_text(rng, rng.randint(1, 4)) for _ in range(150)] + [
        "Longer-Than-Sixteen-Bytes"
    ]
    weights = [1 / rank for rank in range(1, len(phrases) + 1)]
    return [
        "\n".join(rng.choices(phrases, weights, k=rng.randint(0, 14)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("order", "shard_text_bytes"), [(2, 10**6), (3, 900), (4, 6000)]
)
def test_scores_match_reference_model(spark, order, shard_text_bytes):
    rows = list(enumerate(generate_phrase_texts(130)))
    train_rows = [*rows[:100], rows[0], (200, None), (None, "\0 É x " + "q" * 30_000)]
    model = language_model.train(
        documents(spark, train_rows), None, order, shard_text_bytes, 6
    )
    reference = ReferenceModel([text for _, text in train_rows], order)
    eval_rows = [*rows[80:], *make_edge_case_rows()]
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.words.total(),
        len(reference.words),
    )
    actual = collect_tuples(language_model.score(documents(spark, eval_rows), model))
    assert_same_rows(actual, [reference.row(*row) for row in eval_rows])


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel(generate_phrase_texts(100), 3)
    for context in [
        (START, START),
        (b"never", b"seen"),
        *list(reference.followers)[:5],
    ]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.words, b"unknown"]
        )
        assert total == pytest.approx(1)


def test_saved_model_beats_unigram_baseline_on_held_out_texts(spark, tmp_path):
    rows = list(enumerate(generate_phrase_texts(300)))
    model_dir = str(tmp_path / "a model")
    language_model.train(documents(spark, rows[:250]), model_dir)
    scores_df = language_model.score(
        documents(spark, rows[250:]), language_model.load(spark, model_dir)
    )
    model_score, base_score = scores_df.groupBy().sum("score", "base_score").first()
    assert model_score > 0.7 * base_score
    with pytest.raises(FileExistsError):
        language_model.train(documents(spark, rows), model_dir)


def test_handles_empty_inputs(spark):
    model = language_model.train(documents(spark, []))
    assert language_model.score(documents(spark, []), model).count() == 0
    scores_df = language_model.score(documents(spark, [(1, "any words")]), model)
    assert collect_tuples(scores_df) == [(1, 3, 0, 0.0, 0.0, 1.0)]


@pytest.mark.parametrize("whole_keys", [False, True])
def test_hash_table_lookup_returns_stored_values(tmp_path, whole_keys):
    rng = np.random.default_rng(8)
    keys = np.sort(rng.integers(0, 2**64, 20_000, np.uint64))
    values = np.stack(
        [rng.integers(1, 2**40, len(keys)), rng.integers(0, 3, len(keys))]
    )
    values[:, 1::2] = 0
    for shard in range(3):
        shard_mask = (assign_shards(keys, 3) == shard) & (values[0] > 0)
        write_shard(
            str(tmp_path),
            shard,
            keys[shard_mask],
            list(values[:, shard_mask]),
            whole_keys,
        )
    assert np.array_equal(
        HashTable(str(tmp_path), 3).look_up(keys[::-1]), values[:, ::-1]
    )


def test_remote_file_is_downloaded_once_and_memory_mapped(spark, tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    original_resolve = storage._resolve
    remote_path = "store://folder/file"
    monkeypatch.setattr(
        storage,
        "_resolve",
        lambda path: (
            (remote_fs, "folder/file")
            if path == remote_path
            else original_resolve(path)
        ),
    )
    for content in (b"first", b"later"):
        with storage.create(remote_path) as stream:
            stream.write(content)
        assert storage.memory_map(remote_path).read() == b"first"
