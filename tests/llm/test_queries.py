"""Test the corpus queries on the sample tables against SQL and Python reference implementations."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfcast import catalog
from shelfcast.llm import queries
from tests.llm import test_substring_dedup
from tests.llm.corpus import tokenizer_file
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_packing import get_bin_loads
from tests.llm.test_simhash import (
    reference_fingerprint,
    reference_components,
    reference_edges,
)
from tests.support import assert_same_rows, collect_dict, collect_tuples


def read(data_dir, table, *columns):
    return collect_tuples(
        pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
    )


def fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def texts(small):
    return [
        (doc_id, text or "")
        for doc_id, text in read(small, "documents", "doc_id", "text")
    ]


def test_benchmark_contamination(spark, small, texts):
    items = read(small, "benchmark", "item_id", "text")
    item_ids_by_doc = collect_dict(
        queries.benchmark_contamination(spark, small), "doc_id", "item_ids"
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item_text in items
        if item_text in text
    }
    assert exact_matches and all(
        item_id in item_ids_by_doc[doc_id] for doc_id, item_id in exact_matches
    )
    assert len(item_ids_by_doc) == len(texts) and sum(
        map(len, item_ids_by_doc.values())
    ) <= 1.5 * len(exact_matches)


def test_repeated_substrings(spark, small, texts):
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            num_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, num_bytes, num_spans, retained_bytes in test_substring_dedup.brute_force(
            texts, 200
        )
    ]
    assert_same_rows(
        collect_tuples(queries.repeated_substrings(spark, small)), expected
    )


def test_embedding_neighbours(spark, small):
    ids, vectors = map(np.array, zip(*read(small, "embeddings", "vec_id", "embedding")))
    expected = {
        (query_id, vec_id)
        for query_id, query in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for vec_id in ids[np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]]
    }
    actual = collect_tuples(
        queries.embedding_neighbours(spark, small).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_simhash_groups(spark, small, texts):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    groups = reference_components(
        fingerprints.values(), reference_edges(fingerprints.values(), 2)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(collect_tuples(queries.simhash_groups(spark, small)), expected)


def test_toxicity_scores(spark, medium):
    labels = dict(read(medium, "labels", "doc_id", "toxic"))
    rows = collect_tuples(queries.toxicity_scores(spark, medium))
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            fold(doc_id) == 0,
            score >= 0.5,
        ) and 0 <= score <= 1
    is_correct = [
        labels[row[0]] == row[3] for row in rows if row[1] and row[0] in labels
    ]
    assert np.mean(is_correct) >= 0.94


def test_perplexity_scores(spark, small, texts):
    reference = ReferenceModel([text for doc_id, text in texts if fold(doc_id) != 1], 3)
    scores = queries.perplexity_scores(spark, small).toArrow()
    assert set(
        collect_tuples(scores.select(["doc_id", "held_out", "train_tokens"]))
    ) == {(doc_id, fold(doc_id) == 1, reference.words.total()) for doc_id, _ in texts}
    actual = collect_tuples(scores.drop_columns(["held_out", "train_tokens"]))
    assert_same_rows(actual, [reference.row(*row) for row in texts])


def test_token_counts(spark, small, texts):
    counts_df = queries.token_counts(spark, small).filter("n_tokens >= n_words")
    assert collect_dict(counts_df, "doc_id", "n_words") == {
        doc_id: len(text.split()) for doc_id, text in texts
    }


def test_repeated_lines(spark, small):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(small, "documents.parquet"))
        )
        expected = connection.sql(catalog.sql("repeated_lines")).fetchall()
    assert_same_rows(collect_tuples(queries.repeated_lines(spark, small)), expected)


def test_packed_pieces(spark, small, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, piece_idx, 2048 * piece_idx, len(piece), zlib.crc32(piece))
            )
    rows = collect_tuples(queries.packed_pieces(spark, small))
    assert_same_rows([row[:5] for row in rows], expected)
    loads = get_bin_loads([(row[5], row[6], row[3]) for row in rows], 2048)
    assert len(loads) <= 1.03 * sum(loads) / 2048
