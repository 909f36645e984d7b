"""Test bin-packing lower bounds against optimal packings, and the document-sequence round trip."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.bin_packing import best_fit_decreasing, compute_lower_bound
from shelfcast.llm.packing import pack_pieces, assemble_sequences
from shelfcast.llm.tokenizing import tokenize_and_split
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenizer_file,
)
from tests.support import collect_tuples


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)} | {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(min_bin_count(rest, capacity, candidate) for candidate in candidates)


def get_bin_loads(placements, capacity):
    """Return sorted bin loads from (bin, offset, length) tuples, asserting no gaps or overflow."""
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert max(loads.values(), default=0) <= capacity
    return sorted(loads.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 25), st.data())
def test_best_fit_matches_reference_and_lower_bound_holds(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=8))
    expected = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in expected if load + length <= capacity), default=0
        )
        expected = sorted((Counter(expected) - Counter([best_fit_load])).elements()) + [
            best_fit_load + length
        ]
    bins, offsets = best_fit_decreasing(np.array(lengths, int), capacity)
    assert get_bin_loads(zip(bins, offsets, lengths), capacity) == sorted(expected)
    lower_bound = compute_lower_bound(np.array(lengths, int), capacity)
    assert sum(lengths) / capacity <= lower_bound <= min_bin_count(lengths, capacity)


def test_lower_bound_is_tighter_than_volume_bound():
    assert compute_lower_bound(np.array([34] * 30), 100) == 15
    assert compute_lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_token_ids(spark, name):
    rng = Random(9)
    texts = ["It's <|endoftext|> ΟΔΟΣ é ́ a\x1cb ^ x^ 12", "a " * 63, "a " * 64]
    rows = [
        *enumerate(texts + [generate_text(rng, rng.randint(1, 30)) for _ in range(50)]),
        *make_edge_case_rows(),
    ]
    tokenizer, expected = Tokenizer.from_file(tokenizer_file(name)), []
    for doc_id, text in rows:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected += [
            (doc_id, start // 64, start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]

    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), tokenizer_file(name), 64), 64, 700
    )
    pieces = collect_tuples(packed_df.select("doc_id", "piece", "start", "ids"))
    assert Counter(
        (*row[:3], tuple(np.frombuffer(row[3], "<u4"))) for row in pieces
    ) == Counter(expected)
    unpacked = []
    for _, length, doc_ids, offsets, token_ids in collect_tuples(
        assemble_sequences(packed_df)
    ):
        assert len(token_ids) == 4 * length <= 4 * 64
        unpacked += zip(
            doc_ids, map(tuple, np.split(np.frombuffer(token_ids, "<u4"), offsets[1:]))
        )
    assert Counter(unpacked) == Counter(
        (doc_id, token_ids) for doc_id, _, _, token_ids in expected
    )


def test_exchanging_pieces_across_partitions_reduces_sequence_count(spark):
    rng = Random(10)
    rows = [
        (doc_id, 0, rng.randint(18, 45), "kept", "replaced") for doc_id in range(1500)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, piece int, length int, row string, offset string"
    )

    def collect_placements(df, exchanges):
        packed_df = pack_pieces(df, 100, partition_pieces=40, exchanges=exchanges)
        return sorted(
            collect_tuples(
                packed_df.select("sequence_id", "offset", "length", "doc_id", "row")
            )
        )

    baseline = collect_placements(pieces_df, 0)
    exchanged = collect_placements(pieces_df, 2)
    assert sorted(row[3:] for row in exchanged) == [
        (doc_id, "kept") for doc_id in range(1500)
    ]
    loads_before, loads_after = (
        get_bin_loads([row[:3] for row in placements], 100)
        for placements in (baseline, exchanged)
    )
    assert len(loads_after) < len(loads_before)
    assert collect_placements(pieces_df.repartition(5), 2) == exchanged


def test_rejects_oversized_piece(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 101)], "doc_id bigint, piece int, length int"
    )
    with pytest.raises(Exception, match="from 1 to 100"):
        pack_pieces(pieces_df, 100)


def test_handles_empty_input(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), tokenizer_file("word_bpe_49k.json")
    )
    assert assemble_sequences(pack_pieces(pieces_df)).count() == 0
