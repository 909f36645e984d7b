"""Test suffix arrays against a naive sort, and substring deduplication against brute force."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.substring_dedup import remove_repeated_substrings
from shelfcast.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_tuples


def brute_force(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield doc_id, len(text), num_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = remove_repeated_substrings(documents(spark, rows), min_length, **options)
    actual = collect_tuples(
        actual.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")
    )
    assert Counter(actual) == Counter(brute_force(rows, min_length))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"\0" * 40]))
    | st.lists(st.binary())
)
def test_suffix_and_lcp_arrays_match_reference(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert build_lcp_array(data, suffix_array).tolist() == expected


def test_handles_min_length_boundary_and_edge_case_rows(spark):
    rng = Random(1)
    letters = "".join(rng.choices("abcdefghij", k=1000))
    at_threshold = letters[:200]
    below_threshold = letters[200:399]
    split_passage = letters[400:700]
    intra_doc_repeat = letters[700:]
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
        f"{intra_doc_repeat}-{intra_doc_repeat}",
    ]
    texts += [
        split_passage[:150],
        split_passage[150:],
        split_passage,
        "z" * 200,
        "y" * 201,
        "xw" * 101,
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 200)


def test_frequent_anchors_are_split_across_shards_and_merged(spark):
    rng = Random(2)
    passage = generate_text(rng, 40)
    contexts = [generate_text(rng, 12) for _ in range(90)]
    texts = [
        f"{rng.choice(contexts)} {passage} {rng.choice(contexts)}" for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], 200, shard_bytes=1500
    )


@pytest.mark.parametrize(("length", "shard_bytes"), [(1, 50), (12, 40), (14, 4000)])
def test_matches_brute_force_on_random_small_alphabet_texts(spark, length, shard_bytes):
    rng = Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randint(0, 120))) for _ in range(80)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), length, shard_bytes=shard_bytes
    )


def test_split_multibyte_character_becomes_replacement_character(spark):
    result_df = remove_repeated_substrings(
        documents(spark, [(1, "abcdefghé"), (2, "abcdefghè")]), 8
    )
    assert collect_tuples(result_df.select("text")) == [("�",)] * 2


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
