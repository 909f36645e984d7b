"""Test trie-based token counting against exhaustive word segmentation."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.token_counts import (
    WORD_START,
    UnigramCounter,
    count_tokens,
    read_vocabulary,
    iter_trie_levels,
)
from tests.llm.corpus import documents, make_edge_case_rows, tokenizer_file
from tests.support import collect_tuples

PIECES = st.text(f"ab{WORD_START}é", min_size=1, max_size=4)


def enumerate_segmentations(word, vocabulary):
    """Yield (score, negated token count) for every segmentation of the word."""
    if not word:
        yield 0.0, 0
        return
    num_bytes = len(word[0].encode())
    byte_score = min(vocabulary.values(), default=0) - 10
    prefix_matches = [
        (len(piece), score, 1)
        for piece, score in vocabulary.items()
        if word.startswith(piece)
    ]
    for length, score, num_tokens in [
        *prefix_matches,
        (1, num_bytes * byte_score, num_bytes),
    ]:
        for suffix_score, negated_suffix_count in enumerate_segmentations(
            word[length:], vocabulary
        ):
            yield score + suffix_score, negated_suffix_count - num_tokens


@settings(deadline=None, database=None)
@given(
    st.dictionaries(PIECES, st.integers(-6, -1).map(float), max_size=25),
    st.lists(st.text("abé😀", min_size=1, max_size=7), max_size=15),
)
def test_counts_match_highest_scoring_segmentation(vocabulary, words):
    expected = [
        -max(enumerate_segmentations(WORD_START + word, vocabulary))[1]
        for word in words
    ]
    assert UnigramCounter(vocabulary).count(words * 2).tolist() == expected * 2


def test_common_prefixes_share_trie_nodes():
    characters = np.array(list(b"aaab" + b"aaac" + b"aa" + b"aaab"))
    levels = list(iter_trie_levels(characters, np.array([0, 4, 8, 10, 14])))
    assert [bytes(symbols.tolist()) for _, symbols, _, _ in levels] == [
        b"a",
        b"a",
        b"a",
        b"bc",
    ]
    assert [dict(zip(*level[2:])) for level in levels] == [
        {},
        {2: 0},
        {},
        {0: 0, 1: 1, 3: 0},
    ]


def test_counts_edge_case_rows_with_real_vocabulary(spark):
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    assert sum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    byte_score = min(vocabulary.values()) - 10

    @cache
    def count_viterbi_tokens(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            num_bytes = len(word[end - 1].encode())
            candidates = [
                (best[-1][0] + num_bytes * byte_score, best[-1][1] - num_bytes)
            ]
            for start in range(max(0, end - 20), end):
                if word[start:end] in vocabulary:
                    candidates.append(
                        (
                            best[start][0] + vocabulary[word[start:end]],
                            best[start][1] - 1,
                        )
                    )
            best.append(max(candidates))
        return -best[-1][1]

    rows = [(1, "the cat sat"), *make_edge_case_rows()]
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        num_tokens = sum(count_viterbi_tokens(WORD_START + word) for word in words)
        tokens_per_word = num_tokens / len(words) if words else None
        expected.append(
            (
                doc_id,
                len((text or "").encode()),
                len(words),
                num_tokens,
                tokens_per_word,
            )
        )
    assert expected[0] == (1, 11, 3, 3, 1.0)
    assert Counter(
        collect_tuples(count_tokens(documents(spark, rows), vocabulary))
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), {}).count() == 0
