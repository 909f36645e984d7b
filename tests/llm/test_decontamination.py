"""Test the q-gram filter and banded alignment against brute-force edit distance."""

from random import Random

import numpy as np
import pytest

from shelfcast.llm import qgram_filter
from shelfcast.llm.decontamination import detect_contamination, drop_contaminated
from shelfcast.llm.qgram_filter import (
    PassageIndex,
    MatchTolerance,
    build_folding_table,
    normalise,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_tuples


def apply_random_edits(rng, text, num_edits, alphabet="abcd"):
    """Apply random character substitutions, insertions and deletions to the text."""
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(text)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def min_edit_distance(passage, text):
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def brute_force(texts, items, tolerance):
    matches = {}
    for item_idx, item in enumerate(items):
        length = min(len(item), tolerance.passage_chars)
        starts = {*range(0, len(item) - length, tolerance.stride), len(item) - length}
        for row_idx, text in enumerate(
            texts if len(item) >= tolerance.min_chars else []
        ):
            edits = min(
                min_edit_distance(item[start : start + length], text)
                for start in starts
            )
            if edits <= tolerance.edits(np.int64(length)):
                matches[row_idx, item_idx] = edits
    return matches


@pytest.mark.parametrize("hits_at_once", [40, 1 << 20])
@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(24, 5, 0.17, 4, 10), MatchTolerance(40, 7, 0.0)],
)
def test_filter_has_no_false_negatives_or_false_positives(
    monkeypatch, tolerance, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(hits_at_once)

    def generate_letters(count):
        return "".join(rng.choices("abcd", k=count))

    items = ["", "ab" * 30, *map(generate_letters, (5, 12, 33, 50, 80, 81, 130))]
    texts = ["", "ab" * 70, items[-1][:40], items[-1][40:80]]
    for item in rng.choices(items[1:], k=60):
        edited = apply_random_edits(
            rng, item[rng.randrange(len(item) // 3) :] + "a" * 12, rng.randint(0, 12)
        )
        texts.append(
            generate_letters(rng.choice([0, 30]))
            + edited[:-12]
            + generate_letters(rng.choice([0, 30]))
        )

    folding_table, matches = build_folding_table(), {}
    index = PassageIndex(normalise(items, folding_table), tolerance)
    for occurrences in index.occurrences(normalise(texts, folding_table)):
        for row_idx, item, _, _, edits in occurrences.T.tolist():
            matches[row_idx, item] = min(edits, matches.get((row_idx, item), edits))
    assert matches == brute_force(texts, items, tolerance)
    assert matches


@pytest.fixture(scope="module")
def planted():
    rng = Random(6)
    items = [generate_text(rng, 40) for _ in range(4)]
    reformatted = items[1].title().replace(" ", ",\n ")
    leaked_passages = [
        items[0],
        reformatted,
        apply_random_edits(rng, items[2], 12),
        items[3][50:150],
    ]
    rows = list(
        enumerate(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for passage in leaked_passages
        )
    )
    rows += [
        (4, f"{generate_text(rng, 120_000)} {items[0]}"),
        (5, items[0][:60]),
        rows[0],
        *make_edge_case_rows(),
    ]
    return rows, [
        *enumerate(items),
        (0, items[0]),
        (7, None),
        (8, ""),
        (9, "ba"),
        (None, "?!" * 30),
    ]


@pytest.mark.parametrize("block_chars", [600, 10**6])
def test_detects_leaked_passages_and_their_offsets(spark, planted, block_chars):
    rows, items = planted
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    actual = collect_tuples(
        detect_contamination(
            documents(spark, rows), benchmark_df, block_chars=block_chars
        )
    )
    assert len(actual) == len(rows)
    overlaps_by_doc = {
        doc_id: overlaps for doc_id, contaminated, overlaps in actual if contaminated
    }
    item_ids_by_doc = {
        doc_id: [overlap["item_id"] for overlap in overlaps_by_doc[doc_id]]
        for doc_id in overlaps_by_doc
    }
    assert item_ids_by_doc == {0: [0], 1: [1], 2: [2], 3: [3], 4: [0]}
    assert (
        rows[4][1][overlaps_by_doc[4][0]["start"] : overlaps_by_doc[4][0]["stop"]]
        == items[0][1]
    )


@pytest.mark.parametrize("block_chars", [600, 10**6])
def test_drop_contaminated_preserves_clean_rows_and_schema(spark, planted, block_chars):
    input_df = documents(spark, planted[0])
    benchmark_df = spark.createDataFrame(planted[1], "item_id bigint, text string")
    clean_df = drop_contaminated(input_df, benchmark_df, block_chars=block_chars)
    assert clean_df.dtypes == input_df.dtypes
    assert clean_df.count() == len(planted[0]) - 6


def test_handles_empty_inputs(spark):
    benchmark_df = spark.createDataFrame([], "item_id bigint, text string")
    assert collect_tuples(
        detect_contamination(documents(spark, [(1, "text " * 50)]), benchmark_df)
    ) == [(1, False, [])]
    assert detect_contamination(documents(spark, []), benchmark_df).count() == 0
