"""Test line deduplication and the incremental line index against a brute-force reference."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.llm.line_dedup import LineIndex, deduplicate_lines, drop_duplicate_lines
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_dict, physical_plan, collect_tuples


def brute_force(rows):
    def line_key(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    first_doc_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(line_key(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(line_key(line)) < 10 or first_doc_by_line[line_key(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def corpus(num_docs):
    rng = Random(5)
    lines = [generate_text(rng, 4) for _ in range(40)]
    lines += [
        "",
        "ten chars.",
        " TEN CHARS.\r",
        "nine char",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
    ]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=8)))
        for doc_id in range(-3, num_docs - 3)
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_regardless_of_batch_count(spark, batches):
    rows = [
        *corpus(40),
        *make_edge_case_rows(),
        (None, "ten chars."),
        (2**62 + 1, "ten chars.\n" * 20_000),
    ]
    actual = collect_tuples(deduplicate_lines(documents(spark, rows), batches=batches))
    assert Counter(actual) == Counter(brute_force(rows))


def test_drop_duplicate_lines_preserves_schema(spark):
    input_df = documents(
        spark, [(1, "the same line"), (2, "own\nThe same line"), (3, None)]
    )
    deduplicated_df = drop_duplicate_lines(input_df, batches=1)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_dict(deduplicated_df, "doc_id", "text") == {
        1: "the same line",
        2: "own",
        3: "",
    }


def test_batches_are_compacted_and_can_be_replayed(spark, warehouse):
    rows = corpus(15)
    index = LineIndex(warehouse, buckets=3)
    expected = {doc_id: text for doc_id, _, _, text in brute_force(rows)}
    for batch in (0, 1, 2, 3, 4, 1):
        batch_rows = rows[3 * batch : 3 * batch + 3]
        deduplicated_df = index.deduplicate(documents(spark, batch_rows), batch)
        assert collect_dict(deduplicated_df, "doc_id", "text") == {
            doc_id: expected[doc_id] for doc_id, _ in batch_rows
        }
    assert index.runs_before(5) == [range(4, 5), range(0, 4)]
    assert len(LineIndex(warehouse, 3, fanout=4).runs_before(1000)) == 10


def test_rejects_out_of_order_batch(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        LineIndex(warehouse, buckets=2).deduplicate(
            documents(spark, corpus(4)), batch=1
        )


def test_merges_bucketed_runs_without_shuffling_them(spark, warehouse, monkeypatch):
    index = LineIndex(warehouse, buckets=8, fanout=4)
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def record_plan_and_save(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", record_plan_and_save)
    for batch in range(3):
        index.deduplicate(documents(spark, corpus(6)), batch)
    assert plans[2].count("SortMergeJoin") == plans[2].count("Bucketed: true") == 2


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0
