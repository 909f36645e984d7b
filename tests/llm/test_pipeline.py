"""Test that each pipeline stage handles its target documents and leaves the others unchanged."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.session import materialize_parquet
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_dict, column, collect_tuples

TOXIC, SHARES_A_LINE, NEAR_COPY, LEAKS, EXACT_COPY = range(1000, 1005)
LABELLED_IDS = range(120)


@pytest.fixture(scope="module")
def rows():
    rng = Random(16)

    def make_text(is_toxic):
        # Nonsense words stand in for toxic language.
        return f"{generate_text(rng, 20)} {'grobnik ba flarg ' * is_toxic}{generate_text(rng, 20)}"

    long_text = generate_text(rng, 4000)
    texts_by_id = {
        500: long_text,
        501: f"A footer that two texts share\n{make_text(False)}",
        TOXIC: make_text(True),
        SHARES_A_LINE: "Its very own words\n  a footer that two texts SHARE",
        NEAR_COPY: f"{long_text} more",
        LEAKS: f"{make_text(False)} {generate_text(Random(17), 40)} {make_text(False)}",
        EXACT_COPY: long_text,
    }
    return [
        *((doc_id, make_text(doc_id % 4 == 0)) for doc_id in LABELLED_IDS),
        (499, ""),
        *texts_by_id.items(),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.lit(None).cast("bigint")
        ),
        "labels": spark.range(len(LABELLED_IDS)).selectExpr(
            "id AS doc_id", "int(id % 4 = 0) AS toxic"
        ),
        "benchmark": spark.createDataFrame(
            [(1, generate_text(Random(17), 40))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/full/{name}.parquet")
        df.limit(0).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def steps(spark, folder):
    """Return the input DataFrame followed by the materialized output of each stage."""
    stage_dfs = [spark.read.parquet(f"{folder}/full/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_parquet(stage(spark, stage_dfs[-1], f"{folder}/full"))
        )
    return stage_dfs


def lost(stage_dfs, stage_idx):
    before, after = (
        Counter(column(df, "doc_id")) for df in stage_dfs[stage_idx - 1 : stage_idx + 1]
    )
    assert not after - before and stage_dfs[stage_idx].dtypes == stage_dfs[0].dtypes
    return sorted((before - after).elements())


def test_drops_toxic_documents(steps):
    assert lost(steps, 1) == [*LABELLED_IDS[::4], TOXIC]


def test_removes_duplicate_lines_without_dropping_documents(steps):
    assert lost(steps, 2) == []
    changed_df = steps[2].filter(F.col("doc_id").isin(SHARES_A_LINE, EXACT_COPY))
    assert collect_dict(changed_df, "text", "n_chars") == {
        "Its very own words": 18,
        "": 0,
    }


def test_drops_near_duplicates_and_treats_blank_texts_as_one_group(steps):
    assert lost(steps, 3) == [NEAR_COPY, EXACT_COPY, 9000, 9001, 9002, 9008]


def test_drops_contaminated_documents(steps):
    assert lost(steps, 4) == [LEAKS]


def test_packs_all_remaining_documents(steps):
    first_pieces_df = steps[5].filter("piece = 0")
    assert Counter(column(first_pieces_df, "doc_id")) == Counter(
        column(steps[4], "doc_id")
    )
    assert (
        max(
            num_tokens
            for _, num_tokens in collect_tuples(
                steps[5].groupBy("sequence_id").sum("length")
            )
        )
        == 2048
    )


def test_handles_empty_inputs(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0
