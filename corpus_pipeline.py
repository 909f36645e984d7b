"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last return the retained
documents with every input column, regardless of column names or null values.

Null text is treated as empty: it is not toxic, becomes an empty string in the second stage, and is
a near-duplicate of any other text without words. No stage truncates long texts. The first two
stages treat duplicate rows identically, and the third keeps one of them. Ties are broken by
ascending ``doc_id``, nulls last. Empty tables produce an empty result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import toxicity
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.line_dedup import drop_duplicate_lines
from shelfcast.llm.queries import packing_plan
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.tables import read_table
from shelfcast.session import materialize_steps


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return toxicity.drop_toxic(docs, toxicity.train(*training_tables))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document that contains it, and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each stage reads the previous stage's Parquet output.

    Each intermediate output is deleted once the next is written, so at most two exist at a time.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)
