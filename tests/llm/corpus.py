"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import os
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu ñé ßü 語".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "line",
    "score",
    "count",
    "fingerprint",
    "start",
    "length",
    "piece",
)


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, a reused ID and a null ID."""
    rng = Random(first_id)
    duplicate_text = generate_text(rng, 60)
    texts = [
        None,
        "",
        " \t\r\n ",
        "\0",
        "x",
        "😀 Ünï code",
        generate_text(rng, 30_000),
        "q" * 30_000,
    ]
    rows = list(enumerate([*texts, duplicate_text, generate_text(rng, 50)], first_id))
    return [
        *rows,
        rows[-2],
        (rows[-1][0], generate_text(rng, 50)),
        (None, generate_text(rng, 50)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra null columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).repartition(num_partitions)
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(None).cast("string"))
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
