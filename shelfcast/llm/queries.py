"""Query entry points that take (spark, folder) and run a corpus operator over a full table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import language_model, toxicity
from shelfcast.llm.decontamination import detect_contamination
from shelfcast.llm.documents import fold
from shelfcast.llm.line_dedup import deduplicate_lines
from shelfcast.llm.neighbours import find_nearest_neighbours
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.simhash import find_near_duplicate_groups
from shelfcast.llm.substring_dedup import remove_repeated_substrings
from shelfcast.llm.tables import read_table
from shelfcast.llm.token_counts import count_tokens, read_vocabulary
from shelfcast.llm.tokenizing import tokenize_and_split

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark passages, with matched items and minimum edit distance."""
    documents = read_table(spark, folder, "documents")
    return detect_contamination(
        documents, read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.size("overlaps").alias("n_items"),
        F.col("overlaps.item_id").alias("item_ids"),
        F.array_min("overlaps.edits").alias("fewest_edits"),
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics from removing every repeated 200-byte substring."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, query_every: int = 100
) -> DataFrame:
    """Find ten approximate nearest neighbours per vector with an id divisible by ``query_every``."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_every == 0)
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(
    spark: SparkSession, folder: str, held_out_fold: int = 0
) -> DataFrame:
    """Score each document's toxicity with a model trained on four of the five folds."""
    documents = read_table(spark, folder, "documents")
    is_held_out = fold() == held_out_fold
    model = toxicity.train(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def perplexity_scores(
    spark: SparkSession, folder: str, held_out_fold: int = 1
) -> DataFrame:
    """Score each document's perplexity with a trigram model trained on four of the five folds."""
    documents = read_table(spark, folder, "documents")
    is_held_out = fold().eqNullSafe(held_out_fold)
    model = language_model.train(documents.filter(~is_held_out))
    return language_model.score(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Count the bytes, words and unigram tokens in each document."""
    vocabulary = read_vocabulary(model_file or _get_tokenizer_path(COUNTING_VOCABULARY))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document deduplication statistics, keeping each line only in its first document."""
    return deduplicate_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    return packing_plan(read_table(spark, folder, "documents"), tokenizer_file)


def packing_plan(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack the given documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        documents, tokenizer_file or _get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
