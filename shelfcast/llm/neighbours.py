"""Approximate nearest neighbour search using multiprobe cross-polytope LSH and exact reranking.

Each vector is hashed to one bucket per table, and each query to the buckets it probes. The two
sides are cogrouped by bucket, and each bucket emits only its top k per query. Tables are searched a
few at a time to avoid storing one copy of the vectors per table on disk at once. The bucket count
scales with the data, and buckets with too many vectors or queries are split into bounded blocks.

The required number of probes depends on the data. It is tuned on a bounded sample of the queries
against brute-force ground truth, which is used only to choose that parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import chunk_by_size, concat_ranges, find_run_starts
from shelfcast.llm.cross_polytope import CrossPolytopeTables
from shelfcast.operators.reshape import union_by_name
from shelfcast.session import releasing_shuffles, materialize_parquet

DEFAULT_NUM_NEIGHBOURS = 10

_PAIRS_PER_BATCH = 1 << 19
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the LSH search.

    The probe count is tuned to reach ``target_recall`` on at most ``sample_queries`` queries.
    Buckets are sized for ``bucket_rows`` on average. A task holds up to about ``max_bucket_rows``
    vectors and as many queries; neither that limit nor ``tables_per_pass`` affects the result.
    """

    tables: int = 8
    tables_per_pass: int = 2
    bucket_rows: int = 256
    max_bucket_rows: int = 4096
    target_recall: float = 0.97
    sample_queries: int = 100
    min_probes: int = 4


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision
    Euclidean distance between the original vectors. Ties are broken by the smaller id, and a query
    never matches its own id.

    A row is dropped if its id is null, or its vector is null, all zeros, has a null or non-finite
    component, or does not have the most common dimension. Duplicate ids count once, at their
    minimum distance. The result is empty if either input is empty.
    """
    spark, (vectors, queries, dimension) = (
        vectors.sparkSession,
        _filter_to_common_dimension(vectors, queries),
    )
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        settings.sample_queries
    )
    sample = sample.toArrow().combine_chunks()
    if not sample.num_rows:
        return _rank_top_k(spark.createDataFrame([], _PAIR_SCHEMA), k)
    with releasing_shuffles(spark):
        vectors, queries = materialize_parquet(
            prune_duplicate_vectors(vectors, k)
        ), materialize_parquet(queries)
    num_vectors = vectors.count()
    tables = CrossPolytopeTables(
        dimension, settings.tables, num_vectors // settings.bucket_rows
    )
    num_probes = _estimate_num_probes(
        tables, sample, _brute_force_knn(vectors, sample, k).toArrow(), settings
    )
    # Most buckets are empty on a small dataset, so probe enough of them to return k neighbours.
    num_probes = min(
        tables.buckets, max(num_probes, 4 * k * tables.buckets // num_vectors)
    )

    def hash_inputs(table_ids: range) -> tuple[DataFrame, DataFrame]:
        return _assign_buckets(vectors, tables, table_ids, 1), _assign_buckets(
            queries, tables, table_ids, num_probes
        )

    all_table_ids = range(settings.tables)
    results = []
    with releasing_shuffles(spark):
        skewed_buckets = materialize_parquet(
            find_skewed_buckets(*hash_inputs(all_table_ids), settings.max_bucket_rows)
        )
        for start in all_table_ids[:: settings.tables_per_pass]:
            hashed_vectors, hashed_queries = hash_inputs(
                all_table_ids[start : start + settings.tables_per_pass]
            )
            results.append(
                materialize_parquet(
                    _search_buckets(
                        hashed_vectors, hashed_queries, skewed_buckets, k
                    ).drop("rank")
                )
            )
    return _rank_top_k(union_by_name(results), k)


def prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Ties are broken by the smaller id and a query excludes only its own id, so the smallest
    ``k + 1`` ids per embedding are sufficient. Each task prunes its duplicates before the shuffle.
    """
    rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", rank).filter(F.col("place") <= k + 1).drop("place")
    )


def find_skewed_buckets(
    hashed_vectors: DataFrame, hashed_queries: DataFrame, limit: int
) -> DataFrame:
    """Return buckets with over ``limit`` rows on either side, with the split count for each side."""
    sides = {"vector_parts": hashed_vectors, "query_parts": hashed_queries}
    tagged_df = union_by_name(
        df.select("bucket", F.lit(name).alias("side")) for name, df in sides.items()
    )
    split_counts = (
        F.greatest(F.ceil(F.count_if(F.col("side") == name) / limit), F.lit(1)).alias(
            name
        )
        for name in sides
    )
    return (
        tagged_df.groupBy("bucket")
        .agg(*split_counts)
        .filter("vector_parts > 1 OR query_parts > 1")
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    sample_size: int = 1000,
) -> float:
    """Compute recall@k of ``results`` against brute force on at most ``sample_size`` queries."""
    vectors, queries, _ = _filter_to_common_dimension(vectors, queries)
    sampled_queries = (
        queries.orderBy(F.hash("vec_id"), "vec_id").limit(sample_size).toArrow()
    )
    ground_truth = _brute_force_knn(vectors, sampled_queries, k).select(
        "query_id", "vec_id"
    )
    joined_df = ground_truth.join(results, ["query_id", "vec_id"], "left")
    hits, total = joined_df.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    df = vectors.select(F.col("vec_id").cast("bigint"), embedding.alias("embedding"))
    return df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )


def _filter_to_common_dimension(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the valid rows with the most common dimension in ``vectors``, and that dimension."""
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    length = F.size("embedding")
    length_counts = vectors.groupBy(length.alias("length")).count()
    dimension, _ = length_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    return (
        vectors.filter(length == dimension),
        queries.filter(length == dimension),
        dimension,
    )


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(batch["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(batch), -1)


def _assign_buckets(
    df: DataFrame, tables: CrossPolytopeTables, table_ids: range, num_probes: int
) -> DataFrame:
    """Emit each row once per ``bucket``, for its top ``num_probes`` buckets in each given table."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, 2048 // num_probes)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch[start : start + chunk_size]
                buckets = tables.probes(
                    _to_matrix(chunk), num_probes, table_ids
                ).ravel()
                offsets = np.arange(len(chunk) + 1) * len(table_ids) * num_probes
                yield chunk.append_column(
                    "bucket", pa.ListArray.from_arrays(offsets, buckets)
                )

    hashed_df = df.mapInArrow(
        hash_partition, f"{df.schema.toDDL()}, bucket array<bigint>"
    )
    return hashed_df.withColumn("bucket", F.explode("bucket"))


def _search_buckets(
    hashed_vectors: DataFrame,
    hashed_queries: DataFrame,
    skewed_buckets: DataFrame,
    k: int,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours within its probed buckets."""

    def salt_and_group(df: DataFrame, salt_col: str, replicate_col: str) -> GroupedData:
        """Salt rows in skewed buckets, replicate them across the other side's salts, and group."""
        df = df.join(skewed_buckets, "bucket", "left").fillna(
            1, ["vector_parts", "query_parts"]
        )
        df = df.withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), salt_col))
        df = df.withColumn(
            replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        )
        return df.groupBy("bucket", "vector_parts", "query_parts")

    def rerank(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return _find_nearest_neighbours(candidates, queries, k).drop_columns("row")

    candidates = salt_and_group(hashed_vectors, "vector_parts", "query_parts")
    queries = salt_and_group(hashed_queries, "query_parts", "vector_parts")
    return _rank_top_k(
        candidates.cogroup(queries).applyInArrow(rerank, _PAIR_SCHEMA), k
    )


def _find_nearest_neighbours(
    candidates: pa.Table, queries: pa.Table, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest candidates, with their ``row`` index in ``candidates``.

    Candidates are shortlisted with a matrix product, allowing a margin for rounding error. Their
    distances are then recomputed from differences, which is also exact for close or equal vectors.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(candidates) and len(queries):
        ids = candidates["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        row_indices = np.argsort(ids, kind="stable")
        ids = ids[row_indices]
        vectors = _to_matrix(candidates)[row_indices]
        query_vectors = _to_matrix(queries)
        chunk_size = max(1, _PAIRS_PER_BATCH // len(vectors))
        for start in range(0, len(query_vectors), chunk_size):
            query_chunk = query_vectors[start : start + chunk_size]
            query_idx, vec_idx = _shortlist_candidates(
                vectors, ids, query_chunk, query_ids[start : start + chunk_size], k
            )
            score = np.empty(len(query_idx))
            for chunk in chunk_by_size(
                np.full(len(query_idx), vectors.shape[1]), _PAIRS_PER_BATCH
            ):
                score[chunk] = np.linalg.norm(
                    vectors[vec_idx[chunk]] - query_chunk[query_idx[chunk]], axis=1
                )
            order = np.lexsort((ids[vec_idx], score, query_idx))
            pair_keys = query_idx * len(ids) + np.searchsorted(ids, ids[vec_idx])
            order = order[np.sort(np.unique(pair_keys[order], return_index=True)[1])]
            order = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
            results.append(
                (
                    query_ids[start + query_idx[order]],
                    row_indices[vec_idx[order]],
                    score[order],
                )
            )
    query_id, row, score = map(np.concatenate, zip(*results))
    vec_id = candidates["vec_id"].take(row)
    return pa.table(
        {"query_id": query_id, "vec_id": vec_id, "score": score, "row": row}
    )


def _shortlist_candidates(
    vectors: np.ndarray,
    ids: np.ndarray,
    query_vectors: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    squared_norms = np.square(query_vectors).sum(axis=1)[:, None] + np.square(
        vectors
    ).sum(axis=1)
    estimate = squared_norms - 2 * query_vectors @ vectors.T
    margin = 1e-11 * squared_norms
    is_not_self = query_ids[:, None] != ids
    upper_bounds = np.minimum.reduceat(
        np.where(is_not_self, estimate + margin, np.inf), find_run_starts(ids), 1
    )
    kth = min(k, upper_bounds.shape[1]) - 1
    limit = np.partition(upper_bounds, kth, axis=1)[:, kth, None]
    return np.nonzero(is_not_self & ~(estimate - margin > limit))


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    extra_aggs = [F.min_by(name, "score").alias(name) for name in pairs.columns[3:]]
    unique_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score"), *extra_aggs
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return unique_pairs.select(
        "query_id", rank.alias("rank"), *pairs.columns[1:]
    ).filter(F.col("rank") <= k)


def _brute_force_knn(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact neighbours, with their ``embedding``, for a bounded set of queries."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in map(pa.table, batches):
            pairs = _find_nearest_neighbours(candidates, queries, k)
            embedding = candidates["embedding"].take(pairs["row"])
            yield from pairs.drop_columns("row").append_column(
                "embedding", embedding
            ).to_batches()

    schema = f"{_PAIR_SCHEMA}, {vectors.select('embedding').schema.toDDL()}"
    return _rank_top_k(vectors.mapInArrow(search_partition, schema), k)


def _estimate_num_probes(
    tables: CrossPolytopeTables,
    sample: pa.Table,
    ground_truth: pa.Table,
    settings: SearchSettings,
) -> int:
    """Estimate the minimum probes per table needed to reach the target recall on the sample."""
    num_probes = settings.min_probes
    if len(ground_truth):
        neighbour_buckets = tables.probes(_to_matrix(ground_truth), 1)[:, :, 0]
        query_ids = ground_truth["query_id"].to_numpy()
        while num_probes < tables.buckets:
            is_retrieved = np.zeros(len(ground_truth), bool)
            for query_id, query in zip(sample["vec_id"].to_numpy(), _to_matrix(sample)):
                probed_buckets = tables.probes(query[None], num_probes)
                query_mask = query_ids == query_id
                is_retrieved[query_mask] |= np.isin(
                    neighbour_buckets[query_mask], probed_buckets
                ).any(axis=1)
            if is_retrieved.mean() >= settings.target_recall:
                break
            num_probes += -(-num_probes // 2)
    return num_probes
