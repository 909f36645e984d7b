"""Test approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from shelfcast.llm.neighbours import (
    SearchSettings,
    prune_duplicate_vectors,
    find_skewed_buckets,
    measure_recall,
    find_nearest_neighbours,
)
from tests.support import collect_tuples


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return vectors_df.withColumns(
        dict.fromkeys(("bucket", "score", "rank", "query_id"), F.lit(1))
    )


def test_hadamard_transform_is_orthogonal():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(abs(matrix), 0.25)


@pytest.mark.parametrize("min_buckets", [1, 100, 3000])
def test_probes_start_at_primary_bucket_and_cover_all_buckets(min_buckets):
    vectors = np.random.default_rng(11).normal(size=(20, 6))
    tables = CrossPolytopeTables(6, 3, min_buckets)
    probes = tables.probes(vectors, tables.buckets)
    assert max(16, min_buckets) <= tables.buckets <= max(16, 2 * min_buckets)
    assert np.array_equal(probes[:, :, :1], tables.probes(vectors * 1e200, 1))
    assert np.array_equal(
        probes[:, 1:], tables.probes(vectors, tables.buckets, range(1, 3))
    )
    assert sorted(probes[0].ravel()) == list(range(3 * tables.buckets))


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_high_recall_and_exact_distances_regardless_of_vector_norms(spark, spread):
    rng = np.random.default_rng(12)
    points = rng.normal(size=(2000, 24)) * np.exp(spread * rng.normal(size=(2000, 1)))
    points[::3] = points[0]
    points = points.astype(np.float32).astype(float)
    vectors_df = table(spark, list(enumerate(points.tolist())))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    settings = SearchSettings(bucket_rows=16, max_bucket_rows=200)
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, settings=settings
    ).cache()

    actual = sorted(collect_tuples(neighbours_df))
    hits = 0
    for query_id in range(0, 2000, 10):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        neighbours = [row for row in actual if row[0] == query_id]
        assert [rank for _, rank, _, _ in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row[3], row[2]))
        assert [row[3] for row in neighbours] == pytest.approx(
            [distances[row[2]] for row in neighbours], rel=1e-14
        )
        hits += len(
            {row[2] for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert hits / len(actual) >= 0.9
    assert measure_recall(neighbours_df, vectors_df, queries_df) == pytest.approx(
        hits / len(actual)
    )
    assert [row[2:] for row in actual[:10]] == [
        (vec_id, 0.0) for vec_id in range(3, 33, 3)
    ]


def test_results_are_independent_of_bucket_splitting_and_pass_count(spark):
    rng = np.random.default_rng(13)
    points = rng.normal(size=(300, 8))
    points[::3] = points[0] + rng.normal(0, 1e-3, (100, 8))
    vectors_df = table(spark, list(enumerate(points.tolist())))
    unsplit_settings = SearchSettings(tables=3, tables_per_pass=3)
    split_settings = SearchSettings(tables=3, tables_per_pass=2, max_bucket_rows=40)
    results = [
        sorted(
            collect_tuples(find_nearest_neighbours(vectors_df, vectors_df, 5, settings))
        )
        for settings in (unsplit_settings, split_settings)
    ]
    assert results[0] == results[1] and len(results[0]) == 5 * len(points)


def test_prunes_only_duplicates_that_cannot_rank_in_top_k(spark):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in [3, 3, 3, *range(3, 500)]]
    pruned_df = prune_duplicate_vectors(
        table(spark, [*duplicates, (900, [1.0, 2.5])]), k=2
    )
    assert {row.vec_id for row in pruned_df.collect()} == {3, 4, 5, 900}


def test_detects_bucket_skew_on_both_query_and_vector_sides(spark):
    def make_buckets_df(*buckets):
        return spark.createDataFrame([(bucket,) for bucket in buckets], "bucket bigint")

    skewed_df = find_skewed_buckets(
        make_buckets_df(1, 1, 1, 2, 3, 3),
        make_buckets_df(2, 2, 2, 2, 2, 3, 3, 4, 4, 4),
        limit=2,
    )
    assert sorted(collect_tuples(skewed_df)) == [(1, 2, 1), (2, 1, 3), (4, 1, 2)]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark, [*rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert sorted(collect_tuples(neighbours_df)) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    neighbours_df = find_nearest_neighbours(table(spark, rows), table(spark, rows))
    assert (neighbours_df.columns, neighbours_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )
