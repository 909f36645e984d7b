"""Tests comparing frequent itemset mining with brute-force counting and Spark's FP-growth."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.ml.fpm import FPGrowth

from shelfcast.operators import itemsets
from tests.builders import make_df
from tests.support import collect_tuples

ITEMS = (-(2**62), -1, 0, 1, 2, 3, 5, 8, 13, 2**62)


@pytest.fixture(scope="module")
def baskets():
    """Return baskets of which a third are identical, some are empty and one contains every item."""
    rng = Random(5)
    random_baskets = [sorted(rng.sample(ITEMS, rng.randrange(7))) for _ in range(200)]
    return [*random_baskets, *[[0, 1, 2, 3]] * 100, list(ITEMS)]


def run_itemset_mining(spark, baskets, *args, **kwargs):
    df = make_df(
        spark, "items array<bigint>", [(items,) for items in baskets]
    ).repartition(3)
    frequent_itemsets = collect_tuples(
        itemsets.find_frequent_itemsets(df, *args, **kwargs)
    )
    assert len(frequent_itemsets) == len(
        {tuple(items) for items, _ in frequent_itemsets}
    )
    return {tuple(items): count for items, count in frequent_itemsets}


def brute_force_itemsets(baskets, min_count, max_size=len(ITEMS)):
    sizes = range(1, max_size + 1)
    counts = Counter(
        c for items in baskets for size in sizes for c in combinations(items, size)
    )
    return {items: count for items, count in counts.items() if count >= min_count}


@pytest.mark.parametrize("min_count", [3, 100, 1000])
def test_matches_brute_force_for_all_itemset_sizes(spark, baskets, min_count):
    assert run_itemset_mining(spark, baskets, min_count) == brute_force_itemsets(
        baskets, min_count
    )


def test_max_size_limits_itemset_size(spark, baskets):
    assert run_itemset_mining(spark, baskets, 1, max_size=2) == brute_force_itemsets(
        baskets, 1, 2
    )


def test_matches_brute_force_across_multiple_passes_and_blocks(
    spark, baskets, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(itemsets, "ITEMS_PER_BLOCK", 40)
    assert run_itemset_mining(
        spark, baskets, 20, sets_per_pass=9
    ) == brute_force_itemsets(baskets, 20)


def test_matches_fp_growth(spark):
    rng = Random(9)
    weights = [1 / rank for rank in range(1, 301)]
    random_baskets = [
        sorted(set(rng.choices(range(300), weights, k=9))) for _ in range(2000)
    ]
    df = make_df(spark, "items array<bigint>", [(items,) for items in random_baskets])
    expected = collect_tuples(FPGrowth(minSupport=0.01).fit(df).freqItemsets)
    assert run_itemset_mining(spark, random_baskets, 20) == {
        tuple(sorted(items)): count for items, count in expected
    }
