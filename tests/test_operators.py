"""Tests comparing the generic operators with brute force on data with hot keys and many ties."""

from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import checks, joins, ranking
from shelfcast.operators.latest import latest_per_key
from shelfcast.operators.quantiles import describe
from shelfcast.operators.reshape import rollup_by_scope, cross_join_summaries
from shelfcast.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from tests.builders import make_df
from tests.support import (
    assert_same_rows,
    collect_dict,
    column,
    physical_plan,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half of the rows in group 0 and half with the value 0."""
    return spark.range(3000, numPartitions=6).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 37) AS group",
        "if(id % 4 < 2, 0, hash(id) % 50) AS value",
    )


def test_latest_per_key_takes_every_column_from_one_row(spark):
    df = make_df(
        spark,
        "key int, version int, a string, b int",
        [(1, 1, "old", 9), (1, 2, None, 1), (1, 2, None, 1), (None, 5, "x", None)],
    )
    latest_df = latest_per_key(df, ["key"], "version")
    assert_same_rows(collect_tuples(latest_df), [(1, 2, None, 1), (None, 5, "x", None)])


def test_row_number_rank_and_ntile_match_single_partition_windows(skewed):
    order_by = [F.desc("value"), "id"]
    actual_df = ranking.with_row_number(skewed, order_by, "position")
    actual_df = ranking.with_rank(actual_df, order_by, ["value"], "rank")
    actual_df = ranking.with_ntile(actual_df, order_by, 7, "tile")
    expected_df = skewed.select(
        "*",
        F.row_number().over(Window.orderBy(*order_by)),
        F.rank().over(Window.orderBy(F.desc("value"))),
        F.ntile(7).over(Window.orderBy(*order_by)),
    )
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_ntile_with_fewer_rows_than_buckets(spark, size):
    ntile_df = ranking.with_ntile(spark.range(size), ["id"], 5, "tile")
    assert collect_dict(ntile_df, "id", "tile") == {
        row_id: row_id + 1 for row_id in range(size)
    }


def test_row_number_distributes_tied_values_across_partitions(skewed):
    numbered_df = ranking.with_row_number(skewed, ["value", "id"], "position")
    assert (
        max(column(numbered_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 3000 / 4
    )


def test_row_numbers_are_correct_after_task_retries(skewed):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("lost")

    flaky_df = skewed.mapInArrow(fail_first_attempt, skewed.schema)
    numbered_df = ranking.with_row_number(flaky_df, [F.desc("id")], "position")
    assert collect_dict(numbered_df, "id", "position") == {
        row_id: 3000 - row_id for row_id in range(3000)
    }


@pytest.mark.parametrize("count", [1, 5, 1200])
def test_top_n_per_group_matches_row_number_window(skewed, count):
    order_by = [F.desc("value"), "id"]
    row_number = F.row_number().over(Window.partitionBy("group").orderBy(*order_by))
    expected = [
        row
        for row in collect_tuples(skewed.select("*", row_number))
        if row[-1] <= count
    ]
    assert_same_rows(
        collect_tuples(ranking.top_n_per_group(skewed, ["group"], order_by, count)),
        expected,
    )


def test_top_n_applies_limit_before_shuffle(skewed):
    assert ", 5, Partial" in physical_plan(
        ranking.top_n_per_group(skewed, ["group"], ["id"], 5)
    )
    assert "TakeOrderedAndProject" in physical_plan(
        ranking.top_n(skewed, ["value", "id"], 5)
    )


def test_running_aggregates_carry_across_partitions_of_a_hot_key(skewed):
    value = F.col("value")
    actual_df = with_running_aggregates(
        skewed, ["group"], ["id"], sum=running_sum(value), max=running_max(value)
    )
    group_window = Window.partitionBy("group")
    preceding_window = group_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "id",
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.sum(value).over(group_window),
        F.max(value).over(preceding_window),
    )
    columns = ("id", "sum_before", "sum_overall", "max_before")
    assert_same_rows(
        collect_tuples(actual_df.select(*columns)), collect_tuples(expected_df)
    )


@pytest.mark.parametrize("size", [2, 101, 1000])
def test_describe_matches_numpy(spark, size):
    rng = Random(size)
    values = np.array(
        [rng.choice((0, rng.randrange(-999, 99_999))) / 100 for _ in range(size)]
    )
    df = make_df(spark, "x decimal(12,4)", [(None,), *((value,) for value in values)])
    stats = describe(df, ["x"], {"median": "0.5", "p99": "0.99"}).first()
    assert stats.value_count == size
    assert stats.mean_value == pytest.approx(values.mean())
    assert stats.std_value == pytest.approx(values.std(ddof=1))
    for name, quantile in {"median": 0.5, "p99": 0.99}.items():
        assert float(stats[name]) == pytest.approx(np.quantile(values, quantile))
        assert stats[f"above_{name}"] == (values > float(stats[name])).sum()


def test_describe_keeps_single_value_and_all_null_columns(spark):
    df = make_df(spark, "one int, none int", [(3, None)])
    stats_df = describe(df, ["one", "none"], {"median": "0.5"})
    assert_same_rows(
        collect_tuples(
            stats_df.select(
                "column_name", "value_count", "std_value", "median", "above_median"
            )
        ),
        [("one", 1, None, 3, 0), ("none", 0, None, None, 0)],
    )


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, 0, id % 500) AS k"
    )
    key_counts_df = df.groupBy("k").count()
    aggregated_df = (
        joins.lookup_join(df, key_counts_df, ["k"])
        .groupBy("k")
        .agg(F.max("count"), F.max("id"))
    )
    assert sum(count for _, count, _ in collect_tuples(aggregated_df)) == 60_000
    assert "skew=true" in physical_plan(aggregated_df)


def test_flag_existing_keys_never_matches_null_or_duplicates_rows(spark):
    df = make_df(spark, "k int", [(1,), (2,), (None,)])
    parent_df = make_df(spark, "k int", [(1,), (1,), (None,)])
    flagged_df = joins.flag_existing_keys(df, parent_df, "k", "known")
    assert collect_dict(flagged_df, "k", "known") == {1: True, 2: False, None: False}


def test_substring_matches_equal_brute_force(spark):
    rng, alphabet = Random(3), "ab% " + chr(0x1F350)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(60)]
    starts = [rng.randrange(20) for _ in range(200)]
    fragments = {
        rng.choice(texts)[start : start + rng.randrange(1, 12)] for start in starts
    }
    fragments = (fragments | {f"{fragment}a" for fragment in fragments}) - {""}
    matches_df = joins.find_substring_matches(
        make_df(spark, "fragment string", [(f,) for f in [*fragments, None]]),
        "fragment",
        make_df(spark, "text string", [(t,) for t in [*texts, None]]),
        "text",
    )
    assert_same_rows(
        collect_tuples(matches_df), {(f, t) for f in fragments for t in texts if f in t}
    )


def test_global_summaries_return_one_row_for_empty_input(spark):
    empty_df = spark.range(0)
    rollup_df = rollup_by_scope(
        empty_df, {"all": [], "each": ["id"]}, [F.count("*").alias("rows")]
    )
    assert collect_tuples(rollup_df) == [("all", 0, None)]
    combined_df = cross_join_summaries(
        empty_df.agg(F.max("id").alias("a")), empty_df.selectExpr("count(*) b")
    )
    assert collect_tuples(combined_df) == [(None, 0)]


def test_require_unique_raises_on_duplicate_keys(spark):
    unique_df = spark.range(3)
    duplicated_df = spark.range(3).union(spark.range(1))
    checks.require_unique(unique_df, ["id"])
    with pytest.raises(checks.VerificationError, match="'duplicate_keys': 2"):
        checks.require_unique(duplicated_df, ["id"])


def test_checksum_detects_changed_rows_and_ignores_order(spark, warehouse):
    checksum = checks.Checksum(spark.range(4), ["id"])
    stored_df = warehouse.replace("t", checksum.rows, checksum.verify)
    assert checksum.verify(stored_df.orderBy(F.desc("id"))) == 4
    for corrupted_df in (spark.range(3).union(spark.range(1)), spark.range(0)):
        with pytest.raises(checks.VerificationError):
            checksum.verify(corrupted_df)
