"""Tests for materializing pipeline steps and cleaning up the shared checkpoint directory."""

import pytest
from pyspark.sql import functions as F

from shelfcast.session import get_checkpoint_dir, materialize_steps
from shelfcast.sources import files
from tests.support import collect_tuples


@pytest.fixture
def new_folders(spark):
    """Return a function that counts scratch directories created during the test that still exist."""
    root = f"{get_checkpoint_dir(spark)}/shelfcast"
    initial_dirs = set(files.list_dir(spark, root))
    return lambda: len(set(files.list_dir(spark, root)) - initial_dirs)


def test_materialize_steps_keeps_only_latest_result(spark, new_folders):
    dir_counts = []

    def double_ids(df):
        dir_counts.append(new_folders())
        return df.withColumn("id", 2 * F.col("id"))

    assert sorted(
        collect_tuples(materialize_steps(spark.range(3), [double_ids] * 4))
    ) == [(0,), (16,), (32,)]
    assert (dir_counts, new_folders()) == ([0, 1, 1, 1], 1)


def test_materialize_steps_cleans_up_on_failure(spark, new_folders):
    def fail(df):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        materialize_steps(spark.range(3), [lambda df: df, fail, lambda df: df])
    assert new_folders() == 0
