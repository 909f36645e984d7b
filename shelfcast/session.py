"""Spark session setup, the shared checkpoint directory and helpers that depend on them."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_FILE_BYTES_PER_SHUFFLE_PARTITION = 4 << 20

# These settings never affect results; they only improve performance and housekeeping.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    temp_dir = files.create_temp_dir(spark, f"file:{tempfile.gettempdir()}")
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is shared by all executors and deleted on application exit."""
    return files.create_temp_dir(spark, _scratch_root(spark))


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet, which is faster for large tables read several times."""
    return _read_materialized(create_scratch_dir(rows.sparkSession), rows)


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply one or more transformations in order, materializing each result as Parquet.

    A step's input and shuffle files are deleted once its output is written. Peak disk usage is
    therefore that of the largest step, and executor loss affects only the current step.
    """
    spark, (*intermediate_steps, final_step) = rows.sparkSession, steps
    with releasing_shuffles(spark), ExitStack() as cleanup_stack:
        for step in intermediate_steps:
            result_df = step(rows)
            with cleanup_stack.pop_all():
                temp_dir = cleanup_stack.enter_context(
                    files.passing_folder(spark, _scratch_root(spark))
                )
                rows = _read_materialized(temp_dir, result_df)
        return materialize_parquet(final_step(rows))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Cap partition size and scale partition count for actions that hash or sort all of ``rows``.

    Spark sizes tasks by compressed bytes, and rows of small numbers are about 20 times larger in
    memory. Existing settings that already produce smaller tasks are preserved.
    """
    spark = rows.sparkSession
    conf = rows.sparkSession.conf
    original_settings = {
        key: conf.get(key, None)
        for key in (*_SMALL_TASK_BYTES, _INITIAL_PARTITIONS_SETTING)
    }
    configured_partitions = int(
        original_settings[_INITIAL_PARTITIONS_SETTING]
        or conf.get("spark.sql.shuffle.partitions")
    )
    required_partitions = (
        files.total_bytes(spark, rows.inputFiles()) // _FILE_BYTES_PER_SHUFFLE_PARTITION
    )
    try:
        conf.set(
            _INITIAL_PARTITIONS_SETTING, max(configured_partitions, required_partitions)
        )
        for key, max_bytes in _SMALL_TASK_BYTES.items():
            conf.set(key, min(max_bytes, files.parse_byte_size(spark, conf.get(key))))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]


def _scratch_root(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/shelfcast"


def _read_materialized(output_dir: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(f"{output_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output_dir}/rows")
