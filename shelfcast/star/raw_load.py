"""Copy raw daily reports into the warehouse and verify the copies with checksums."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import hourly
from shelfcast.operators.checks import Checksum, verdict
from shelfcast.operators.reshape import union_with_label
from shelfcast.outcome import JobResult
from shelfcast.periods import EVALUATION_WEEK, HISTORY, Period
from shelfcast.session import run_in_parallel
from shelfcast.sources import files
from shelfcast.sources.delivery import delivered_path, read_source_table
from shelfcast.sources.schemas import STORE_PRODUCT_KEY, RAW_DATASETS
from shelfcast.sources.warehouse import StagedWrite, Warehouse
from shelfcast.star.facts import get_earliest_rows

EXPECTED_PERIODS = {"train": HISTORY, "eval": EVALUATION_WEEK}


def load_raw(
    source: str,
    warehouse: Warehouse,
    periods: Mapping[str, Period] = EXPECTED_PERIODS,
    trial_rows: int | None = None,
) -> JobResult:
    """Overwrite the raw tables with the files in ``source`` and return a load summary.

    ``periods`` maps each dataset to load to its expected date range. Nothing is written if a file
    is missing, and nothing is published until every copy's checksum matches its source's.
    ``trial_rows`` loads only that many rows into trial tables, leaving production tables unchanged.
    """
    spark = warehouse.spark
    if trial_rows is not None:
        warehouse = warehouse.for_trials()
    paths = {
        dataset: delivered_path(source, RAW_DATASETS[dataset]) for dataset in periods
    }
    files.require_paths_exist(spark, list(paths.values()))

    def stage_dataset(dataset: str) -> tuple[StagedWrite, int]:
        reports = read_source_table(spark, source, RAW_DATASETS[dataset])
        selected_df = (
            reports if trial_rows is None else get_earliest_rows(reports, trial_rows)
        )
        checksum = Checksum(selected_df, reports.columns)
        staged_write = warehouse.draft(RAW_DATASETS[dataset], checksum.rows)
        copied_count = checksum.verify(staged_write.rows)
        return staged_write, copied_count if trial_rows is None else reports.count()

    unmatched_columns, *staged_results = run_in_parallel(
        spark,
        partial(one_sided_columns, spark, paths),
        *(partial(stage_dataset, name) for name in periods),
    )
    summaries = {}
    for dataset, (staged_write, source_row_count) in zip(periods, staged_results):
        staged_write.publish()
        summaries[dataset] = summarize_raw_load(
            staged_write.rows, source_row_count, periods[dataset]
        )
    return JobResult(
        union_with_label(summaries, "dataset"),
        reports={"columns that only one file has": unmatched_columns},
    ).filed_in(warehouse)


def one_sided_columns(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return the columns present in some but not all source files, per their Parquet schemas."""
    columns = {
        dataset: spark.read.parquet(path).columns for dataset, path in paths.items()
    }
    shared = set.intersection(*map(set, columns.values()))
    unmatched = [
        (name, column)
        for name in columns
        for column in columns[name]
        if column not in shared
    ]
    return spark.createDataFrame(unmatched, "dataset string, column_name string")


def compare_columns(spark: SparkSession, train_path: str, eval_path: str) -> DataFrame:
    """List every column with its position and type in each file. Reads only Parquet footers."""
    files.require_paths_exist(spark, [train_path, eval_path])
    train_cols, eval_cols = (
        {name: (position, dtype) for position, (name, dtype) in enumerate(df.dtypes, 1)}
        for df in map(spark.read.parquet, (train_path, eval_path))
    )
    rows = []
    for name in train_cols | eval_cols:
        presence = (
            "eval_only"
            if name not in train_cols
            else "both" if name in eval_cols else "train_only"
        )
        positions, dtypes = zip(
            *(columns.get(name, (None, None)) for columns in (train_cols, eval_cols))
        )
        rows.append(
            (name, presence, *positions, *dtypes, list(train_cols) == list(eval_cols))
        )
    return spark.createDataFrame(
        rows,
        "column_name string, presence string, train_position int, eval_position int, "
        "train_type string, eval_type string, columns_match boolean",
    )


def summarize_raw_load(
    df: DataFrame, source_row_count: int, period: Period
) -> DataFrame:
    """Return a one-row summary of a raw table's coverage and the validity of its hourly arrays."""
    metrics = {
        "loaded": F.count("*"),
        "full_sales": F.count_if(hourly.has_all_hours(hourly.SALES)),
        "full_status": F.count_if(hourly.has_all_hours(hourly.STATUS)),
        "invalid_status": F.count_if(hourly.has_unknown_status()),
    }
    # Multiple distinct aggregates expand their input, so pre-aggregate by store and product.
    pair_counts = df.groupBy("city_id", *STORE_PRODUCT_KEY).agg(
        *(metrics[name].alias(name) for name in metrics)
    )
    preaggregated_df = pair_counts.unionByName(
        df.select("dt").distinct(), allowMissingColumns=True
    )
    loaded_rows, full_sales, full_status, invalid_status = (
        F.zeroifnull(F.sum(name)) for name in metrics
    )
    min_dt = F.min("dt")
    max_dt = F.max("dt")
    date_count = F.count("dt")
    covers_period = (
        (date_count == period.days) & (min_dt == period.first) & (max_dt == period.last)
    )
    well_formed = (
        (full_sales == loaded_rows)
        & (full_status == loaded_rows)
        & (invalid_status == 0)
    )
    return preaggregated_df.agg(
        F.lit(source_row_count).cast("bigint").alias("source_rows"),
        loaded_rows.alias("loaded_rows"),
        min_dt.alias("min_dt"),
        max_dt.alias("max_dt"),
        date_count.alias("dates"),
        F.count_distinct("city_id").alias("cities"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        full_sales.alias("valid_hours_sale"),
        full_status.alias("valid_stock_status"),
        invalid_status.alias("invalid_status_rows"),
        covers_period.alias("dates_ok"),
        verdict(well_formed).alias("status"),
    )
