"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.delivery import delivered_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(delivered_path(folder, table))
