"""Readers for source tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.warehouse import Warehouse


def delivered_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_source_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(delivered_path(folder, table))


def table_path(spark: SparkSession, folder: str, table: str) -> str:
    """Return the path to check for changes to the data that ``read_table`` returns."""
    warehouse = Warehouse(spark, folder)
    return (
        warehouse.location(table)
        if warehouse.has(table)
        else delivered_path(folder, table)
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table from the warehouse at ``folder``, falling back to source files there."""
    return Warehouse(spark, folder).read_or(
        table, lambda: read_source_table(spark, folder, table)
    )


def stream_source_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob; a single-name glob also matches a single file.
    return reader.parquet(delivered_path(folder, f"{{{table}}}"))
