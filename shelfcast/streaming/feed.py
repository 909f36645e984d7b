"""File stream source with its input path, checkpoint location and trigger settings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.delivery import stream_source_table
from shelfcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of files under ``source``, checkpointed in the shared directory ``restart``.

    If ``every`` is set to a trigger interval, such as ``"30 seconds"``, a job runs until it is
    stopped. Otherwise it processes the available files and returns.
    """

    source: str
    restart: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        files.require_paths_exist(spark, [self.source])
        return stream_source_table(spark, self.source, table, self.files_per_batch)

    def maintain(
        self,
        warehouse: Warehouse,
        table: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
    ) -> DataFrame:
        """Run ``process_batch`` on each micro-batch to update ``table``, then return the table.

        An incomplete batch is reprocessed on restart. If no file has arrived yet, an empty batch
        creates the table.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            )
            .outputMode("update")
            .option("checkpointLocation", f"{self.restart.rstrip('/')}/{table}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not warehouse.has(table):
            process_batch(warehouse.spark.createDataFrame([], stream_df.schema))
        return warehouse.read(table)
