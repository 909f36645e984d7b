"""Run pipeline stages in order and checkpoint progress so that a run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from shelfcast.outcome import JobResult
from shelfcast.sources import files
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_PROGRESS_FILE = "progress.json"


class Stage(NamedTuple):
    """A pipeline job and the warehouse tables that it reads."""

    run: Callable[[], JobResult]
    reads: Sequence[str] = ()


def run_stages(
    warehouse: Warehouse,
    pipeline_name: str,
    input_fingerprint: str,
    stages: Mapping[str, Stage],
    result_table: str,
) -> JobResult:
    """Run the stages not yet completed for ``input_fingerprint`` and return ``result_table``.

    ``input_fingerprint`` is any string that changes with the input files or parameters; a new value
    restarts the pipeline. A stage also reruns if any writer has changed one of its input tables.
    Stages fully overwrite their output tables, so an interrupted stage is safe to rerun.
    """
    spark = warehouse.spark
    progress_table = f"progress/{pipeline_name}"
    completed_stages: dict[str, dict[str, int]] = {}

    def save_progress() -> None:
        progress_json = json.dumps(
            {"inputs": input_fingerprint, "finished": completed_stages}
        )
        warehouse.save(
            progress_table,
            lambda folder: files.create_text_file_atomically(
                spark, f"{folder}/{_PROGRESS_FILE}", progress_json
            ),
        )

    if warehouse.has(progress_table):
        path = f"{warehouse.location(progress_table)}/{_PROGRESS_FILE}"
        saved_progress = (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
        if saved_progress.get("inputs") == input_fingerprint:
            completed_stages = saved_progress["finished"]
        else:
            # Reset progress: the previous run can't be resumed once its tables are overwritten.
            save_progress()
    reports, exports = {}, {}
    for name, stage in stages.items():
        input_versions = {table: warehouse.version(table) for table in stage.reads}
        if completed_stages.get(name) != input_versions:
            log.info("%s: running stage %s", pipeline_name, name)
            job_result = stage.run()
            reports |= job_result.reports
            exports |= job_result.exports
            completed_stages[name] = input_versions
            save_progress()
    return JobResult(warehouse.read(result_table), reports, exports)
