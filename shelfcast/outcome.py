"""The result type returned by jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.session import run_in_parallel
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 20


def report_table_name(title: str) -> str:
    """Return the name of the table that stores the latest report with this title."""
    return f"reports/{title.replace(' ', '_')}"


@dataclass(frozen=True)
class JobResult:
    """A job's main result, its reports keyed by title and its export directories keyed by name."""

    result: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)

    def filed_in(self, warehouse: Warehouse) -> JobResult:
        """Write each full report to its ``report_table_name`` and return a copy backed by those tables."""
        write_tasks = (
            partial(warehouse.replace, report_table_name(title), report_df)
            for title, report_df in self.reports.items()
        )
        return replace(
            self,
            reports=dict(
                zip(self.reports, run_in_parallel(warehouse.spark, *write_tasks))
            ),
        )

    def titled(self, title: str) -> JobResult:
        """Return a copy that also lists the main result as a report, so pipelines propagate it."""
        return replace(self, reports={title: self.result, **self.reports})

    def reported(self) -> DataFrame:
        """Return the main result, logging report previews and export paths if INFO is enabled."""
        if log.isEnabledFor(logging.INFO):
            for title, report_df in self.reports.items():
                preview = report_df.limit(_MAX_LOGGED_ROWS).toPandas()
                log.info("%s\n%s", title.capitalize(), preview.to_string(index=False))
                if len(preview) == _MAX_LOGGED_ROWS:
                    log.info(
                        "All %d rows are in %s",
                        report_df.count(),
                        report_table_name(title),
                    )
            for name, export_dir in self.exports.items():
                log.info("Exported %s to %s", name, export_dir)
        return self.result
