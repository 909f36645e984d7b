"""Versioned Parquet tables under one root directory, published atomically.

Plain Parquet can't be overwritten safely in place: a failed job destroys the existing data, and a
merge would overwrite its own input files. Every write therefore goes to a new directory,
``<table>/v<number>``, and commits by adding a manifest that lists the table's current directories
and the versions of its upstream tables. Readers use the latest manifest. This module never deletes
data; ``superseded`` lists the directories that a retention policy may remove. Concurrent writes to
the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.reshape import union_with_label
from shelfcast.session import create_scratch_dir
from shelfcast.sources import files
from shelfcast.sources.csv_files import write_csv

MAX_CHANGE_FOLDERS = 8

_MANIFEST_FILE = "_published.json"
_PARTITION_COLUMN = "part"
# Merge changes into the base data once they reach this fraction of the rows to be rewritten.
_COMPACTION_THRESHOLD = 0.1

# Validates the written rows and raises to prevent them from being published.
ValidateFn = Callable[[DataFrame], object]


class StagedWrite(NamedTuple):
    """A write not yet visible to readers, so that related tables can be published together."""

    rows: DataFrame
    publish: Callable[[], None]


@dataclass(frozen=True)
class _Manifest:
    """Table version metadata. Rows in ``changes`` replace all older rows with the same ``key``."""

    schema: dict
    parts: dict[str, str]
    sources: dict[str, int] = field(default_factory=dict)
    changes: Sequence[str] = ()
    key: Sequence[str] = ()


def day_partition_value(day: Column) -> Column:
    """Return the partition value for ``day``, or ``undated`` if it is null."""
    return F.coalesce(day.cast("string"), F.lit("undated"))


def collect_day_partitions(rows: DataFrame, day: Column) -> set[str]:
    """Collect the distinct partition values of ``rows``. The result is bounded at one per day."""
    return {
        partition
        for (partition,) in rows.select(day_partition_value(day)).distinct().collect()
    }


def visible(rows: DataFrame) -> DataFrame:
    """Drop the metadata columns, whose names begin with an underscore."""
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))


@dataclass(frozen=True)
class Warehouse:
    """Versioned tables under ``root``, which may be any path that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the warehouse at ``root``, or a new scratch warehouse if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in a shared scratch directory that is deleted on application exit."""
        return cls(spark, create_scratch_dir(spark))

    def for_trials(self) -> Warehouse:
        """Return a nested warehouse for trial runs, whose tables no other job reads."""
        return Warehouse(self.spark, self._path("trial"))

    def has(self, table: str) -> bool:
        """Return whether the table has a published version."""
        return self._current_version(table) is not None

    def is_current(self, table: str) -> bool:
        """Return whether the table is published and no upstream table has changed since."""
        if not self.has(table):
            return False
        return all(
            self.version(name) == recorded_version
            for name, recorded_version in self._listing(table).sources.items()
        )

    def version(self, table: str) -> int:
        """Return the table's version number, which increases on each publish; 0 if unpublished."""
        return int((self._current_version(table) or "v0")[1:])

    def location(self, table: str) -> str:
        """Return the directory of the table's latest published version."""
        version = self._current_version(table)
        if version is None:
            raise FileNotFoundError(f"Nothing is published as {table} in {self.root}")
        return self._path(table, version)

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later writes.

        If ``partitions`` is given, read only those, plus all uncompacted rows from ``upsert``.
        """
        manifest = self._listing(table)
        rows = self._read_parts(table, manifest, partitions)
        if manifest.changes:
            changes_df = self._read_changes(table, manifest)
            rows = changes_df.unionByName(
                rows.join(changes_df, list(manifest.key), "left_anti")
            )
        return rows if bookkeeping else visible(rows)

    def read_or(self, table: str, fallback_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it is up to date; otherwise return the result of ``fallback_fn``."""
        return self.read(table) if self.is_current(table) else fallback_fn()

    def draft(
        self,
        table: str,
        rows: DataFrame,
        validate_fn: ValidateFn | None = None,
        sources: Sequence[str] = (),
        day: Column | None = None,
    ) -> StagedWrite:
        """Stage and validate ``rows`` as a full overwrite of the table, without publishing.

        ``sources`` lists the upstream tables whose changes make this one stale. If ``day`` is
        given, the table is partitioned by day.
        """
        source_versions = self._versions_of(sources)
        version, partitions, written_df = self._write(table, rows, day)
        if validate_fn:
            validate_fn(written_df)
        manifest = _Manifest(rows.schema.jsonValue(), partitions, source_versions)
        return StagedWrite(written_df, lambda: self._publish(table, version, manifest))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        validate_fn: ValidateFn | None = None,
        sources: Sequence[str] = (),
        day: Column | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them, unless ``validate_fn`` raises."""
        staged_write = self.draft(table, rows, validate_fn, sources, day)
        staged_write.publish()
        return staged_write.rows

    def append(self, table: str, rows: DataFrame, part: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as written. Reusing a ``part`` name overwrites it."""
        version, _, written_df = self._write(table, rows)
        partitions = self._parts(table) | {part or version: version}
        self._publish(table, version, _Manifest(rows.schema.jsonValue(), partitions))
        return written_df

    def replace_days(self, table: str, rows: DataFrame, day: Column) -> DataFrame:
        """Overwrite only the day partitions present in ``rows`` and return the written rows."""
        version, partitions, written_df = self._write(table, rows, day)
        self._publish(
            table,
            version,
            _Manifest(rows.schema.jsonValue(), self._parts(table) | partitions),
        )
        return written_df

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key_columns: Sequence[str],
        sources: Sequence[str] = (),
        day: Column | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` on the non-null ``key_columns`` and return them.

        Changes are appended and merged on read, then compacted every few batches. ``day`` is
        required if the table is partitioned by day.
        """
        if not self.has(table):
            return self.replace(table, rows, sources=sources, day=day)
        manifest = replace(
            self._listing(table), sources=self._versions_of(sources), key=key_columns
        )
        version, _, written_df = self._write(table, rows)
        manifest = replace(manifest, changes=[*manifest.changes, version])
        if len(manifest.changes) >= MAX_CHANGE_FOLDERS:
            version, manifest = self._compact(table, manifest, day)
        self._publish(table, version, manifest)
        return written_df

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new version directory, publish it and return its path."""
        version = self._next_version(name)
        write_fn(self._path(name, version))
        self._publish(
            name, version, _Manifest(StructType().jsonValue(), {version: version})
        )
        return self._path(name, version)

    def export_csv(self, name: str, rows: DataFrame) -> str:
        """Publish ``rows`` as CSV files with a header under ``exports``; return their directory."""
        return self.save(
            f"exports/{name}", lambda output_dir: write_csv(rows, output_dir)
        )

    def tables(self, prefix: str = "") -> Iterator[str]:
        """Yield the names of all published tables, reports and exports under ``prefix``."""
        if self.has(prefix):
            yield prefix
        for child in files.list_dir(self.spark, self._path(prefix)):
            if not _is_version(child) and files.is_directory(
                self.spark, self._path(prefix, child)
            ):
                yield from self.tables(f"{prefix}/{child}".lstrip("/"))

    def superseded(self, table: str) -> list[str]:
        """List the older version directories that the current manifest doesn't reference."""
        current_version = self._current_version(table)
        if current_version is None:
            return []
        manifest = self._listing(table)
        referenced_versions = {
            path.split("/")[0] for path in (*manifest.parts.values(), *manifest.changes)
        }
        older_versions = (
            version for version in self._versions(table) if version < current_version
        )
        return [
            self._path(table, version)
            for version in older_versions
            if version not in referenced_versions
        ]

    def _write(
        self, table: str, rows: DataFrame, day: Column | None = None
    ) -> tuple[str, dict[str, str], DataFrame]:
        """Write a new version directory; return the version, its partitions and its rows."""
        version = self._next_version(table)
        version_dir = self._path(table, version)
        partitions = {version: version}
        if day is None:
            rows.write.parquet(version_dir, compression="snappy")
        else:
            # Rebalance to write one file per small partition and split large ones across tasks.
            rebalanced_df = rows.withColumn(
                _PARTITION_COLUMN, day_partition_value(day)
            ).hint("rebalance", _PARTITION_COLUMN)
            rebalanced_df.write.parquet(
                version_dir, partitionBy=_PARTITION_COLUMN, compression="snappy"
            )
            partitions = {
                name.removeprefix(f"{_PARTITION_COLUMN}="): f"{version}/{name}"
                for name in files.list_dir(self.spark, version_dir)
                if name.startswith(f"{_PARTITION_COLUMN}=")
            }
        written_df = self.spark.read.schema(rows.schema).parquet(
            version_dir, recursiveFileLookup=True
        )
        return version, partitions, visible(written_df)

    def _read_parts(
        self, table: str, manifest: _Manifest, partitions: Collection[str] | None
    ) -> DataFrame:
        selected_partitions = (
            manifest.parts
            if partitions is None
            else sorted(manifest.parts.keys() & partitions)
        )
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(
            *(
                self._path(table, manifest.parts[partition])
                for partition in selected_partitions
            )
        )

    def _read_changes(self, table: str, manifest: _Manifest) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        batches = {
            version: reader.parquet(self._path(table, version))
            for version in manifest.changes
        }
        if len(batches) == 1:
            return batches.popitem()[1]
        recency_rank = F.rank().over(
            Window.partitionBy(*manifest.key).orderBy(F.desc("_batch"))
        )
        ranked_df = union_with_label(batches, "_batch").withColumn(
            "_batch", recency_rank
        )
        return ranked_df.filter(F.col("_batch") == 1).drop("_batch")

    def _compact(
        self, table: str, manifest: _Manifest, day: Column | None
    ) -> tuple[str, _Manifest]:
        """Compact changes into one directory, or into the base data if they reach the threshold."""
        changes_df = self._read_changes(table, manifest)
        affected_partitions = (
            set(manifest.parts)
            if day is None
            else collect_day_partitions(changes_df, day)
        )
        base_df = self._read_parts(table, manifest, affected_partitions)
        if changes_df.count() < _COMPACTION_THRESHOLD * base_df.count():
            version, _, _ = self._write(table, changes_df)
            return version, replace(manifest, changes=[version])
        merged_df = changes_df.unionByName(
            base_df.join(changes_df, list(manifest.key), "left_anti")
        )
        version, written_partitions, _ = self._write(table, merged_df, day)
        unchanged_partitions = {
            partition: path
            for partition, path in manifest.parts.items()
            if partition not in affected_partitions
        }
        return version, replace(
            manifest, parts=unchanged_partitions | written_partitions, changes=()
        )

    def _versions_of(self, sources: Sequence[str]) -> dict[str, int]:
        return {name: self.version(name) for name in sources}

    def _path(self, *segments: str) -> str:
        return "/".join([self.root.rstrip("/"), *filter(None, segments)])

    def _versions(self, table: str) -> list[str]:
        return list(filter(_is_version, files.list_dir(self.spark, self._path(table))))

    def _next_version(self, table: str) -> str:
        max_version = max(
            (int(version[1:]) for version in self._versions(table)), default=0
        )
        return f"v{max_version + 1:08d}"

    def _current_version(self, table: str) -> str | None:
        for version in reversed(self._versions(table)):
            if files.exists(self.spark, self._path(table, version, _MANIFEST_FILE)):
                return version
        return None

    def _listing(self, table: str) -> _Manifest:
        manifest_json = files.read_text(
            self.spark, f"{self.location(table)}/{_MANIFEST_FILE}"
        )
        return _Manifest(**json.loads(manifest_json))

    def _parts(self, table: str) -> dict[str, str]:
        return self._listing(table).parts if self.has(table) else {}

    def _publish(self, table: str, version: str, manifest: _Manifest) -> None:
        path = self._path(table, version, _MANIFEST_FILE)
        files.create_text_file_atomically(
            self.spark, path, json.dumps(asdict(manifest))
        )


def _is_version(name: str) -> bool:
    return name.startswith("v") and name[1:].isdigit()
