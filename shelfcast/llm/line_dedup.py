"""Cross-document line deduplication using an LSM-style index of sorted runs of line hashes.

Documents arrive in numbered batches. Each batch anti-joins its line hashes against the runs of
all earlier batches and writes the new hashes as its own run. Runs are stored as Parquet, bucketed
and sorted by hash, so these are bucketed sort-merge joins that never shuffle a run. When a level
reaches ``fanout`` runs, they are compacted into one run on the next level, which keeps the number
of runs logarithmic in the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.documents import KEY_TYPE, key, map_blocks, text, to_utf8_texts
from shelfcast.operators.reshape import union_by_name
from shelfcast.session import (
    releasing_shuffles,
    create_scratch_dir,
    materialize_parquet,
)
from shelfcast.sources.warehouse import Warehouse

MIN_CHARS = 10
BATCHES = 3
FANOUT = 2

_MAX_DOC_ID = 2**63 - 1
_LINES_PER_BUCKET = 200_000


@dataclass(frozen=True)
class LineIndex:
    """A corpus index mapping line hashes to their owning document, stored as runs in ``warehouse``.

    The runs preceding a batch depend only on its batch number, and published runs are immutable.
    Replaying a batch at any time is therefore idempotent, as ``foreachBatch`` requires.
    ``buckets`` and ``fanout`` must not change during the lifetime of an index.
    """

    warehouse: Warehouse
    buckets: int
    fanout: int = FANOUT

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.fanout < 2:
            raise ValueError("An index needs at least one bucket and a fanout of two.")

    def deduplicate(
        self, documents: DataFrame, batch: int, min_chars: int = MIN_CHARS
    ) -> DataFrame:
        """Like ``drop_duplicate_lines``, but earlier batches take precedence regardless of id."""
        duplicates = self.admit(
            materialize_parquet(_compute_line_hashes(documents, min_chars)), batch
        )
        return _with_deduplicated_text(_remove_lines(documents, duplicates))

    def admit(self, lines: DataFrame, batch: int) -> DataFrame:
        """Index ``lines`` as zero-based batch ``batch``; return those owned by another document."""
        current_run = range(batch, batch + 1)
        if not self._has(current_run):
            unseen = lines.groupBy("line_hash").agg(F.min("owner").alias("owner"))
            for prior_run in self.runs_before(batch):
                unseen = unseen.join(
                    self._read(prior_run).hint("merge"), "line_hash", "left_anti"
                )
            self._write(current_run, unseen)
        self._compact(batch + 1)
        # Including the owner in the join key avoids skew from lines that occur in most documents.
        return lines.join(self._read(current_run), ["line_hash", "owner"], "left_anti")

    def runs_before(self, batch: int) -> list[range]:
        """Return the batch range of each run active when ``batch`` arrives, lowest level first."""
        active_runs, run_size = [], 1
        while batch:
            while batch % (run_size * self.fanout):
                active_runs.append(range(batch - run_size, batch))
                batch -= run_size
            run_size *= self.fanout
        return active_runs

    def _compact(self, batches: int) -> None:
        run_size = 1
        while batches % (run_size * self.fanout) == 0:
            merged = range(batches - run_size * self.fanout, batches)
            if not self._has(merged):
                runs = (
                    self._read(range(start, start + run_size))
                    for start in merged[::run_size]
                )
                self._write(merged, union_by_name(runs))
            run_size *= self.fanout

    def _name(self, batches: range) -> str:
        return f"line_runs/{self.buckets}_buckets/{batches[0]}-{batches[-1]}"

    def _has(self, batches: range) -> bool:
        return self.warehouse.has(self._name(batches))

    def _write(self, batches: range, hashes: DataFrame) -> None:
        def write_run(path: str) -> None:
            writer = hashes.repartition(self.buckets, "line_hash").write
            writer = writer.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
            with _temporary_table(self.warehouse.spark) as table:
                writer.saveAsTable(table, format="parquet", path=path)

        self.warehouse.save(self._name(batches), write_run)

    def _read(self, batches: range) -> DataFrame:
        spark = self.warehouse.spark
        path = self.warehouse.location(self._name(batches))
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} (line_hash binary, owner bigint) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS "
                f"LOCATION '{escaped_path}'"
            )
            return spark.table(table)


def deduplicate_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, batches: int = BATCHES
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and deduplicated ``text`` for each input row.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lower-casing
    A-Z. A line of at least ``min_chars`` characters is kept only in the lowest ``doc_id`` that
    contains it, including any repeats within that document. The corpus is processed through a new
    index in ``batches`` id ranges; the number of batches does not affect the result.

    Null or empty text counts as one empty line, and long texts and lines are never truncated. Rows
    that share a ``doc_id`` are not deduplicated against each other, and null ids sort last. Empty
    input returns no rows.
    """
    return _remove_lines(
        documents, _find_duplicate_lines(documents, min_chars, batches)
    ).select("doc.doc_id", "n_lines", "n_dropped", "text")


def drop_duplicate_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines``, preserving all rows and columns."""
    return _with_deduplicated_text(
        _remove_lines(documents, _find_duplicate_lines(documents, min_chars, batches))
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as Spark tracks bucketing only in its catalog."""
    table_name = f"line_run_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _compute_line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    schema = f"doc {KEY_TYPE}, line int, line_hash binary"
    lines = map_blocks(
        to_utf8_texts(documents), partial(_hash_lines, min_chars), schema
    )
    return lines.withColumn("owner", F.coalesce("doc.doc_id", F.lit(_MAX_DOC_ID)))


def _hash_lines(min_chars: int, block: pa.RecordBatch) -> dict:
    row_indices, line_numbers, hashes = [], [], []
    for row_index, content in enumerate(block["text"].to_pylist()):
        for line_number, line in enumerate(
            map(bytes.strip, content.lower().split(b"\n"))
        ):
            if (
                len(line) >= 4 * min_chars
                or len(line.decode(errors="replace")) >= min_chars
            ):
                row_indices.append(row_index)
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_128_digest(line))
    return {
        "doc": block["doc"].take(pa.array(row_indices, pa.int32())),
        "line": pa.array(line_numbers, pa.int32()),
        "line_hash": pa.array(hashes, pa.binary()),
    }


def _find_duplicate_lines(
    documents: DataFrame, min_chars: int, batches: int
) -> DataFrame:
    spark = documents.sparkSession
    lines = materialize_parquet(_compute_line_hashes(documents, min_chars))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(max_buckets, 1 + lines.count() // _LINES_PER_BUCKET)
    index = LineIndex(Warehouse(spark, create_scratch_dir(spark)), n_buckets)
    quantiles = lines.approxQuantile(
        "owner", [i / batches for i in range(batches)], 0.01
    )
    upper_bounds = sorted(
        {min(int(quantile), _MAX_DOC_ID) for quantile in quantiles[1:]}
    )
    duplicates, pending = [], lines
    with releasing_shuffles(spark):
        for batch, upper_bound in enumerate([*upper_bounds, _MAX_DOC_ID]):
            duplicates.append(
                index.admit(pending.filter(F.col("owner") <= upper_bound), batch)
            )
            pending = lines.filter(F.col("owner") > upper_bound)
    return union_by_name(duplicates)


def _remove_lines(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    with releasing_shuffles(documents.sparkSession):
        dropped_lines = materialize_parquet(
            duplicates.groupBy("doc").agg(F.collect_set("line").alias("dropped"))
        )
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    keyed_docs = documents.select(key(), passthrough_struct, text().alias("text"))
    # Never broadcast: these arrays grow with the corpus and are far larger in memory than on disk.
    keyed_docs = keyed_docs.join(dropped_lines.hint("merge"), "doc", "left")
    keyed_docs = keyed_docs.withColumn("lines", F.split("text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    return keyed_docs.select(
        "doc",
        "row",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("bigint").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(deduped_text)
        .alias("text"),
    )


def _with_deduplicated_text(df: DataFrame) -> DataFrame:
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )
