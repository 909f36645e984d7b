"""Read and write WARC archives, and derive linked metadata and plain-text conversion records.

Archives are DataFrames with one complete record per row in the binary column ``record``. Each
response is converted within its partition, so building derivatives requires no shuffle.
"""

from __future__ import annotations

import gzip
import io
import json
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.documents import BLOCK_BYTES, iter_text_blocks
from shelfcast.llm.storage import create, open_stream
from shelfcast.llm.warc_records import (
    Message,
    content,
    digest,
    digest_matches,
    entity,
    format_record,
    parse_record,
    parse_response,
    split_records,
)
from shelfcast.llm.web_pages import Page, decode, parse_page
from shelfcast.sources import files

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DERIVATIVE_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_payload_digest": pa.string(),
        "source_verified": pa.bool_(),
        "block_digest": pa.string(),
        "content_length": pa.int32(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record per response, plus a ``conversion`` record for HTML or text.

    The metadata is JSON with all WARC and HTTP headers of the source, its digests, and the page's
    title, links and meta tags. The conversion is the full plain text, empty for an empty page.
    Both reference the source's id, URI and date, and the metadata references the conversion. Record
    ids are derived deterministically from the source, so duplicates and reruns yield the same records.
    ``source_verified`` is whether the source's digests match, or null if it has none to check.

    Other record types and empty input produce no rows. A null or malformed record produces one row
    with only ``problem`` set; undecodable content produces a metadata record with ``problem`` set.
    Other input columns are passed through unless their names collide with an output column.
    """
    passthrough = records.drop("content", *_DERIVATIVE_SCHEMA.names)
    # Add a placeholder field because Arrow can't transfer an empty struct.
    source = F.struct(
        *(passthrough[f"`{name}`"] for name in passthrough.columns),
        F.lit(0).alias("record"),
    )
    raw_record = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    inputs = records.select(source.alias("source"), raw_record.alias("text"))
    schema = StructType(
        [inputs.schema["source"], *from_arrow_schema(_DERIVATIVE_SCHEMA)]
    )
    derived = inputs.mapInArrow(_derive_partition, schema)
    block = F.substring("record", -F.col("content_length") - 4, F.col("content_length"))
    passthrough_cols = (
        F.col("source")[name].alias(name) for name in passthrough.columns
    )
    return derived.select(
        *passthrough_cols,
        *_DERIVATIVE_SCHEMA.names,
        block.cast("string").alias("content"),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the .warc and .warc.gz files under ``path`` as rows of ``archive`` path and ``record``.

    Files are distributed across tasks and streamed, so they don't need to fit in memory.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return listing.select("path").mapInArrow(
        _read_partition, "archive string, record binary"
    )


def write_archives(records: DataFrame, folder: str) -> int:
    """Write one .warc.gz file per non-empty partition to a new ``folder``; return the record count.

    Each record is a separate gzip member, as WARC tools expect. Null records are skipped.
    """
    spark = records.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    write = partial(_write_partition, files.qualify_path(spark, folder))
    partition_counts = (
        records.select("record").dropna().mapInArrow(write, "records bigint")
    )
    total = partition_counts.agg(F.zeroifnull(F.sum("records"))).first()[0]
    files.create_text_file_atomically(spark, f"{folder}/_SUCCESS", "")
    return total


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        records, buffered_bytes = [], 0
        with io.BufferedReader(open_stream(path)) as stream:
            for record in chain(split_records(stream), [None]):
                if records and (record is None or buffered_bytes >= BLOCK_BYTES):
                    yield pa.record_batch(
                        {"archive": [path] * len(records), "record": records}
                    )
                    records, buffered_bytes = [], 0
                records.append(record)
                buffered_bytes += len(record or b"")


def _write_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is not None:
        with create(
            f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        ) as stream:
            for count, record in enumerate(chain([first], records), 1):
                stream.write(gzip.compress(record, compresslevel=6, mtime=0))
        yield pa.record_batch({"records": [count]})


def _derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        source_indexes, rows = [], []
        for index, record in enumerate(block["text"].to_pylist()):
            try:
                derived = _derive_records(parse_record(record))
            except ValueError as error:
                derived = [{"problem": str(error)}]
            source_indexes += [index] * len(derived)
            rows += derived
        source = block["source"].take(pa.array(source_indexes, pa.int32()))
        yield pa.RecordBatch.from_pylist(rows, _DERIVATIVE_SCHEMA).add_column(
            0, "source", source
        )


def _derive_records(source: Message) -> list[dict]:
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    is_http = source.body.startswith(b"HTTP/")
    response = parse_response(source.body) if is_http else Message("", [], source.body)
    page, error_message = None, None
    try:
        page = _extract_page(response) if is_http else None
    except ValueError as error:
        error_message = str(error)

    payload = entity(response)
    payload_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        digest_matches(source.get("WARC-Block-Digest"), source.body),
        digest_matches(payload_digest, payload)
        or digest_matches(payload_digest, response.body),
    } - {None}
    common_fields = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "source_payload_digest": payload_digest or digest(payload),
        "source_verified": all(digest_checks) if digest_checks else None,
        "problem": error_message,
    }
    metadata = {
        "warc": {"version": source.first_line, "headers": source.fields},
        "http": {"status_line": response.first_line, "headers": response.fields},
        "payload": {
            "length": len(payload),
            "digest": common_fields["source_payload_digest"],
        },
    }
    date, conversions = source.get("WARC-Date"), []
    if page:
        metadata["page"] = {
            "title": page.title,
            "metas": page.metas,
            "links": page.links,
        }
        conversions = [
            _build_record(
                "conversion",
                "text/plain; charset=utf-8",
                page.text,
                common_fields,
                date,
            )
        ]
    metadata_json = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    conversion_id = conversions[0]["record_id"] if conversions else None
    return [
        _build_record(
            "metadata",
            "application/json",
            metadata_json,
            common_fields,
            date,
            conversion_id,
        ),
        *conversions,
    ]


def _extract_page(response: Message) -> Page | None:
    content_type = response.get("Content-Type") or _HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    decoded = decode(content(response), content_type)
    return (
        parse_page(decoded)
        if media_type in _HTML_TYPES
        else Page(decoded, None, [], [])
    )


def _build_record(
    record_type: str,
    media_type: str,
    text: str,
    common_fields: dict,
    date: str | None,
    concurrent_to: str | None = None,
) -> dict:
    uuid_name = f"{record_type} {common_fields['refers_to']} {common_fields['target_uri']} {common_fields['source_payload_digest']}"
    block = text.encode(errors="replace")
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, uuid_name).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": common_fields["target_uri"],
        "WARC-Refers-To": common_fields["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Source-Payload-Digest": common_fields["source_payload_digest"],
        "WARC-Block-Digest": digest(block),
        "Content-Type": media_type,
    }
    return common_fields | {
        "record_type": record_type,
        "record_id": headers["WARC-Record-ID"],
        "block_digest": headers["WARC-Block-Digest"],
        "content_length": len(block),
        "record": format_record(headers, block),
    }
