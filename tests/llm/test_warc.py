"""Tests for WARC derivative records and archive round trips, using synthetic responses."""

import base64
import gzip
import hashlib
import json
import time

import pytest

from shelfcast.llm.warc import build_derivatives, read_archives, write_archives
from shelfcast.llm.web_pages import parse_page
from tests.support import column, physical_plan

PAGE = (
    "<!DOCTYPE html><html><head><title>Caf&eacute;  list</title><meta name=robots content='all'>"
    '<style>p{}</style><script src="/a.js">var t="</p>";</script></head><body><!-- <p>no</p> -->'
    '<P title="1 > 0">Crème <b>brû</b>lée &amp; 1 < 2<br>next\n line'
    '<li><a href="/x?a&amp;b">link</a>'
)
TEXT = "Café list\nCrème brûlée & 1 < 2\nnext line\nlink"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(
    name, body, headers="Content-Type: text/html\r\n", kind="response", digest=None
):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2024-01-02T03:04:05Z\r\nWARC-Target-URI: https://example.org/{name}\r\n"
        f"WARC-Payload-Digest: {digest or sha1(body)}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def run_build_derivatives(spark, records):
    rows = [(name, raw, "kept", "kept too", "replaced") for name, raw in records]
    schema = "name string, record binary, source string, text string, content string"
    return build_derivatives(spark.createDataFrame(rows, schema))


def parse_warc_record(raw):
    warc_header, _, rest = bytes(raw).partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert fields["WARC-Block-Digest"] == sha1(rest[:-4])
    return fields, rest[:-4].decode()


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    headers = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\nX-Long: one\r\n two\r\n"
    derivatives_df = run_build_derivatives(
        spark, [("page", record("page", PAGE.encode(), headers))] * 2
    )
    assert "Exchange" not in physical_plan(derivatives_df)
    metadata, conversion, *duplicates = derivatives_df.collect()
    assert duplicates == [metadata, conversion]
    (metadata_fields, metadata_json), (conversion_fields, text) = (
        parse_warc_record(row.record) for row in duplicates
    )

    assert (metadata_fields["WARC-Type"], conversion_fields["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    for fields in (metadata_fields, conversion_fields):
        assert fields["WARC-Refers-To"] == "<urn:test:page>"
        assert fields["WARC-Target-URI"] == "https://example.org/page"
        assert fields["WARC-Date"] == "2024-01-02T03:04:05Z"
        assert fields["WARC-Source-Payload-Digest"] == sha1(PAGE.encode())
    assert text == conversion.content == TEXT
    assert (conversion.source, conversion.text, conversion.source_verified) == (
        "kept",
        "kept too",
        True,
    )
    parsed_metadata = json.loads(metadata_json)
    assert len(parsed_metadata["warc"]["headers"]) == 7
    assert parsed_metadata["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
        ["X-Long", "one two"],
    ]
    assert parsed_metadata["page"] == {
        "title": "Café list",
        "metas": [{"name": "robots", "content": "all"}],
        "links": [
            {"element": "script", "url": "/a.js"},
            {"element": "a", "url": "/x?a&b"},
        ],
    }


def test_handles_encodings_and_edge_case_records(spark):
    compressed = gzip.compress(PAGE.encode())
    chunked = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
    records = {
        "chunked": record("a", chunked, encoding_headers, digest=sha1(compressed)),
        "latin": record(
            "b",
            PAGE.encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1\r\n",
        ),
        "plain": record(
            "c", b"a <b>\r\n\r\nc", "Content-Type: text/plain; charset=nonsense\r\n"
        ),
        "empty": record("d", b""),
        "long": record("e", b"<p>word" * 100_000),
        "altered": record("f", b"now", digest=sha1(b"then")),
        "image": record("g", b"\x89PNG", "Content-Type: image/png\r\n"),
        "unreadable": record("h", b"\xff", "Content-Encoding: gzip\r\n"),
        "request": record("i", b"", kind="request"),
        "cut": record("j", b"some body")[:-9],
        "junk": b"\xff\xfe",
        "null": None,
    }
    rows = run_build_derivatives(spark, list(records.items())).collect()
    texts = {row.name: row.content for row in rows if row.record_type == "conversion"}
    assert texts == {
        "chunked": TEXT,
        "latin": TEXT,
        "plain": "a <b>\r\n\r\nc",
        "empty": "",
        "long": "\n".join(["word"] * 100_000),
        "altered": "now",
    }
    assert {row.name for row in rows if row.record_type == "metadata"} == {
        *texts,
        "image",
        "unreadable",
    }
    assert {row.name for row in rows if row.problem} == {
        "unreadable",
        "cut",
        "junk",
        "null",
    }
    assert {row.name for row in rows if row.source_verified is False} == {"altered"}


@pytest.mark.parametrize(
    "unit", ["<a ", "<!--", "<script>", '<a b="', "<", "<a b = ", "<title x"]
)
def test_parses_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    parse_page(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_archive_round_trip_preserves_records(spark, tmp_path):
    records = [record(str(i), b"WARC/1.0\r\n\r\n" * i) for i in range(9)]
    records_df = spark.createDataFrame(
        [(raw,) for raw in [*records, None]], "record binary"
    )
    archive_dir = tmp_path / "web archives"
    assert write_archives(records_df.repartition(3), str(archive_dir)) == 9
    (archive_dir / "plain.warc").write_bytes(records[0] + records[1])
    actual = column(read_archives(spark, str(archive_dir)), "record")
    assert sorted(actual) == sorted(records + records[:2])
    with pytest.raises(FileExistsError):
        write_archives(records_df, str(archive_dir))


def test_empty_input_produces_no_derivatives(spark):
    assert build_derivatives(spark.createDataFrame([], "record binary")).count() == 0
