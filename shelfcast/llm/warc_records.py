"""Parse and serialise WARC 1.1 records, and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple

MAX_INFLATED_BYTES = 1 << 27

_MAX_LINE_BYTES = 1 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC record or an HTTP response: a start line, ordered header fields, and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching ``name`` (case-insensitive), or None."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the raw bytes of each record in an uncompressed archive."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline(_MAX_LINE_BYTES))
        length = _get_content_length(_parse_message(b"".join(header_lines), "WARC/"))
        yield b"".join([*header_lines, stream.read(length), b"\r\n\r\n"])


def parse_record(record: bytes) -> Message:
    """Parse a WARC record, with its content block as the body. Raises ``ValueError`` if malformed."""
    message = _parse_message(record, "WARC/")
    length = _get_content_length(message)
    if len(message.body) < length:
        raise ValueError("the block is shorter than its Content-Length")
    return message._replace(body=message.body[:length])


def parse_response(block: bytes) -> Message:
    """Parse an HTTP response without decoding its body. Raises ``ValueError`` if it is not HTTP."""
    return _parse_message(block, "HTTP/")


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers set to None and adding Content-Length."""
    header_lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    header_text = (
        f"WARC/1.1\r\n{''.join(header_lines)}Content-Length: {len(block)}\r\n\r\n"
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected_digest: str | None, content: bytes) -> bool | None:
    """Return whether a Base32 or hex digest matches ``content``, or None if it can't be checked."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm.replace("-", "") not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm.replace("-", ""), content).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def entity(response: Message) -> bytes:
    """Return the de-chunked body. Tolerates crawlers that de-chunk it but keep the header."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    stream, chunks = BytesIO(response.body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(min(size, len(response.body))))
            stream.readline()
    except ValueError:
        return b"".join(chunks) if chunks else response.body
    return b"".join(chunks)


def content(response: Message) -> bytes:
    """Decompress the entity body, tolerating truncation. Raises ``ValueError`` on failure."""
    encoding = (response.get("Content-Encoding") or "identity").lower()
    data = entity(response)
    if encoding == "identity" or not data:
        return data
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported Content-Encoding {encoding}")
    # Try a gzip or zlib header first, then fall back to raw deflate, which some servers send.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(data, MAX_INFLATED_BYTES + 1)
        except zlib.error:
            continue
        if len(decompressed) > MAX_INFLATED_BYTES:
            raise ValueError(f"the content inflates to over {MAX_INFLATED_BYTES} bytes")
        if decompressed or decompressor.eof:
            return decompressed
    raise ValueError(f"the content is not valid {encoding}")


def _parse_message(data: bytes, protocol: str) -> Message:
    stream, headers = BytesIO(data), []
    first_line = _decode_field(stream.readline(_MAX_LINE_BYTES)).strip()
    if not first_line.startswith(protocol):
        raise ValueError(f"expected a first line that starts with {protocol}")
    while line := _decode_field(stream.readline()).rstrip():
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return Message(first_line, headers, stream.read())


def _decode_field(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _get_content_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not length.isdecimal():
        raise ValueError("the record has no valid Content-Length")
    return int(length)
