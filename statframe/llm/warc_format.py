"""Streaming WARC 1.1 reader and writer. At most one payload chunk is held in memory at a time."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INVALID_URI_CHARACTERS = re.compile(r"[\x00-\x20\x7f]")
_SHA256_HEX = re.compile("sha256:[0-9a-f]{64}")


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or truncated, or its payload does not match its header."""


class Header(NamedTuple):
    """A record's WARC and HTTP headers. ``stored_bytes`` is 0 for a revisit (no payload)."""

    record_id: str
    record_type: str
    date: str
    target_uri: str | None
    page_id: str | None
    refers_to: str | None
    declared_digest: str | None
    content_type: str | None
    http_head: bytes
    stored_bytes: int


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative length and SHA-256 through the end of the chunk."""

    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    last: bool


# WARC field names for the leading fields of Header, in order. WARC-Page-ID is an extension.
_HEADER_FIELDS = (
    "WARC-Record-ID",
    "WARC-Type",
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-Page-ID",
    "WARC-Refers-To",
    "WARC-Payload-Digest",
    "Content-Type",
)


def write_record(
    stream: BinaryIO, header: Header, chunks: Iterable[bytes], level: int
) -> None:
    """Append a record as a separate gzip member, validating its length and digest while writing."""
    fields = dict(zip(_HEADER_FIELDS, header))
    for name in ("WARC-Target-URI", "WARC-Page-ID"):
        fields[name] = fields[name] and _INVALID_URI_CHARACTERS.sub(
            lambda match: quote(match[0]), fields[name]
        )
    if header.record_type == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["Content-Length"] = len(header.http_head) + header.stored_bytes
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )

    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    digest = hashlib.sha256()
    size = 0
    stream.write(
        compressor.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + header.http_head)
    )
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
        stream.write(compressor.compress(chunk))
    _check_payload(header, size, digest.hexdigest())
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple[Header, Chunk]]:
    """Yield ``(header, chunk)`` pairs from an uncompressed stream. Empty payloads get one chunk."""
    while line := stream.readline(64):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptRecordError(f"a record starts with {line!r}")
        header = _read_header(stream)
        digest = hashlib.sha256()
        size = 0
        for chunk_no in count():
            bytes_to_read = min(chunk_bytes, header.stored_bytes - size)
            data = stream.read(bytes_to_read)
            digest.update(data)
            size += len(data)
            is_last = size == header.stored_bytes or len(data) < bytes_to_read
            if is_last:
                _check_payload(header, size, digest.hexdigest())
            yield header, Chunk(chunk_no, data, size, digest.hexdigest(), is_last)
            if is_last:
                break


def _read_header(stream: BinaryIO) -> Header:
    header_text = _read_header_block(stream, _MAX_HEADER_BYTES).decode(errors="replace")
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header_text)
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise CorruptRecordError(
            f"record {fields.get('warc-record-id')} has no valid length"
        )
    block_bytes = int(fields["content-length"])
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_head = (
        _read_header_block(stream, min(block_bytes, _MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    field_values = (fields.get(name.lower()) for name in _HEADER_FIELDS)
    return Header(*field_values, http_head, block_bytes - len(http_head))


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, limited to ``max_bytes``."""
    buffer = bytearray()
    while line := stream.readline(max_bytes - len(buffer)):
        buffer += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(buffer)


def _check_payload(header: Header, size: int, digest: str) -> None:
    if size != header.stored_bytes:
        raise CorruptRecordError(
            f"{header.record_id} has {size} of {header.stored_bytes} bytes"
        )
    declared_digest = header.declared_digest or ""
    can_verify = header.record_type != "revisit" and _SHA256_HEX.fullmatch(
        declared_digest
    )
    if can_verify and declared_digest != f"sha256:{digest}":
        raise CorruptRecordError(
            f"{header.record_id} does not have its declared digest"
        )
