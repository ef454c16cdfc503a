"""Executor-side parsing of WARC files (ISO 28500) and the HTTP messages they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RESPONSE = "response"
REVISIT = "revisit"
CONTINUATION = "continuation"
HTTP_TYPE = "application/http"

_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED_HEADER = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_READ_BYTES = 16 << 20


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, the content block and an optional error message."""

    fields: dict[str, str]
    block: bytes | None
    error: str | None = None


def records(content: bytes) -> Iterator[Record]:
    """Parse a plain or gzipped WARC file. Corrupt data yields an error record, and parsing resumes where possible."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    is_resyncing = False
    try:
        for line in stream:
            if _VERSION_LINE.fullmatch(line):
                record = _read_record(stream)
                is_resyncing = record.error is not None
                yield record
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield Record({}, None, "bytes outside any record")
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield Record({}, None, "broken compression")


def _read_record(stream: BinaryIO) -> Record:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name in fields:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return Record(fields, None, "no content length")
    # A corrupt Content-Length can be huge, so read in chunks to allocate memory only for bytes that exist.
    chunks = []
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, _READ_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return (
        Record(fields, None, "truncated block")
        if remaining_bytes
        else Record(fields, b"".join(chunks))
    )


def with_payload(record: Record) -> Record:
    """Replace a complete record's block with its payload, which is None for revisit and corrupt records."""
    if record.error or record.fields.get("warc-type") == REVISIT:
        return record._replace(block=None)
    if not record.fields.get("content-type", "").lower().startswith(HTTP_TYPE):
        return record
    payload = http_payload(record.block)
    return Record(
        record.fields, payload, "malformed HTTP message" if payload is None else None
    )


def http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body with any chunked encoding removed, or None if the message is malformed."""
    header_separator = _HEADER_END.search(message)
    if not header_separator:
        return None
    if not _CHUNKED_HEADER.search(message, 0, header_separator.start()):
        return message[header_separator.end() :]
    chunks, offset = [], header_separator.end()
    while size_match := _CHUNK_SIZE.match(message, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if message[chunk_end : chunk_end + 2] != b"\r\n":
            break
        chunks.append(message[size_match.end() : chunk_end])
        offset = chunk_end + 2
    return None
