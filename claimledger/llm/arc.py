"""Reader for ARC, the web crawl archive format that preceded WARC.

A file is a sequence of records, each consisting of a space-delimited header line, a content block whose
byte length is given by the last header field, and a line feed. The first record describes the file and
sets the format version of the headers that follow.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

# Header line patterns by version. They allow spaces in URLs and content types, which some crawlers wrote.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>[\w+.-]+:.*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = (
    rb" (?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
)
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}
FILEDESC_PREFIX = "filedesc:"

# Exceptions raised by a truncated or corrupt gzip stream.
CORRUPTION_ERRORS = (EOFError, zlib.error, gzip.BadGzipFile)
_HTTP_HEAD_PATTERN = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_BATCH_BYTES = 4 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "version": pa.int32(),
        "url": pa.string(),
        "ip": pa.string(),
        "date": pa.timestamp("us", "UTC"),
        "content_type": pa.string(),
        "status": pa.string(),
        "checksum": pa.string(),
        "location": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_arc(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC v1 and v2 `archives` (`path`, `content`) into one row per record.

    `offset` is in uncompressed bytes. HTTP responses are split into `http_head` and `payload`. A malformed
    section produces one row with an `error`, and parsing resumes at the next header line. A truncated
    file ends with an error row. Null or empty content produces no rows.
    """
    return parse_archives(archives, _parse_arc_records, RECORD_SCHEMA)


def parse_archives(
    archives: DataFrame, parse: Callable[[BinaryIO], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply `parse` to each file with streaming decompression, and emit the records in small batches."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in parse(_open_archive(content.as_py() or b"")):
                    buffer.append(record | {"path": path})
                    buffered_bytes += len(record.get("payload", b"")) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files = archives.select(col("path").cast("string"), col("content").cast("binary"))
    return files.mapInArrow(parse_batches, from_arrow_schema(schema))


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length > 0:
        chunks.append(stream.read(min(length, _BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("the record is shorter than declared")
        length -= len(chunks[-1])
    return b"".join(chunks)


def split_block(block: bytes, is_http: bool) -> dict[str, bytes | None]:
    """Split a block into its `http_head`, if any, including the trailing blank line, and its `payload`."""
    head_match = _HTTP_HEAD_PATTERN.match(block) if is_http else None
    return {
        "http_head": head_match and head_match[0],
        "payload": block[head_match.end() if head_match else 0 :],
    }


def _open_archive(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def _parse_arc_records(stream: BinaryIO) -> Iterator[dict]:
    version, offset, in_sync = 1, 0, True
    try:
        while line := stream.readline():
            if header := _parse_header(line, version):
                block = read_block(stream, int(header["length"]))
                version, in_sync = header["version"], True
                is_http = header["url"].lower().startswith(("http:", "https:"))
                yield header | {"offset": offset} | split_block(block, is_http)
                offset += len(block)
            elif line.strip() and in_sync:
                in_sync = False
                yield {
                    "offset": offset,
                    "error": f"not a header line of version {version}",
                }
            offset += len(line)
    except CORRUPTION_ERRORS as exc:
        yield {"offset": offset, "error": str(exc)}


def _parse_header(line: bytes, version: int) -> dict | None:
    """Parse a header line into fields, or return None if invalid. A filedesc record can change the version."""
    if line.startswith(FILEDESC_PREFIX.encode()):
        version = 2 if HEADER_PATTERNS[2].fullmatch(line) else 1
    if not (match := HEADER_PATTERNS[version].fullmatch(line)):
        return None
    fields = {
        name: raw.decode(errors="replace")
        for name, raw in match.groupdict().items()
        if raw != b"-"
    }
    try:
        date = datetime.fromisoformat(f"{fields['date'][:8]}T{fields['date'][8:]}")
    except ValueError:
        return None
    return fields | {"version": version, "date": date.replace(tzinfo=UTC)}
