"""Convert ARC crawls to WARC 1.1 (ISO 28500) and read WARC files.

ARC has no record IDs, record types or digests. They are derived with Spark SQL from each record's content
and location, so converting the same files again produces the same records.
"""

import gzip
import uuid
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    max_by,
    replace,
    sha1,
    struct,
    timestamp_add,
    timestamp_seconds,
    transform,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from claimledger.llm import arc
from claimledger.scale.keyed import skew_safe_join
from claimledger.scale.tasks import map_rows
from claimledger.session import pin_as_table
from claimledger.sources import files, storage

# Constants defined by the WARC standard and RFC 4648.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

COMPRESSION_LEVEL = 4
_STAGING_DIR = "_staging"
# ARC writes an unknown IP address as zeros, and an unknown content type as a bare word.
_IP_ADDRESS_PATTERN = r"(?i)^(?=.*[1-9a-f])(?=.*[.:])[\da-f.:]+$"
_MIME_TYPE_PATTERN = r"^[!-~]+/[ -~]+\z"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def convert_arc(
    archives: DataFrame,
    folder: str,
    dedup_from_bytes: int | None = 0,
    precedence: Column | None = None,
    file_bytes: int = 64 << 20,
) -> DataFrame:
    """Convert ARC `archives` (`path`, `content`) to WARC files in `folder` and return the file listing.

    ARC file headers become warcinfo records, HTTP responses become response records, other content becomes
    resource records, and corrupt sections become metadata records that describe the error.

    Responses with identical payloads of at least `dedup_from_bytes` are deduplicated: one keeps the payload
    and the rest become revisit records. Pass None to disable deduplication. The payload is kept by the
    earliest capture, or by the one with the highest `precedence`, an expression over `arc.read_arc` columns.

    The archives are read twice, first to compute digests. A record is identified by its `path`, offset, URL
    and date, so a file passed twice with the same path is written twice with the same record IDs.
    """
    records = with_warc_fields(arc.read_arc(archives))
    if dedup_from_bytes is not None:
        records = mark_revisits(records, dedup_from_bytes, precedence)
    return write_warc(records, folder, file_bytes)


def base32_sha1(content: Column) -> Column:
    """Return the SHA-1 of `content` in uppercase base32, the encoding used for WARC digests."""

    def hex_to_base32(digest: Column) -> Column:
        # Every 10 hex digits map to 8 base32 digits.
        groups = [
            lpad(conv(digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(
            concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS
        )

    # Bind the hash to a lambda argument so it is evaluated once rather than once per reference.
    return transform(array(sha1(content)), hex_to_base32)[0]


def with_warc_fields(records: DataFrame) -> DataFrame:
    """Add `record_id`, `record_type` and `payload_digest` to the output of `arc.read_arc`."""
    is_corrupt = col("error").isNotNull()
    is_filedesc = col("url").startswith(arc.FILEDESC_PREFIX)
    record_type = (
        when(is_corrupt, "metadata")
        .when(is_filedesc, "warcinfo")
        .when(col("http_head").isNotNull(), "response")
        .otherwise("resource")
    )
    error_payload = format_string(
        "arc-file: %s\r\narc-offset: %d\r\nerror: %s\r\n", "path", "offset", "error"
    )
    return records.withColumns(
        {
            "record_id": _uuid5_urn(
                concat_ws(" ", "path", "offset", "url", unix_seconds("date"))
            ),
            "record_type": record_type,
            "payload_digest": when(
                ~is_corrupt & ~is_filedesc, base32_sha1(col("payload"))
            ),
            "payload": when(is_corrupt, error_payload.cast("binary")).otherwise(
                col("payload")
            ),
            "content_type": when(is_corrupt, "application/warc-fields").otherwise(
                col("content_type")
            ),
            "date": coalesce("date", timestamp_seconds(lit(0))),
            "original": lit(None).cast(
                "struct<record_id: string, url: string, date: timestamp>"
            ),
        }
    )


def mark_revisits(
    records: DataFrame, min_bytes: int = 0, precedence: Column | None = None
) -> DataFrame:
    """Deduplicate responses by payload, converting duplicates to revisit records that reference the `original`."""
    is_eligible = (col("record_type") == "response") & (length("payload") >= min_bytes)
    sort_key = struct(
        -unix_micros("date") if precedence is None else precedence, "record_id"
    )
    keyed = records.withColumn(
        "shared_digest", when(is_eligible, col("payload_digest"))
    )
    original = max_by(struct("record_id", "url", "date"), sort_key)
    originals = pin_as_table(
        keyed.filter(is_eligible)
        .groupBy("shared_digest")
        .agg(original.alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    is_revisit = col("original.record_id") != col("record_id")
    updates = {
        "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        "original": when(is_revisit, col("original")),
    }
    joined = skew_safe_join(keyed.drop("original"), originals, ["shared_digest"])
    return joined.withColumns(updates).drop("shared_digest")


def write_warc(
    records: DataFrame, folder: str, file_bytes: int = 64 << 20
) -> DataFrame:
    """Write the output of `with_warc_fields` to files of up to about `file_bytes`, one gzip member per record.

    Returns each file's `path`, `records` and `bytes`. Tasks write to `_staging`, and only files from task
    attempts that Spark accepted are moved to `folder`, so failed or retried tasks do not duplicate records.
    """
    spark = records.sparkSession
    folder = storage.qualify_path(spark, folder)
    storage.make_folders(spark, folder)
    stage = partial(_stage_files, folder=folder, file_bytes=file_bytes)
    staged = pin_as_table(
        _serialize_records(records).mapInArrow(
            stage, "name string, records long, bytes long"
        )
    )

    def init_task():
        target = files.Folder(folder)

        def publish(name: str) -> tuple[str]:
            if files.move(target, f"{_STAGING_DIR}/{name}", target, name) != "moved":
                raise OSError(f"Could not publish {name} in {folder}")
            return (f"{folder}/{name}",)

        return publish

    return pin_as_table(
        map_rows(staged, init_task, ["name"], "path string", drop=["name"])
    )


def load_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the `path` and `content` of the WARC files directly under `folder`."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC `archives` (`path`, `content`) into one row per record.

    `headers` keys are lowercased. HTTP responses are split into `http_head` and `payload`. Parsing of a corrupt
    file stops at the corruption and emits one row with an `error`. Null or empty content produces no rows.
    """
    return arc.parse_archives(archives, _parse_warc_records, RECORD_SCHEMA)


def _uuid5_urn(name: Column) -> Column:
    """Return the UUIDv5 of `name` in the URL namespace, as a URN in the angle brackets WARC requires."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(14, 3),
        variant,
        digest.substr(18, 3),
    ]
    return format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts, digest.substr(21, 12))


def _serialize_records(records: DataFrame) -> DataFrame:
    def format_timestamp(date_col: str) -> Column:
        utc_time = timestamp_add(
            "SECOND", unix_seconds(date_col), lit("1970-01-01").cast("timestamp_ntz")
        )
        return concat(replace(utc_time.cast("string"), lit(" "), lit("T")), lit("Z"))

    def escape_uri(url_col: str) -> Column:
        return replace(replace(url_col, lit(" "), lit("%20")), lit("\r"), lit("%0D"))

    block = col("block")
    is_capture = col("record_type") != "warcinfo"
    content_type = (
        when(col("http_head").isNotNull(), HTTP_RESPONSE)
        .when(col("content_type").rlike(_MIME_TYPE_PATTERN), col("content_type"))
        .otherwise("application/octet-stream")
    )
    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": format_timestamp("date"),
        "WARC-Target-URI": when(is_capture, escape_uri("url")),
        "WARC-IP-Address": when(
            is_capture & col("ip").rlike(_IP_ADDRESS_PATTERN), col("ip")
        ),
        "WARC-Profile": when(col("record_type") == "revisit", REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": escape_uri("original.url"),
        "WARC-Refers-To-Date": format_timestamp("original.date"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": concat(lit("sha1:"), base32_sha1(block)),
        "Content-Type": content_type,
        "Content-Length": length(block).cast("string"),
    }
    # A null field produces a null line, which concat_ws skips.
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n")).cast("binary")
    blocks = records.withColumn(
        "block", concat(coalesce("http_head", lit(b"")), "payload")
    )
    return blocks.select(concat(header, block, lit(b"\r\n\r\n")).alias("record"))


def _stage_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    def write_staging_file(members: list[bytes]) -> pa.RecordBatch:
        name = f"{uuid.uuid4().hex}.warc.gz"
        content = b"".join(members)
        files.Folder(folder).write(f"{_STAGING_DIR}/{name}", content)
        return pa.record_batch(
            {"name": [name], "records": [len(members)], "bytes": [len(content)]}
        )

    members, size = [], 0
    for batch in batches:
        for record in batch["record"]:
            members.append(gzip.compress(record.as_py(), COMPRESSION_LEVEL, mtime=0))
            size += len(members[-1])
            if size >= file_bytes:
                yield write_staging_file(members)
                members, size = [], 0
    if members:
        yield write_staging_file(members)


def _parse_warc_records(stream: BinaryIO) -> Iterator[dict]:
    offset = 0
    try:
        while line := stream.readline():
            if not line.strip():
                offset += len(line)
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("not the start of a record")
            headers = _parse_headers(stream)
            if not headers.get("content-length", "").isdecimal():
                raise ValueError("the record declares no length")
            block = arc.read_block(stream, int(headers["content-length"]))
            is_http = headers.get("content-type", "").startswith("application/http")
            yield {"offset": offset, "headers": headers} | arc.split_block(
                block, is_http
            )
            offset = stream.tell()
    except (ValueError, *arc.CORRUPTION_ERRORS) as error:
        yield {"offset": offset, "error": str(error)}


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to a blank line, unfolding continuation lines and joining the values of repeated headers."""
    fields: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    return fields
