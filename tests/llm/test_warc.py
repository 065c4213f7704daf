"""Tests for ARC and WARC reading and conversion, using synthetic crawls and simulated corruption."""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from claimledger.llm import warc
from claimledger.llm.arc import read_arc
from claimledger.llm.warc import convert_arc, read_warc, load_warc_files
from tests.helpers import by, collect_rows
from tests.llm.corpus import with_clashing_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
# Mimics a record boundary in both the ARC and WARC formats.
EDGE_CASE_PAYLOAD = (
    b"\xff\0\n\nhttp://no.example/ 0 20010101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)


def record(fields: str, block: bytes) -> bytes:
    return f"{fields} {len(block)}\n".encode() + block + b"\n"


FIRST_ARCHIVE_RECORDS = [
    record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address ...\n",
    ),
    record(
        "http://a.example/with space 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + EDGE_CASE_PAYLOAD,
    ),
    record("dns:a.example 0.0.0.0 199611041421 no-type", b"a.example. IN A 192.0.2.1"),
    record("http://empty.example/ 192.0.2.1 19961104142104 text/html", HTTP_HEADER),
]
SECOND = [
    record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL ...\n",
    ),
    record(
        "http://b.example/ 192.0.2.2 19970406023000 text/html 302 f00d /new 99 two.arc",
        HTTP_HEADER + EDGE_CASE_PAYLOAD,
    ),
    record(
        "http://void.example/ 192.0.2.2 19970406023001 text/html 200 - - 300 two.arc",
        HTTP_HEADER,
    ),
]
CRAWL_FILES = {
    "one.arc": b"".join(FIRST_ARCHIVE_RECORDS),
    "two.arc.gz": b"".join(map(gzip.compress, SECOND)),
}


def make_archives_df(spark, files):
    return with_clashing_columns(
        spark.createDataFrame(files, "path string, content binary")
    )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_warc_rows(spark, folder) -> list[dict]:
    return [
        row | dict(row["headers"])
        for row in collect_rows(read_warc(load_warc_files(spark, str(folder))))
    ]


def test_parses_arc_v1_and_v2_headers(spark):
    rows = by(
        read_arc(
            make_archives_df(
                spark, [("joined.arc", b"".join(FIRST_ARCHIVE_RECORDS + SECOND))]
            )
        ),
        "url",
    )
    assert [row["version"] for row in rows.values()] == [1, 1, 1, 1, 2, 2, 2]
    assert [row["offset"] for row in rows.values()] == [
        len(b"".join((FIRST_ARCHIVE_RECORDS + SECOND)[:n])) for n in range(7)
    ]
    row_with_spaces = rows["http://a.example/with space"]
    redirect_row = rows["http://b.example/"]
    assert (
        row_with_spaces["content_type"],
        row_with_spaces["http_head"],
        row_with_spaces["payload"],
    ) == ("text/html; charset=x", HTTP_HEADER, EDGE_CASE_PAYLOAD)
    assert (
        redirect_row["status"],
        redirect_row["checksum"],
        redirect_row["location"],
    ) == ("302", "f00d", "/new")
    assert rows["dns:a.example"]["date"] == datetime(1996, 11, 4, 14, 21, tzinfo=UTC)


def test_round_trip(spark, tmp_path):
    written_files = collect_rows(
        convert_arc(
            make_archives_df(spark, CRAWL_FILES.items()),
            str(tmp_path),
            dedup_from_bytes=1,
        )
    )
    rows = read_warc_rows(spark, tmp_path)
    assert (
        sum(file["records"] for file in written_files)
        == len({row["warc-record-id"] for row in rows})
        == 7
    )
    assert Counter(row["warc-type"] for row in rows) == {
        "warcinfo": 2,
        "response": 3,
        "resource": 1,
        "revisit": 1,
    }
    assert all(
        row["warc-block-digest"] == digest((row["http_head"] or b"") + row["payload"])
        for row in rows
    )

    by_uri = {row.get("warc-target-uri"): row for row in rows}
    response = by_uri["http://a.example/with%20space"]
    revisit = by_uri["http://b.example/"]
    record_key = (
        f"one.arc {len(FIRST_ARCHIVE_RECORDS[0])} http://a.example/with space 847117263"
    )
    assert (
        response["warc-record-id"]
        == revisit["warc-refers-to"]
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    )
    assert (
        response["warc-payload-digest"]
        == revisit["warc-payload-digest"]
        == digest(EDGE_CASE_PAYLOAD)
    )
    assert (response["payload"], revisit["payload"], revisit["http_head"]) == (
        EDGE_CASE_PAYLOAD,
        b"",
        HTTP_HEADER,
    )
    assert (revisit["warc-refers-to-date"], revisit["warc-date"]) == (
        "1996-11-04T14:21:03Z",
        "1997-04-06T02:30:00Z",
    )
    assert (
        response["warc-ip-address"] == "192.0.2.1"
        and "warc-ip-address" not in by_uri["dns:a.example"]
    )

    for file in tmp_path.glob("*.warc.gz"):
        gzip_member = zlib.decompressobj(wbits=31).decompress(file.read_bytes())
        header, _, block = gzip_member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )


def test_precedence_selects_canonical_record(spark, tmp_path):
    convert_arc(
        make_archives_df(spark, CRAWL_FILES.items()),
        str(tmp_path),
        precedence=col("url"),
    )
    revisits = [
        row for row in read_warc_rows(spark, tmp_path) if row["warc-type"] == "revisit"
    ]
    assert {row["warc-refers-to-target-uri"] for row in revisits} == {
        "http://b.example/",
        "http://void.example/",
    }


def test_reports_corrupt_records_without_failing(spark, tmp_path):
    files = {
        "junk.arc": FIRST_ARCHIVE_RECORDS[0]
        + b"made-up junk\nmore\n"
        + FIRST_ARCHIVE_RECORDS[1].replace(b"199611", b"199613")[:75]
        + b"\n"
        + FIRST_ARCHIVE_RECORDS[3],
        "cut.arc": FIRST_ARCHIVE_RECORDS[0] + FIRST_ARCHIVE_RECORDS[1][:-9],
        "cut.arc.gz": gzip.compress(FIRST_ARCHIVE_RECORDS[0])
        + gzip.compress(FIRST_ARCHIVE_RECORDS[1])[:30],
        "empty.arc": b"",
        "null.arc": None,
        None: FIRST_ARCHIVE_RECORDS[0],
    }
    convert_arc(make_archives_df(spark, files.items()), str(tmp_path))
    type_counts = Counter(row["warc-type"] for row in read_warc_rows(spark, tmp_path))
    assert type_counts == {"warcinfo": 4, "metadata": 3, "response": 1}
    corrupt_files = [
        ("a", b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort"),
        ("b", b"WARC/1.0\r\n\r\n"),
        ("c", b"junk"),
    ]
    assert all(
        by(read_warc(make_archives_df(spark, corrupt_files)), "path", "error")[path]
        for path in "abc"
    )


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    original_stage_files = warc._stage_files

    def stage_then_fail_once(batches, **options):
        yield from original_stage_files(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up: the executor is lost")

    monkeypatch.setattr(warc, "_stage_files", stage_then_fail_once)
    convert_arc(
        make_archives_df(spark, CRAWL_FILES.items()).coalesce(1),
        str(tmp_path),
        dedup_from_bytes=None,
        file_bytes=1,
    )
    assert (
        len(read_warc_rows(spark, tmp_path))
        == len(list(tmp_path.glob("_staging/*")))
        == 7
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_empty_input_and_duplicate_files(spark, tmp_path, copies):
    convert_arc(make_archives_df(spark, [*CRAWL_FILES.items()] * copies), str(tmp_path))
    assert len(read_warc_rows(spark, tmp_path)) == 7 * copies
