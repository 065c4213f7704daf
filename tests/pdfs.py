"""Helpers for building minimal test PDFs without a PDF library. All content is synthetic."""

import base64
import os
import zlib
from pathlib import Path

from tests.helpers import time_at

HELVETICA = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
)


def stream(data: bytes, encoding: str = "plain", entries: bytes = b"") -> bytes:
    if encoding != "plain":
        data = zlib.compress(data)
        filters = b"/FlateDecode"
        if encoding == "ascii85":
            data = base64.a85encode(data) + b"~>"
            filters = b"[/ASCII85Decode /FlateDecode]"
        entries += b" /Filter " + filters
    return b"<< %s /Length %d >>\nstream\n%s\nendstream" % (entries, len(data), data)


def shown(text: str, x: float, y: float) -> bytes:
    escaped = (
        text.replace("\\", "\\\\")
        .replace("(", "\\(")
        .replace(")", "\\)")
        .encode("cp1252")
    )
    return b"BT /F1 10 Tf 1 0 0 1 %g %g Tm (%s) Tj ET\n" % (x, y, escaped)


def draw_text_lines(*lines: str) -> bytes:
    return b"".join(shown(line, 50, 700 - 20 * row) for row, line in enumerate(lines))


def pdf(
    *pages: bytes,
    encoding="plain",
    font=HELVETICA,
    extra=None,
    resources=b"",
    trailer=b""
) -> bytes:
    """Build a PDF with one content stream per page. Page objects are written in reverse order."""
    page_ids = range(100, 100 + 2 * len(pages), 2)
    kids = b" ".join(b"%d 0 R" % page_id for page_id in page_ids)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Resources << /Font << /F1 3 0 R >> %s >> >>"
        % (kids, resources),
        3: font,
    }
    for page_id, page in reversed(list(zip(page_ids, pages))):
        objects[page_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            page_id + 1
        )
        objects[page_id + 1] = stream(page, encoding)
    body, xref = b"%PDF-1.4\n", b"xref\n"
    for object_id, value in {**objects, **(extra or {})}.items():
        xref += b"%d 1\n%010d 00000 n \n" % (object_id, len(body))
        body += b"%d 0 obj\n%s\nendobj\n" % (object_id, value)
    return (
        body
        + xref
        + b"trailer\n<< /Root 1 0 R %s >>\nstartxref\n%d\n%%%%EOF\n"
        % (trailer, len(body))
    )


def form(
    reference="POL-1",
    name="Mira Voss",
    date="2026-02-12",
    amount="$1,200.00",
    reason="Hail",
) -> bytes:
    labels = (
        "Reference Number:",
        "Claimant Name:",
        "Claim Date:",
        "Claim Amount:",
        "Reason for Claim:",
    )
    lines = [
        line
        for pair in zip(labels, (reference, name, date, amount, reason))
        for line in pair
    ]
    return pdf(draw_text_lines("Notice of loss", *lines), encoding="flate")


def write_landing_file(folder, path: str, content: bytes, minute: float) -> str:
    """Atomically write a file under `folder`, with its mtime `minute` minutes after the test base time."""
    file = Path(folder, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    temp_file = file.with_name(".arriving")
    temp_file.write_bytes(content)
    os.utime(temp_file, (time_at(minute).timestamp(),) * 2)
    return str(temp_file.rename(file))


def files_in(folder) -> dict[str, bytes]:
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def make_file_rows(contents: dict[str, bytes]) -> list[dict]:
    return [
        {
            "path": path,
            "modification_time": time_at(minute),
            "length": len(content),
            "content": content,
        }
        for minute, (path, content) in enumerate(contents.items())
    ]
