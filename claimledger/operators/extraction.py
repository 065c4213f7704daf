"""Bronze layer: extract text from claim files. Unreadable files produce error rows instead of failing the job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, sha2, struct

from claimledger.functions.text import base_name, strip
from claimledger.functions.times import utc_stamp
from claimledger.operators.fields import extract_fields
from claimledger.profiles import LENIENT, Profile
from claimledger.scale.keyed import get_first_per_key, skew_safe_join
from claimledger.scale.tasks import map_rows
from claimledger.session import materialize
from claimledger.sources import pdf
from claimledger.sources.documents import skip_reason, taken

# Decodes a file's bytes into one string per page. Raises on failure.
Decoder = Callable[[bytes], list[str]]


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List every file with its skip reason and, for duplicates, the earliest file with identical content."""
    # Materialize so that file content is read and hashed once, and never shuffled.
    hashed = materialize(
        files.select(
            "path",
            base_name("path").alias("file_name"),
            "modification_time",
            "length",
            skip_reason(files).alias("skip_reason"),
            sha2("content", 256).alias("content_sha256"),
        )
    )
    dedup_keys = ["content_sha256", "skip_reason"]
    candidates = hashed.filter(col("skip_reason").isNull()).drop("file_name", "length")
    originals = get_first_per_key(candidates, dedup_keys, ["modification_time", "path"])
    originals = originals.select(*dedup_keys, col("path").alias("same_bytes_as"))
    joined = skew_safe_join(hashed, originals, dedup_keys)
    return joined.withColumn("same_bytes_as", nullif("same_bytes_as", "path"))


def classify_error(error: Exception) -> tuple[str, str]:
    """Map a decoder exception to a problem code and an error message."""
    if isinstance(error, pdf.Unreadable):
        return error.args
    return (
        "DAMAGED",
        f"A page cannot be found or decoded: {type(error).__name__}: {error}",
    )


def extract_text(files: DataFrame, decode: Decoder = pdf.page_texts) -> DataFrame:
    """Replace each claim PDF's `content` with `pages`, `raw_text`, `problem` and `parse_error`.

    Supports batch and streaming input, and does not shuffle.
    """

    def decode_file(content: bytes | None) -> tuple:
        if content is None:
            return None, None, "GONE", "The file was listed but is no longer there"
        try:
            pages = decode(content)
        except Exception as error:
            return None, None, *classify_error(error)
        return len(pages), "".join(pages), None, None

    output_schema = "pages int, raw_text string, problem string, parse_error string"
    return map_rows(
        taken(files), lambda: decode_file, ["content"], output_schema, drop=["content"]
    )


def get_extraction_failures(extracted: DataFrame) -> DataFrame:
    """Return the files for which `extract_text` produced no text, with the failure reason."""
    is_readable = col("problem").isNull()
    return extracted.filter(~is_readable | (col("raw_text") == "")).select(
        "path",
        "length",
        coalesce("problem", lit("NO_TEXT")).alias("problem"),
        is_readable.alias("readable"),
        coalesce("parse_error", lit("No page shows any text, as in a scan")).alias(
            "message"
        ),
    )


def with_parsed_fields(extracted: DataFrame, profile: Profile = LENIENT) -> DataFrame:
    """Return the readable files from `extract_text` with the five raw claim fields in a `parsed_fields` struct."""
    fields = [
        (value if name == "claim_amount" else strip(value)).alias(name)
        for name, value in extract_fields(col("raw_text"), profile).items()
    ]
    readable = extracted.filter(col("parse_error").isNull())
    return readable.select(
        "path", "pages", "raw_text", struct(*fields).alias("parsed_fields")
    )


def file_submission_columns(folder: str = "") -> dict[str, Column]:
    """Return the `submission_id` and `ingested_time` expressions for a file-based submission.

    The ID combines modification time and path, so it is unique, deterministic across runs, and
    sorts in arrival order. With multiple source folders, pass the `folder` that `path` is relative to.
    """
    return {
        "submission_id": concat(
            utc_stamp("modification_time"), lit(f"@{folder}"), "path"
        ),
        "ingested_time": col("modification_time"),
    }
