"""Extraction quality metrics for incoming documents, by hour, field and form label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    struct,
)

from claimledger.functions.text import (
    empty_to_null,
    is_blank,
    fill_null,
    collapse_whitespace,
    strip,
)
from claimledger.functions.times import MICROS_PER_HOUR, floor_timestamp, utc_month
from claimledger.operators.fields import (
    extract_fields,
    extraction_failed,
    parse_claims,
    readable,
)
from claimledger.profiles import LENIENT, STRICT
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.schemas import CLAIM_FIELDS_SCHEMA

# Up to 40 letters, spaces or tabs, including at least one letter, from line start to the first colon.
_LABEL_PATTERN = r"(?md)^(?![ \t]*+:)([A-Za-z \t]{1,40}+):"


def summarize_hourly_intake(bronze: DataFrame) -> DataFrame:
    """Count documents, bytes and failures per hour and channel.

    Supports streaming input and does not shuffle the raw text.
    """
    documents = bronze.select(
        "submission_id",
        floor_timestamp("ingested_time", MICROS_PER_HOUR).alias("hour_start"),
        fill_null(get(split("path", "/"), 1), "").alias("channel"),
        "length",
        extraction_failed(bronze).alias("has_failed"),
        is_blank("raw_text").alias("is_blank"),
    )
    return (
        deduplicate_by_id(documents)
        .groupBy("hour_start", "channel")
        .agg(
            count("*").alias("documents"),
            F.sum("length").alias("total_bytes"),
            count_if("has_failed").alias("failed"),
            count_if("is_blank").alias("without_text"),
        )
    )


def compute_field_completeness(bronze: DataFrame) -> DataFrame:
    """Count the values extracted by each profile and the conflicts between them, per month and field."""

    def normalize_field(name: str, value: Column) -> Column:
        return value if name == "claim_amount" else empty_to_null(lower(strip(value)))

    strict, lenient = (
        extract_fields(col("raw_text"), profile) for profile in (STRICT, LENIENT)
    )
    field_checks = []
    for name in CLAIM_FIELDS_SCHEMA:
        strict_value = normalize_field(name, strict[name])
        lenient_value = normalize_field(name, lenient[name])
        field_checks.append(
            struct(
                strict_value.isNotNull().alias("strict"),
                lenient_value.isNotNull().alias("lenient"),
                (strict_value != lenient_value).alias("differ"),
            ).alias(name)
        )
    month = utc_month("ingested_time").alias("month")
    documents = deduplicate_by_id(
        readable(bronze).select("submission_id", month, *field_checks)
    )
    return (
        documents.unpivot("month", list(CLAIM_FIELDS_SCHEMA), "field", "found")
        .groupBy("month", "field")
        .agg(
            count("*").alias("documents"),
            count_if("found.strict").alias("strict_found"),
            count_if("found.lenient").alias("lenient_found"),
            count_if("found.differ").alias("conflicts"),
        )
    )


def summarize_labels(bronze: DataFrame) -> DataFrame:
    """Summarize usage of each label found at the start of a line.

    Includes the number of documents with that label that have missing fields under the strict profile.
    """
    documents = parse_claims(bronze).select(
        "submission_id",
        "ingested_time",
        (size("missing_fields") > 0).alias("is_incomplete"),
        regexp_extract_all("raw_text", lit(_LABEL_PATTERN)).alias("labels"),
    )
    exploded = deduplicate_by_id(documents).withColumn("label", explode("labels"))
    label_counts = exploded.groupBy(
        "submission_id",
        "ingested_time",
        "is_incomplete",
        lower(collapse_whitespace("label")).alias("label"),
    ).count()
    return label_counts.groupBy("label").agg(
        F.sum("count").alias("occurrences"),
        count("*").alias("documents"),
        count_if("is_incomplete").alias("incomplete_documents"),
        F.min("ingested_time").alias("first_seen"),
    )
