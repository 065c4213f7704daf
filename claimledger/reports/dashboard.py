"""Claims desk dashboard queries over Gold records and the review folder listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nullif,
    substring,
    try_divide,
    when,
)

from claimledger.functions.money import dollars
from claimledger.functions.text import (
    base_name,
    empty_to_null,
    format_template,
    fill_null,
)
from claimledger.functions.times import utc_minute, utc_second
from claimledger.operators.record_store import is_pending_review, latest_first_order
from claimledger.profiles import APPROVED, REJECTED
from claimledger.scale.ordered import number_rows
from claimledger.schemas import CLAIM_FIELDS_SCHEMA

NOT_AVAILABLE = "N/A"
SHORT_KEY_LENGTH = 12


def rank_by_recency(gold: DataFrame) -> DataFrame:
    """Add a `position` column that ranks processed claims from newest to oldest."""
    return number_rows(gold, latest_first_order(), "position").select(
        "path", "position", *gold.drop("path").columns
    )


def compute_kpis(gold: DataFrame) -> DataFrame:
    """Return a single row of dashboard KPIs, even if the store is empty."""
    status = col("claim_status")
    counts = gold.agg(
        count("*").alias("total"),
        count_if(status == APPROVED).alias("approved"),
        count_if(status.startswith(REJECTED)).alias("rejected"),
        count_if(is_pending_review()).alias("duplicates"),
    )
    # Divide first, then truncate, to match the claims desk's existing figures: 29 of 100 shows as 28.
    percent = (try_divide("approved", "total") * 100).cast("int")
    return counts.withColumns(
        {"approval_percent": percent, "review_required": col("duplicates") > 0}
    )


def count_by_type(gold: DataFrame) -> DataFrame:
    """Aggregate claims by policy type and status. Supports streaming input."""
    return gold.groupBy(
        fill_null("policy_type_db", "Unknown").alias("policy_type"),
        fill_null("claim_status", "Unknown").alias("claim_status"),
    ).agg(
        count("*").alias("claims"),
        count_if("is_override").alias("overrides"),
        F.sum(fill_null("claim_amount", 0.0)).alias("total_amount"),
        F.max("processed_time").alias("last_processed"),
    )


def format_report(gold: DataFrame) -> DataFrame:
    """Format each record as the eleven string columns of the reconciliation report."""
    short_key = substring(fill_null("surrogate_key", ""), 1, SHORT_KEY_LENGTH)
    limit = nullif("coverage_limit_db", lit(0.0))
    return gold.select(
        "path",
        format_template("{key}...", key=short_key).alias("short_key"),
        fill_null("reference_no", NOT_AVAILABLE).alias("ref_no"),
        fill_null("claimant_name", NOT_AVAILABLE).alias("claimant"),
        fill_null(dollars("claim_amount"), NOT_AVAILABLE).alias("amount"),
        fill_null("claim_date", NOT_AVAILABLE).alias("claim_date"),
        fill_null(empty_to_null("policyholder_db"), "NOT FOUND").alias("policy_owner"),
        fill_null(empty_to_null("policy_status_db"), NOT_AVAILABLE).alias(
            "policy_status"
        ),
        fill_null(dollars(limit), NOT_AVAILABLE).alias("policy_limit"),
        when(is_pending_review(), "DUPLICATE")
        .otherwise(col("claim_status"))
        .alias("outcome"),
        fill_null("rejection_reason", "").alias("audit_reason"),
        col("original_pdf_source").alias("original_filename"),
    )


def get_pending_duplicates(gold: DataFrame) -> DataFrame:
    """Return the records pending review, each with a one-line display `label`."""
    label = format_template(
        "Ref: {reference} | {name} | {amount} ({time})",
        reference=fill_null("reference_no", "None"),
        name=fill_null("claimant_name", "None"),
        amount=fill_null(dollars("claim_amount"), NOT_AVAILABLE),
        time=fill_null(utc_minute("processed_time"), NOT_AVAILABLE),
    )
    policy_columns = (
        "policyholder_db",
        "policy_type_db",
        "policy_status_db",
        "coverage_limit_db",
    )
    return gold.filter(is_pending_review()).select(
        "path",
        label.alias("label"),
        "surrogate_key",
        *CLAIM_FIELDS_SCHEMA,
        *policy_columns,
        "processed_time"
    )


def list_review_files(review_files: DataFrame) -> DataFrame:
    """Return metadata for the files in the review folder without reading their content."""
    return review_files.select(
        col("path").alias("location"),
        base_name("path").alias("filename"),
        col("length").alias("size_bytes"),
        utc_second("modification_time").alias("flagged_date"),
    )


def summarize_review_backlog(review_files: DataFrame) -> DataFrame:
    """Return a single row with the size and age of the review backlog, even if the folder is empty."""
    return review_files.agg(
        count("*").alias("files"),
        (count("*") == 0).alias("is_clean"),
        fill_null(F.sum("length"), 0).alias("total_bytes"),
        F.min("modification_time").alias("oldest_flagged"),
    )
