"""Duplicate review jobs covering the quarantine, `review_files` and `audit_decisions`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimledger.functions.text import format_template
from claimledger.operators import overrides, routing, stored_overrides
from claimledger.operators.duplicates import flag_duplicates
from claimledger.operators.fields import extraction_failed, parse_claims
from claimledger.operators.gold import append_files
from claimledger.operators.record_store import reconcile_review_folder, records
from claimledger.plans.inputs import (
    audit_decisions,
    claim_files,
    claim_texts,
    read_keyed_claims,
    land_claim_files,
    read_policy_master,
    record_files,
    scratch_workspace,
    compute_strict_verdicts,
)
from claimledger.reports import dashboard, workload
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.schemas import ARRIVAL_ORDER, OVERRIDE_SCHEMA
from claimledger.session import pin_as_table, scratch_folder
from claimledger.sources.documents import unpack_files
from claimledger.sources.tables import read_repartitioned, read_table


def _join_rerun_outcomes(first_run: DataFrame, second_run: DataFrame) -> DataFrame:
    """Join the file move outcomes of a run and its rerun on source and destination."""
    rerun = second_run.select("src", "dst", col("outcome").alias("rerun_outcome"))
    joined = first_run.join(rerun, ["src", "dst"])
    return joined.select("src", "dst", "outcome", "rerun_outcome", "content_sha256")


def duplicate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quarantine, returning one row per source file of a flagged duplicate."""
    return routing.get_duplicate_paths(compute_strict_verdicts(spark, data_dir))


def quarantine_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjudicate the landing folder's claims into Gold, then move flagged PDFs to the review folder.

    The move runs twice to simulate a scheduled rerun. Returns one row per flagged file, with both
    outcomes and the file's hash at its final location. A file is not moved if its name collides.
    """
    with scratch_workspace(spark) as workspace:
        workspace.set_up(spark)
        land_claim_files(spark, data_dir, workspace.raw)
        files = claim_files(spark, data_dir)
        policies = read_policy_master(spark, data_dir)
        append_files(files, policies, workspace.gold_table, run_no=1)
        moves = _join_rerun_outcomes(
            routing.quarantine(spark, workspace), routing.quarantine(spark, workspace)
        )
        return moves.withColumn("dst", format_template("review/{dst}"))


def quarantine_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file in the review folder, with its size and quarantine time."""
    return dashboard.list_review_files(read_table(spark, data_dir, "review_files"))


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the review folder in one row for alerting: file count, total bytes and oldest arrival."""
    return dashboard.summarize_review_backlog(
        read_table(spark, data_dir, "review_files")
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the auditors' review queue.

    Returns one row per stored duplicate without a decision, with its claim, policy and display label.
    """
    return dashboard.get_pending_duplicates(
        records(record_files(spark, data_dir), "gold")
    )


def review_folder_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the review folder with the stored verdicts.

    Returns one row per pending record and per file. `finding` marks missing files, files left
    behind after a decision, and orphaned files with no matching record.
    """
    return reconcile_review_folder(
        record_files(spark, data_dir), read_table(spark, data_dir, "review_files")
    )


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record audit decisions in the ledger and compute each claim's current status.

    Returns one row per submission, with the status and reason of its latest decision, if any.
    Decisions that match no submission are written to a separate report.
    """
    folder = scratch_folder(spark, "decisions")
    ledger = overrides.record_decisions(
        audit_decisions(spark, data_dir), f"{folder}/ledger"
    )
    submissions = read_table(spark, data_dir, "claim_fields")
    overrides.find_unmatched_decisions(ledger, submissions).write.parquet(
        f"{folder}/unmatched"
    )
    return overrides.with_overrides(
        compute_strict_verdicts(spark, data_dir), ledger
    ).select(
        "submission_id",
        "claim_status",
        "rejection_reason",
        "is_duplicate",
        "is_quarantined",
        *OVERRIDE_SCHEMA,
    )


def override_stored_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply decisions that reference a content key to the claims desk's pending duplicates.

    Each decision updates the oldest pending record for its key, never the original. Returns one row
    per Gold record after the updates. Unmatched decisions are written to a separate report.
    """
    files = record_files(spark, data_dir)
    folder = scratch_folder(spark, "overrides")
    stored_overrides.apply_decisions(files, audit_decisions(spark, data_dir), folder)
    status_columns = (
        "claim_status",
        "rejection_reason",
        "is_quarantined",
        *OVERRIDE_SCHEMA,
    )
    current = records(
        stored_overrides.apply_revisions(files, folder),
        "gold",
        "surrogate_key",
        *status_columns,
    )
    revisions = stored_overrides.read_revisions(spark, folder).select(
        "path", "decision_id"
    )
    return current.join(revisions, "path", "left").select(
        "path", "surrogate_key", "decision_id", *status_columns
    )


def archive_reviewed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the PDFs of reviewed duplicates from the review folder to the archive.

    The move runs twice to simulate a scheduled rerun. Returns one row per reviewed record, with
    both outcomes and the hash of the archived file.
    """
    folder = scratch_folder(spark, "archive")
    unpack_files(read_repartitioned(spark, data_dir, "review_files"), folder)
    reviewed = stored_overrides.match_decisions_to_records(
        record_files(spark, data_dir), audit_decisions(spark, data_dir)
    )
    moves = _join_rerun_outcomes(
        routing.archive(reviewed, folder), routing.archive(reviewed, folder)
    )
    claims = reviewed.selectExpr("path AS gold_path", "review_path AS src")
    return claims.join(moves, "src").select("gold_path", *moves.columns)


def decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check audit decisions for likely errors, since any decision overrides a verdict.

    Returns one row per decision with `findings`, such as a target that was never flagged, a timestamp
    before the claim arrived, or a conflicting later decision. Submissions are looked up in both the
    captured claims and the Bronze texts, which may duplicate each other, and keys in the stored verdicts.
    """
    columns = (*ARRIVAL_ORDER, "surrogate_key", "has_key")
    texts = claim_texts(spark, data_dir)
    captured = read_keyed_claims(spark, data_dir).select(*columns)
    # Keep failed extractions: they have no key but still count as known submissions.
    cleaned_texts = texts.withColumn(
        "raw_text", when(~extraction_failed(texts), col("raw_text"))
    )
    parsed = pin_as_table(
        deduplicate_by_id(parse_claims(cleaned_texts).select(*columns))
    )
    bronze_only = parsed.join(
        captured.select("submission_id").distinct(), "submission_id", "left_anti"
    )
    flagged = flag_duplicates(captured.unionByName(bronze_only))
    gold = records(record_files(spark, data_dir), "gold", "surrogate_key")
    return workload.find_suspect_decisions(
        audit_decisions(spark, data_dir), flagged, gold
    )


def auditor_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare auditors by volume, outcomes and turnaround time.

    Returns one row per auditor, with the exact median and 90th percentile of claim wait time in hours.
    """
    return workload.compute_turnaround(
        audit_decisions(spark, data_dir), read_table(spark, data_dir, "claim_fields")
    )


def review_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily review backlog.

    Returns one row per calendar day: cases opened, closed and pending, and the oldest pending case.
    """
    flagged = flag_duplicates(read_keyed_claims(spark, data_dir))
    return workload.compute_daily_backlog(flagged, audit_decisions(spark, data_dir))
