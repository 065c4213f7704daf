"""Jobs for the legacy record store, `record_files`, which holds one JSON file per record."""

from pyspark.sql import DataFrame, SparkSession

from claimledger.operators import record_store, rejudge, repair
from claimledger.plans.inputs import read_policy_master, record_files, scratch_workspace
from claimledger.reports import dashboard
from claimledger.schemas import CLAIM_FIELDS_SCHEMA
from claimledger.session import scratch_folder
from claimledger.sources.tables import read_table


def processed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all adjudicated claims, ranked most recent first.

    One row per readable Gold file, with all its fields and its `position`. Corrupt files are skipped.
    """
    return dashboard.rank_by_recency(
        record_store.records(record_files(spark, data_dir), "gold")
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored verdicts into one row: totals, approval percentage, and whether any are pending review."""
    statuses = record_store.records(
        record_files(spark, data_dir), "gold", "claim_status"
    )
    return dashboard.compute_kpis(statuses)


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format stored verdicts for display.

    One row of plain text per record: short key, dollar amounts, and placeholders for missing values.
    """
    return dashboard.format_report(
        record_store.records(record_files(spark, data_dir), "gold")
    )


def lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of each verdict.

    One row per Gold record, with the paths of its Silver record, Bronze record and PDF, whether the
    two records still exist, and the source text.
    """
    return record_store.trace_lineage(record_files(spark, data_dir))


def claim_dossier(
    spark: SparkSession, data_dir: str, gold_path: str | None = None
) -> DataFrame:
    """Fetch all stored records for one claim, defaulting to the latest claim.

    One row per layer, with the full record, or an indication that it is missing or corrupt.
    """
    return record_store.dossier(read_table(spark, data_dir, "record_files"), gold_path)


def layer_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the store for inconsistencies caused by a crash between writes.

    One row per submission with a missing or corrupt file, and the layer to rebuild it from.
    """
    return record_store.audit_layers(record_files(spark, data_dir))


def record_store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the store by reparsing lost Silver records from Bronze and recomputing lost verdicts.

    Writes the rebuilt files outside the store, and returns one row per file with its claim fields.
    """
    folder = f"{scratch_folder(spark, 'repair')}/rebuilt"
    rebuilt = repair.rebuild_records(
        record_files(spark, data_dir), read_policy_master(spark, data_dir), folder
    )
    claim_cols = ("surrogate_key", *CLAIM_FIELDS_SCHEMA)
    verdicts = record_store.records(
        rebuilt, "gold", *claim_cols, "claim_status", "rejection_reason"
    )
    return verdicts.unionByName(
        record_store.records(rebuilt, "silver", *claim_cols), allowMissingColumns=True
    )


def stored_verdict_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored approvals and rejections that would be reversed under the current policy master.

    One row per affected record, with both statuses and the policy values that have changed.
    """
    stored_verdicts = record_store.records(record_files(spark, data_dir), "gold")
    return rejudge.find_drifted_verdicts(
        stored_verdicts, read_policy_master(spark, data_dir)
    )


def record_store_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy verdicts into a Gold table to backfill history for the streaming job.

    Keys are recomputed with the strict profile and rejections get their detailed status, but claims are
    not re-adjudicated. One row per migrated record; unreadable files are listed in a saved report.
    """
    with scratch_workspace(spark) as workspace:
        workspace.set_up(spark)
        report_folder = f"{workspace.journals}/migration"
        migrated = record_store.migrate(
            record_files(spark, data_dir), workspace.gold_table, report_folder
        )
        status_cols = ("claim_status", "is_duplicate", "is_override", "processed_time")
        return migrated.select(
            "path", "old_key", "surrogate_key", *CLAIM_FIELDS_SCHEMA, *status_cols
        )
