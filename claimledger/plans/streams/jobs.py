"""Streaming jobs that each run until a stored input table is fully consumed.

Order-sensitive jobs receive their input in arrival order, split into at least two micro-batches.
Each job returns its stream's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from claimledger.operators.fields import with_content_key
from claimledger.operators.gold import read_gold
from claimledger.operators.overrides import record_decisions
from claimledger.plans.inputs import (
    audit_decisions,
    claim_texts,
    land_claim_files,
    read_policy_master,
    scratch_workspace,
)
from claimledger.schemas import VERDICT_SCHEMA
from claimledger.session import scratch_folder
from claimledger.sources.policy_csv import export_policies
from claimledger.sources.tables import count_batches, read_table, stream_table
from claimledger.streaming import (
    alerts,
    deadlines,
    layers,
    monitors,
    policy_feed,
    rebuild,
    recovery,
)
from claimledger.streaming.backfill import Backfill
from claimledger.streaming.running import IMMEDIATE_TRIGGER


def _create_ordered_backfill(
    spark: SparkSession, data_dir: str, table: str, *drop_columns: str
) -> Backfill:
    df = read_table(spark, data_dir, table)
    num_batches = max(2, count_batches(spark, data_dir, table))
    return Backfill(
        df.drop(*drop_columns),
        "ingested_time",
        scratch_folder(spark, "backfill"),
        num_batches,
    )


def stream_claims_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process PDFs from a watched folder into verdicts using the strict profile.

    Three chained streams populate the Bronze, Silver and Gold tables. Returns one row per readable file.
    """
    with scratch_workspace(spark) as workspace:
        export_policies(read_policy_master(spark, data_dir), workspace.policies)
        layers.run_claims_stream(
            spark, workspace, manifest=land_claim_files(spark, data_dir, workspace.raw)
        )
        gold = read_gold(spark, workspace.gold_table)
        return gold.select("path", "ingested_time", *VERDICT_SCHEMA, "is_duplicate")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a watched folder into the Bronze table, so that each PDF is decoded only once.

    Returns one row per PDF, with either its text or a `parse_error`. Binary content is not stored.
    """
    with scratch_workspace(spark) as workspace:
        workspace.set_up(spark)
        manifest = land_claim_files(spark, data_dir, workspace.raw)
        watcher = layers.create_raw_folder_watcher(spark, workspace, manifest=manifest)
        watcher.look()
        layers.start_bronze(watcher.stream(), workspace).awaitTermination()
        return spark.table(workspace.bronze_table)


def stream_silver_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of Bronze text into the Silver table using the strict profile.

    Returns one row per readable input row, with the five cleaned fields, content key and missing fields.
    """
    with scratch_workspace(spark, id_type="bigint") as workspace:
        workspace.set_up(spark)
        layers.start_silver(
            stream_table(spark, data_dir, "claim_texts"), workspace
        ).awaitTermination()
        return spark.table(workspace.silver_table).drop("has_key")


def stream_gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjudicate a stream of claims into the Gold table using the strict profile.

    Returns one row per submission, with its policy, checks and verdict. Duplicates are flagged
    regardless of how long after the original they arrive.
    """
    backfill = _create_ordered_backfill(spark, data_dir, "claim_fields")
    policies = read_policy_master(spark, data_dir)
    claims = with_content_key(backfill.stream)
    with scratch_workspace(spark, id_type="bigint") as workspace:
        workspace.set_up(spark)
        backfill.feed(
            layers.start_gold(claims, lambda: policies, workspace, IMMEDIATE_TRIGGER)
        )
        gold = read_gold(spark, workspace.gold_table)
        return gold.select("submission_id", *VERDICT_SCHEMA, "path", "is_duplicate")


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify on this cluster that stream restarts and crashes neither lose nor duplicate rows.

    Returns one row per Bronze submission, with its row count in each layer and its verdict.
    """
    backfill = _create_ordered_backfill(spark, data_dir, "claim_texts")
    with scratch_workspace(spark, id_type="bigint") as workspace:
        workspace.set_up(spark)
        recovery.run_recovery_drill(
            backfill, read_policy_master(spark, data_dir), workspace
        )
        silver = spark.table(workspace.silver_table)
        gold = read_gold(spark, workspace.gold_table)
        return recovery.reconcile_layer_counts(
            read_table(spark, data_dir, "claim_texts"), silver, gold
        )


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a strict-profile workspace with the lenient profile, preserving all audit decisions.

    Returns one row per submission, with its old and new key and status, and whether it entered or left review.
    """
    with scratch_workspace(spark, id_type="bigint") as workspace:
        workspace.set_up(spark)
        export_policies(read_policy_master(spark, data_dir), workspace.policies)
        claim_texts(spark, data_dir).write.saveAsTable(
            workspace.bronze_table, "parquet", path=workspace.bronze
        )
        layers.catch_up(spark, workspace)
        record_decisions(audit_decisions(spark, data_dir), workspace.decisions)
        return rebuild.switch_profile(spark, workspace, "lenient")


def stream_policy_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of possibly late or duplicated changes into the policy master.

    Returns one row per policy, with the change that produced it. Invalid changes are stored separately.
    """
    changes = stream_table(spark, data_dir, "policy_changes")
    folder = scratch_folder(spark, "policies")
    return policy_feed.watch_policy_changes(
        changes, read_policy_master(spark, data_dir), folder
    ).result()


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain dashboard aggregates to avoid a full scan of the JSON store on each dashboard load.

    Returns one row per policy type and status: claims, overrides, total amount and latest verdict time.
    """
    files = stream_table(spark, data_dir, "record_files")
    return monitors.watch_dashboard_counts(
        files, scratch_folder(spark, "dashboard")
    ).result()


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the health of each document intake channel.

    Returns one row per UTC hour and channel: documents, bytes, failed extractions and empty texts.
    """
    bronze = stream_table(spark, data_dir, "claim_texts")
    return monitors.watch_hourly_intake(
        bronze, scratch_folder(spark, "hourly")
    ).result()


def stream_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain groups of duplicate claims from submissions that may arrive out of order.

    Returns one row per content key: the original, the duplicate count and the cost of paying the duplicates.
    """
    claims = stream_table(spark, data_dir, "claim_fields")
    return monitors.watch_duplicate_groups(
        claims, scratch_folder(spark, "copies")
    ).result()


def stream_submission_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of submissions against a single policy.

    Returns one row per session of three or more submissions with no gap over 30 minutes,
    with its time span, submission count and amount.
    """
    claims = stream_table(spark, data_dir, "claim_fields")
    return monitors.watch_bursts(claims, scratch_folder(spark, "bursts")).result()


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when approved claims, each within the coverage limit, cumulatively exceed it in a year.

    Returns one row per affected policy and year, with the claim that took the total over the limit.
    """
    backfill = _create_ordered_backfill(
        spark, data_dir, "claim_fields", "path", "claim_reason"
    )
    policies = read_policy_master(spark, data_dir)
    folder = scratch_folder(spark, "alerts")
    monitor = alerts.watch_limits(
        with_content_key(backfill.stream), lambda: policies, folder, IMMEDIATE_TRIGGER
    )
    backfill.feed(monitor.query)
    return monitor.result()


def stream_review_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 72-hour SLA for reviewing duplicates.

    Returns one row per duplicate, with its deadline, any on-time decision, and IN_TIME, OVERDUE or PENDING.
    """
    backfill = _create_ordered_backfill(
        spark, data_dir, "claim_fields", "path", "claim_reason"
    )
    decisions = stream_table(spark, data_dir, "audit_decisions")
    folder = scratch_folder(spark, "deadlines")
    monitor = deadlines.watch_deadlines(
        with_content_key(backfill.stream), decisions, folder, IMMEDIATE_TRIGGER
    )
    backfill.feed(monitor.query)
    return monitor.result()
