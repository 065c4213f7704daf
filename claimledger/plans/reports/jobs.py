"""Reports on strict-profile verdicts for `claim_fields`. Days and months use ingestion time, in UTC."""

from pyspark.sql import DataFrame, SparkSession

from claimledger.operators.gold import append_claims, read_gold
from claimledger.operators.overrides import with_overrides
from claimledger.plans.inputs import (
    audit_decisions,
    read_keyed_claims,
    compute_original_verdicts,
    read_policy_master,
    scratch_workspace,
    compute_strict_verdicts,
)
from claimledger.reports import verdicts


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjudicate all claims and count them by status."""
    return verdicts.status_counts(compute_strict_verdicts(spark, data_dir))


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the verdicts into a Gold table and return the full audit listing.

    One row per submission, with its claim, policy and verdict fields, numbered most recent first.
    """
    claims = read_keyed_claims(spark, data_dir)
    policies = read_policy_master(spark, data_dir)
    with scratch_workspace(spark, id_type="bigint") as workspace:
        workspace.set_up(spark)
        append_claims(claims, policies, workspace.gold_table, run_no=1)
        return verdicts.build_audit_listing(read_gold(spark, workspace.gold_table))


def verdict_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube used by management reports.

    Aggregates claims, policies and amounts for every combination of policy type, month and status.
    'ALL' marks a rolled-up dimension, and `level` identifies the grouping set.
    """
    return verdicts.rollup(compute_strict_verdicts(spark, data_dir))


def daily_verdict_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series of claim volume and outcomes.

    One row per calendar day, including days with no claims, with its counts, the trailing week's
    approval rate, and the running total.
    """
    return verdicts.daily_trend(compute_strict_verdicts(spark, data_dir))


def policy_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's approved and pending exposure after applying audit decisions.

    One row per policy, even without claims: approved and held amounts, and approvals relative to the limit.
    """
    current_verdicts = with_overrides(
        compute_strict_verdicts(spark, data_dir), audit_decisions(spark, data_dir)
    )
    return verdicts.compute_exposure(
        current_verdicts, read_policy_master(spark, data_dir)
    )


def top_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest policy limit overruns per policy type and month."""
    return verdicts.largest_overruns(compute_original_verdicts(spark, data_dir))


def questionable_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag approvals that should be reviewed before payment.

    One row per approved claim with `warnings`: a missing amount, limit or status, or a date of
    loss that is unparseable, in the future, or before the coverage start date.
    """
    return verdicts.find_approval_warnings(compute_original_verdicts(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 2% sample of claims for manual review, stratified by status and month.

    Sampling is deterministic. Use `weight` to extrapolate findings to all claims.
    """
    return verdicts.stratified_sample(compute_strict_verdicts(spark, data_dir))
