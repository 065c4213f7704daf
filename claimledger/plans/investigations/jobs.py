"""Jobs that generate investigation leads from `claim_fields` and the policy master."""

from pyspark.sql import DataFrame, SparkSession

from claimledger.investigations import amendments, identities, leads, networks
from claimledger.plans.inputs import (
    audit_decisions,
    claim_fields,
    compute_original_verdicts,
    read_policy_master,
)


def amended_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims resubmitted with one field changed, which gives them a new content key.

    One row per submission that differs from earlier ones on its policy in only the name, date or
    amount, with the number of matches, the earliest match, and what changed since.
    """
    return amendments.find_amendments(claim_fields(spark, data_dir))


def resubmission_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all submissions for the same loss so that one auditor can review them together.

    One row per submission, with its family's size and first and last members. A family includes
    exact duplicates and direct or transitive amendments.
    """
    return amendments.assign_families(claim_fields(spark, data_dir))


def split_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large losses split into claims that are each small enough to be approved.

    One row per approved claim that exceeds the limit when added to the policy's approvals in the preceding week.
    """
    return leads.find_split_losses(compute_original_verdicts(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in claim amounts, such as those caused by a misplaced decimal point.

    One row per original claim whose `score`, a robust z-score of the log amount within its policy
    type, exceeds 3.5 in absolute value.
    """
    return leads.find_amount_outliers(compute_original_verdicts(spark, data_dir))


def name_mismatch_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify name mismatch rejections to identify those worth reopening.

    One row per claim rejected for a name mismatch, with the edit distance to the policyholder's name and
    the `kind` of mismatch: missing, spacing, word order, a typo, a shared surname, or none of these.
    """
    return leads.triage_name_mismatches(compute_original_verdicts(spark, data_dir))


def unknown_reference_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for mistyped policy references.

    One row per claim with an unknown reference, with the number of known references at edit distance 1
    and the best match, preferring the claimant's own policy.
    """
    return leads.suggest_references(
        claim_fields(spark, data_dir), read_policy_master(spark, data_dir)
    )


def claim_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of claimants who claim on one another's policies.

    One row per policy linked to another by shared claimants, directly or transitively, with its
    ring (connected component) and the ring's policy, claimant and claim counts.
    """
    return networks.find_policy_rings(
        claim_fields(spark, data_dir), read_policy_master(spark, data_dir)
    )


def duplicate_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claimants and policies by graph proximity to claimants with a dismissed claim.

    One row per claimant and per policy, with a personalised PageRank `score`. Scores sum to 1.
    """
    claims = claim_fields(spark, data_dir)
    policies = read_policy_master(spark, data_dir)
    return networks.propagate_risk(claims, policies, audit_decisions(spark, data_dir))


def claimant_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve claimant identities across variations in name spelling, initials and word order.

    One row per raw name and policy, with an `identity_id`, the canonical name and the evidence
    for the match.
    """
    return identities.resolve_identities(
        claim_fields(spark, data_dir), read_policy_master(spark, data_dir)
    )
