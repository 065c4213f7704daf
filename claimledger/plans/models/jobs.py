"""Jobs that train models on `claim_fields`.

Supervised jobs save their model and set each row's `split`: 'train', 'test' for the most recent
20% of labelled rows, which are held out from training, or 'open' for unlabelled rows.
"""

from pyspark.sql import DataFrame, SparkSession

from claimledger.learning import dismissals, reasons, segments, themes
from claimledger.operators.duplicates import flag_duplicates, deduplicate_claims
from claimledger.plans.inputs import (
    audit_decisions,
    read_keyed_claims,
    read_policy_master,
)
from claimledger.session import scratch_folder


def _model_folder(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'learning')}/model"


def override_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict audit decisions to prioritise the review queue.

    One row per duplicate, with `p_dismissed` predicted from features comparing it to its original.
    """
    claims = read_keyed_claims(spark, data_dir)
    decisions = audit_decisions(spark, data_dir)
    return dismissals.train_dismissal_model(claims, decisions, _model_folder(spark))


def claim_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict claim amounts so that a reserve can be set when the form has no amount.

    One row per original claim, with `predicted_amount` based on its reason and policy.
    """
    claims = read_keyed_claims(spark, data_dir)
    policies = read_policy_master(spark, data_dir)
    return reasons.train_amount_model(claims, policies, _model_folder(spark))


def policy_type_from_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the policy type from the reason alone, to route a claim even when its policy is unknown.

    One row per original claim that has a reason, with its `predicted_type`.
    """
    claims = read_keyed_claims(spark, data_dir)
    policies = read_policy_master(spark, data_dir)
    return reasons.train_type_model(claims, policies, _model_folder(spark))


def policy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster policies into five segments by claim behaviour.

    One row per policy reference, with its claim count, mean amount, duplicate rate and `segment`.
    """
    return segments.segment_policies(
        flag_duplicates(read_keyed_claims(spark, data_dir))
    )


def reason_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by theme and month to reveal spikes in a cause of loss.

    One row per month and theme, with its claim count, amount, monthly share, and `lift` over its
    baseline share. Themes are mined from the reasons of original claims.
    """
    return themes.aggregate_themes_by_month(
        deduplicate_claims(
            read_keyed_claims(spark, data_dir), "claim_reason", "claim_amount"
        )
    )
