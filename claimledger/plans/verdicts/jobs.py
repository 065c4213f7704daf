"""Batch jobs that validate, flag and adjudicate the claims in `claim_fields` and `claim_texts`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimledger.functions.text import base_name, format_template
from claimledger.functions.times import utc_stamp
from claimledger.operators import duplicates, rejudge
from claimledger.operators.fields import build_silver_records, with_content_key
from claimledger.operators.gold import append_claims, read_gold
from claimledger.operators.intake import with_sources
from claimledger.operators.reconcile import check_policies, adjudicate_claims
from claimledger.operators.record_store import records
from claimledger.plans.inputs import (
    claim_fields,
    claim_texts,
    read_keyed_claims,
    policy_changes,
    read_policy_master,
    record_files,
    scratch_workspace,
)
from claimledger.profiles import LENIENT, STRICT, Profile
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.schemas import (
    GOLD_RECORD_SCHEMA,
    POLICY_CHECKS_SCHEMA,
    SUBMISSION_SCHEMA,
)
from claimledger.session import pin_as_table, scratch_folder
from claimledger.sources.json_records import append_json, read_json


def _run_policy_checks(
    spark: SparkSession, data_dir: str, profile: Profile
) -> DataFrame:
    claims = with_content_key(deduplicate_by_id(claim_fields(spark, data_dir)), profile)
    checked = check_policies(claims, read_policy_master(spark, data_dir), profile)
    return checked.select("submission_id", "reference_no", *POLICY_CHECKS_SCHEMA)


def policy_checks_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict profile's policy checks.

    Returns one row per submission, joined to its policy on the exact key, with the existence,
    name, status and limit checks. A check is null if one of its inputs is missing.
    """
    return _run_policy_checks(spark, data_dir, STRICT)


def policy_checks_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lenient profile's policy checks.

    Returns one row per submission, joined to its policy on the trimmed, case-insensitive key.
    Missing values default to an empty string or 0, so checks are never null.
    """
    return _run_policy_checks(spark, data_dir, LENIENT)


def flag_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the submissions of each claim in arrival order.

    Returns one row per submission, with its original and group size. Every row after the first in
    a group is a duplicate. Blank forms are not treated as duplicates of each other.
    """
    return duplicates.number_copies(read_keyed_claims(spark, data_dir)).drop(
        "ingested_time"
    )


def flag_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new documents whose claim already exists in the claims desk's history.

    Returns one row per readable submission, with `seen_before` set if a stored Silver record has its key.
    """
    silver = build_silver_records(claim_texts(spark, data_dir), LENIENT)
    claims = pin_as_table(
        deduplicate_by_id(silver.select("submission_id", "surrogate_key", "has_key"))
    )
    history = records(record_files(spark, data_dir), "silver", "surrogate_key")
    return duplicates.flag_known(claims, history).drop("has_key")


def gold_reconcile_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjudicate all claims using the claims desk's lenient profile, with claimant-facing reasons.

    Appends a full Gold record per submission to a JSON layer and returns the verdicts.
    """
    verdicts = adjudicate_claims(
        read_keyed_claims(spark, data_dir, LENIENT),
        read_policy_master(spark, data_dir),
        LENIENT,
    )
    schema = {**SUBMISSION_SCHEMA, **GOLD_RECORD_SCHEMA, "reason_code": "string"}
    folder = scratch_folder(spark, "gold")
    stamp = format_template(
        "{time}_{id}",
        time=utc_stamp("ingested_time"),
        id=col("submission_id").cast("string"),
    )
    enriched = verdicts.withColumns({"stamp": stamp, "filename": base_name("path")})
    append_json(with_sources(enriched).select(*schema), folder, compressed=True)
    verdict_columns = (
        "is_quarantined",
        "reason_code",
        "claim_status",
        "rejection_reason",
    )
    return read_json(spark, folder, schema).select(
        "submission_id", "surrogate_key", *verdict_columns
    )


def incremental_gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a Gold table incrementally: captured claims, then documents, then a replay of the documents.

    Returns one row per submission, with the `run_no` that inserted it. Duplicates are detected
    across loads, and the replay is a no-op.
    """
    documents = pin_as_table(build_silver_records(claim_texts(spark, data_dir)))
    batches = (read_keyed_claims(spark, data_dir), documents, documents)
    with scratch_workspace(spark, id_type="bigint") as workspace:
        workspace.set_up(spark)
        for run_no, claims in enumerate(batches, start=1):
            append_claims(
                claims,
                read_policy_master(spark, data_dir),
                workspace.gold_table,
                run_no,
            )
        gold = read_gold(spark, workspace.gold_table)
        return gold.select(
            "submission_id", "run_no", "surrogate_key", "is_duplicate", "claim_status"
        )


def readjudicate_after_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of pending policy changes on historical claims.

    Returns one row per submission whose status would change, with both statuses and the change responsible.
    """
    policies = read_policy_master(spark, data_dir)
    changes = policy_changes(spark, data_dir)
    return rejudge.find_changed_verdicts(
        read_keyed_claims(spark, data_dir), policies, changes
    )


def verdicts_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjudicate each claim against its policy as of arrival time, ignoring later policy changes.

    Returns one row per submission, with the change in effect on arrival, if any, and the resulting status.
    """
    policies = read_policy_master(spark, data_dir)
    changes = policy_changes(spark, data_dir)
    return rejudge.adjudicate_as_of_arrival(
        read_keyed_claims(spark, data_dir), policies, changes
    ).select(
        "submission_id",
        "reference_no",
        "change_seq",
        "policy_status_db",
        "coverage_limit_db",
        "claim_status",
    )
