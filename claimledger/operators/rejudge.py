"""Re-adjudicate claims against a different policy master version or profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, struct, when

from claimledger.functions.text import all_matching_labels, normalize_text, fill_null
from claimledger.operators.duplicates import flag_duplicates
from claimledger.operators.fields import extract_fields, readable, with_content_key
from claimledger.operators.policies import prepare_changes, upsert, get_latest_changes
from claimledger.operators.reconcile import (
    adjudicate_claims,
    adjudicate_flagged_claims,
    build_policy_lookup,
    drop_duplicate_claims,
    with_checks,
    with_verdict,
)
from claimledger.profiles import APPROVED, LENIENT, REJECTED, STRICT
from claimledger.scale.keyed import deduplicate_by_id, skew_safe_join
from claimledger.scale.ordered import last_non_null, with_window_measures
from claimledger.schemas import ARRIVAL_ORDER, CLAIM_FIELDS_SCHEMA
from claimledger.session import materialize


def find_changed_verdicts(
    claims: DataFrame, master: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the keyed claims whose strict verdict would differ after merging `changes`.

    Only non-duplicate claims on a changed policy can be affected. They are joined once to both the
    old and new policy values, then adjudicated against each.
    """

    def build_struct_lookup(policies: DataFrame, name: str) -> DataFrame:
        lookup = build_policy_lookup(policies)
        return lookup.select(
            "reference_no", struct(*lookup.drop("reference_no").columns).alias(name)
        )

    changed_keys = get_latest_changes(changes).select(
        col("reference_no").alias("key"), "change_seq"
    )
    versions = (
        build_struct_lookup(master, "old")
        .join(
            build_struct_lookup(upsert(master, changes), "new"), "reference_no", "full"
        )
        .filter(~col("old").eqNullSafe(col("new")))
        .join(changed_keys, normalize_text("reference_no") == col("key"))
    )
    affected = skew_safe_join(
        drop_duplicate_claims(claims), versions, ["reference_no"], "inner"
    )
    for name in ("old", "new"):
        verdicts = with_verdict(with_checks(affected.select("*", f"{name}.*")))
        affected = verdicts.select(
            *affected.columns, col("claim_status").alias(f"{name}_status")
        )
    return affected.filter(col("old_status") != col("new_status")).select(
        "submission_id",
        "reference_no",
        "claim_amount",
        "old_status",
        "new_status",
        "change_seq",
    )


def adjudicate_as_of_arrival(
    claims: DataFrame, master: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return strict verdicts using the policy version in effect when each keyed claim was ingested.

    The as-of join unions changes and arrivals into one timeline per policy and forward-fills the
    latest change. This avoids joining each claim to every change of its policy.
    """
    policy_columns = {
        name: value
        for name, value in STRICT.policy_columns().items()
        if name.endswith("_db")
    }
    change_struct = struct(
        "change_seq", *[value.alias(name) for name, value in policy_columns.items()]
    )
    change_events = deduplicate_by_id(prepare_changes(changes), "change_seq").select(
        "reference_no",
        col("changed_time").alias("time"),
        "change_seq",
        change_struct.alias("edit"),
    )
    arrival_events = skew_safe_join(
        claims.select(
            "reference_no", col("ingested_time").alias("time"), "submission_id"
        ),
        change_events.select("reference_no").distinct(),
        ["reference_no"],
        "left_semi",
    ).distinct()
    timeline = with_window_measures(
        change_events.unionByName(arrival_events, allowMissingColumns=True),
        ["reference_no"],
        ["time", asc_nulls_last("change_seq"), "submission_id"],
        in_force=last_non_null("edit"),
    )
    effective_changes = timeline.select("submission_id", "in_force").dropna()

    flagged_claims = flag_duplicates(claims).join(
        effective_changes, "submission_id", "left"
    )
    enriched_claims = skew_safe_join(
        flagged_claims, build_policy_lookup(master), ["reference_no"]
    )
    has_change = col("in_force").isNotNull()
    as_of_columns = {
        name: when(has_change, col("in_force")[name]).otherwise(col(name))
        for name in policy_columns
    }
    enriched_claims = enriched_claims.withColumns(
        {**as_of_columns, "change_seq": col("in_force.change_seq")}
    )
    return with_verdict(
        with_checks(enriched_claims.drop("in_force", "effective_date_db"))
    )


def find_drifted_verdicts(gold_records: DataFrame, policies: DataFrame) -> DataFrame:
    """Return legacy approvals and rejections that would be reversed under `policies`.

    Duplicates and auditor overrides are excluded because they do not depend on the policy.
    """
    compared_columns = {
        "HOLDER": "policyholder_db",
        "STATUS": "policy_status_db",
        "LIMIT": "coverage_limit_db",
    }
    is_rule_based = col("claim_status").isin(APPROVED, REJECTED) & ~fill_null(
        "is_override", False
    )
    claims = gold_records.filter(is_rule_based).select(
        "path",
        *CLAIM_FIELDS_SCHEMA,
        struct("claim_status", *compared_columns.values()).alias("stored"),
        lit(False).alias("is_duplicate"),
    )
    current_verdicts = adjudicate_flagged_claims(
        claims.withColumns(LENIENT.cleaned_fields()), policies, LENIENT
    )
    differences = {
        label: ~col("stored")[name].eqNullSafe(col(name))
        for label, name in compared_columns.items()
    }
    return current_verdicts.filter(
        col("claim_status") != col("stored.claim_status")
    ).select(
        "path",
        "reference_no",
        "claim_amount",
        col("stored.claim_status").alias("stored_status"),
        col("claim_status").alias("current_status"),
        "reason_code",
        all_matching_labels(differences).alias("policy_differences"),
    )


def compare_profiles(bronze: DataFrame, policies: DataFrame) -> DataFrame:
    """Count documents for each pair of strict and lenient reason codes."""
    profiles = {"strict": STRICT, "lenient": LENIENT}
    field_structs = [
        struct(
            *[v.alias(k) for k, v in extract_fields(col("raw_text"), profile).items()]
        ).alias(name)
        for name, profile in profiles.items()
    ]
    # Materialize so the raw text is scanned and parsed only once.
    extracted = materialize(readable(bronze).select(*ARRIVAL_ORDER, *field_structs))

    def get_reason_codes(profile_name: str) -> DataFrame:
        claims = with_content_key(
            extracted.select(*ARRIVAL_ORDER, f"{profile_name}.*"),
            profiles[profile_name],
        )
        verdicts = adjudicate_claims(claims, policies, profiles[profile_name])
        return verdicts.select(
            "submission_id", col("reason_code").alias(f"{profile_name}_code")
        )

    return (
        get_reason_codes("strict")
        .join(get_reason_codes("lenient"), "submission_id")
        .groupBy("strict_code", "lenient_code")
        .agg(count("*").alias("claims"), F.min("submission_id").alias("example_id"))
    )
