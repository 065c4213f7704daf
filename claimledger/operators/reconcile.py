"""Gold layer: join claims to policies, run the checks and assign verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct, when

from claimledger.functions.money import dollars
from claimledger.functions.text import format_template, first_matching_label, fill_null
from claimledger.operators.duplicates import flag_duplicates, deduplicate_claims
from claimledger.operators.fields import content_key
from claimledger.profiles import STRICT, Profile
from claimledger.scale.keyed import get_first_per_key, skew_safe_join


def build_policy_lookup(policies: DataFrame, profile: Profile = STRICT) -> DataFrame:
    """Return one row per non-empty policy key, keeping the lowest `row_no` among duplicates."""
    columns = {**profile.policy_columns(), "effective_date_db": col("effective_date")}
    keyed = policies.select(
        "row_no", *[value.alias(name) for name, value in columns.items()]
    )
    valid_policies = keyed.filter(col("reference_no") != "")
    return get_first_per_key(valid_policies, ["reference_no"], ["row_no"]).drop(
        "row_no"
    )


def with_checks(enriched_claims: DataFrame, profile: Profile = STRICT) -> DataFrame:
    """Add the four checks and `amount_difference` to claims that already have the `_db` policy columns."""
    is_policy_found = col("policyholder_db").isNotNull()
    return enriched_claims.withColumns(
        {"is_policy_found": is_policy_found, **profile.checks()}
    )


def check_policies(
    claims: DataFrame, policies: DataFrame, profile: Profile = STRICT
) -> DataFrame:
    """Join cleaned claims to their policies and run the checks. Unmatched claims are retained."""
    joined = skew_safe_join(
        claims, build_policy_lookup(policies, profile), ["reference_no"]
    )
    return with_checks(joined, profile)


def get_rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason code to its condition, highest priority first."""
    return {
        "POLICY_NOT_FOUND": ~col("is_policy_found"),
        "POLICY_INACTIVE": ~col("is_policy_active"),
        "NAME_MISMATCH": ~col("is_name_matched"),
        "OVER_LIMIT": col("is_limit_exceeded"),
    }


def with_verdict(checked_claims: DataFrame, profile: Profile = STRICT) -> DataFrame:
    """Add `reason_code`, `claim_status` and `rejection_reason`. A rule is skipped if its check is null."""
    rules = {"DUPLICATE": col("is_duplicate"), **get_rejection_conditions()}
    template_args = {
        "reference": fill_null("reference_no", "None"),
        "name": fill_null("claimant_name", "None"),
        "holder": "policyholder_db",
        "status": "policy_status_db",
        "amount": dollars(fill_null("claim_amount", 0.0)),
        "limit": dollars("coverage_limit_db"),
        "difference": dollars("amount_difference"),
    }
    statuses, reasons = [], []
    for code, outcome in profile.outcomes.items():
        matches_code = col("reason_code") == code
        statuses.append(when(matches_code, outcome.status))
        reasons.append(
            when(matches_code, format_template(outcome.reason, **template_args))
        )
    return checked_claims.withColumn(
        "reason_code", first_matching_label(rules, otherwise="OK")
    ).withColumns(
        {"claim_status": coalesce(*statuses), "rejection_reason": coalesce(*reasons)}
    )


def adjudicate_flagged_claims(
    flagged_claims: DataFrame, policies: DataFrame, profile: Profile = STRICT
) -> DataFrame:
    """Assign verdicts to submissions that already have an `is_duplicate` column."""
    verdicts = with_verdict(check_policies(flagged_claims, policies, profile), profile)
    return verdicts.withColumn("processed_time", current_timestamp())


def adjudicate_claims(
    claims: DataFrame,
    policies: DataFrame,
    profile: Profile = STRICT,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return one verdict per submission in the keyed `claims`; `history` holds previously adjudicated keys.

    The surrogate key does not compress, so it is the largest part of a shuffled row. It is therefore
    recomputed after the joins, and carried through the shuffle only if it cannot be derived from the fields.
    """
    derived_key = content_key(profile)
    explicit_key = when(
        ~col("surrogate_key").eqNullSafe(derived_key), struct("surrogate_key")
    )
    verdicts = adjudicate_flagged_claims(
        flag_duplicates(claims.withColumn("_stated", explicit_key), history),
        policies,
        profile,
    )
    key = when(col("_stated").isNull(), derived_key).otherwise(
        col("_stated.surrogate_key")
    )
    return verdicts.withColumn("surrogate_key", key).drop("_stated")


def drop_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Deduplicate keyed claims, keeping only the fields that the rules need."""
    deduplicated = deduplicate_claims(
        claims, "reference_no", "claimant_name", "claim_date", "claim_amount"
    )
    return deduplicated.withColumn("is_duplicate", lit(False))


def adjudicate_original_claims(
    claims: DataFrame, policies: DataFrame, profile: Profile = STRICT
) -> DataFrame:
    """Return the non-duplicate verdicts of `adjudicate_claims`, using half as many shuffles."""
    return adjudicate_flagged_claims(drop_duplicate_claims(claims), policies, profile)
