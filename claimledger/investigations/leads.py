"""Leads for investigators: split losses, amount outliers and likely causes of rejection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    exp,
    inline,
    levenshtein,
    lit,
    ln,
    lower,
    sort_array,
    split,
    struct,
    try_divide,
)

from claimledger.functions.money import MONEY_TYPE, round_to_cents
from claimledger.functions.text import (
    normalize_text,
    empty_to_null,
    first_matching_label,
    fill_null,
    collapse_whitespace,
)
from claimledger.functions.times import MICROS_PER_HOUR, add_micros
from claimledger.operators.policies import deduplicate_policies
from claimledger.profiles import APPROVED, CLAIMANT_MISMATCH
from claimledger.scale.keyed import deduplicate_by_id, skew_safe_join
from claimledger.scale.near import find_one_edit_pairs
from claimledger.scale.ordered import with_window_measures, running_sum
from claimledger.scale.quantiles import compute_exact_quantiles
from claimledger.session import materialize, pin_as_table

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 0.6745


def get_payable_claims(verdicts_df: DataFrame) -> DataFrame:
    """Return approved claims with a non-null `amount` (rounded to cents) and `coverage_limit`."""
    approved_df = verdicts_df.filter(col("claim_status") == APPROVED)
    return approved_df.select(
        "submission_id",
        "ingested_time",
        "reference_no",
        round_to_cents("claim_amount").alias("amount"),
        col("coverage_limit_db").alias("coverage_limit"),
    ).dropna(subset=["amount", "coverage_limit"])


def find_split_losses(verdicts_df: DataFrame, window_hours: int = 168) -> DataFrame:
    """Find approved claims that exceed the policy limit when summed with others in the trailing window.

    Uses a sweep line: each claim emits enter, evaluate and exit events on its policy's timeline.
    Their running sum is the sliding window sum, avoiding a self-join and a single task per policy.
    """

    def build_event(step: int, sign: int, event_time: Column) -> Column:
        return struct(
            event_time.alias("time"), lit(step).alias("step"), lit(sign).alias("sign")
        )

    ingested_time = col("ingested_time")
    events = array(
        build_event(0, +1, ingested_time),
        build_event(1, 0, ingested_time),
        build_event(2, -1, add_micros(ingested_time, window_hours * MICROS_PER_HOUR)),
    )
    timeline_df = with_window_measures(
        get_payable_claims(verdicts_df)
        .select("*", inline(events))
        .drop("ingested_time"),
        ["reference_no"],
        ["time", "step", "submission_id"],
        window_claims=running_sum("sign"),
        window_amount=running_sum(
            (col("amount") * col("sign").cast("decimal(1)")).cast(MONEY_TYPE)
        ),
    )
    is_split_loss = (col("window_claims") > 1) & (
        col("window_amount") > round_to_cents("coverage_limit")
    )
    return timeline_df.filter((col("sign") == 0) & is_split_loss).select(
        "submission_id",
        "reference_no",
        "window_claims",
        col("window_amount").cast("double"),
        "coverage_limit",
    )


def find_amount_outliers(verdicts_df: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find non-duplicate claims whose log amount is an outlier for their policy type, by robust z-score.

    The median and MAD are computed from counts of distinct amounts, which avoids sorting the claims.
    """
    group_keys = ["policy_type"]
    log_amount = ln("claim_amount")
    amounts_df = verdicts_df.filter(~col("is_duplicate") & (col("claim_amount") > 0))
    amounts_df = amounts_df.select(
        "submission_id", col("policy_type_db").alias(*group_keys), "claim_amount"
    )
    amounts_df = materialize(amounts_df.dropna(subset=group_keys))

    counts_df = amounts_df.groupBy(*group_keys, "claim_amount").count()
    deviation = log_amount - col("median")
    with_median_df = skew_safe_join(
        counts_df,
        compute_exact_quantiles(counts_df, group_keys, log_amount, "count", median=0.5),
        group_keys,
    )
    # Write to a table so Spark knows its size and can broadcast it if small, instead of shuffling the claims.
    stats_df = pin_as_table(
        compute_exact_quantiles(
            with_median_df,
            [*group_keys, "median"],
            F.abs(deviation),
            "count",
            spread=0.5,
        )
    )
    z_score = try_divide(MAD_TO_SIGMA * deviation, "spread")
    return (
        skew_safe_join(amounts_df, stats_df, group_keys, "inner")
        .select(
            *amounts_df.columns,
            exp("median").alias("typical_amount"),
            z_score.alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )


def triage_name_mismatches(verdicts_df: DataFrame) -> DataFrame:
    """Classify name-mismatch rejections by the `kind` of difference from the policyholder's name."""
    claimant_words = split("claimant", " ")
    holder_words = split("holder", " ")
    mismatch_rules = {
        "MISSING": col("claimant") == "",
        "SPACING": col("distance") == 0,
        "REORDERED": sort_array(claimant_words) == sort_array(holder_words),
        "TYPO": col("distance") <= 2,
        "SAME_SURNAME": element_at(claimant_words, -1) == element_at(holder_words, -1),
    }
    return (
        verdicts_df.filter(col("claim_status") == CLAIMANT_MISMATCH)
        .select(
            "submission_id",
            lower(collapse_whitespace(fill_null("claimant_name", ""))).alias(
                "claimant"
            ),
            lower(collapse_whitespace("policyholder_db")).alias("holder"),
        )
        .withColumn("distance", levenshtein("claimant", "holder"))
        .withColumn("kind", first_matching_label(mismatch_rules, otherwise="OTHER"))
    )


def suggest_references(claims_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Suggest a valid policy reference one edit away for each claim with an unknown reference.

    A policy held by the claimant is preferred. The search runs once per distinct reference.
    """
    join_keys = ["reference_no"]
    known_df = deduplicate_policies(policies_df).select(
        *join_keys, empty_to_null(normalize_text("policyholder")).alias("name")
    )
    normalized_df = claims_df.select(
        "submission_id",
        normalize_text(*join_keys).alias(*join_keys),
        normalize_text("claimant_name").alias("name"),
    ).filter(col(*join_keys) != "")
    unmatched_df = materialize(
        deduplicate_by_id(
            skew_safe_join(
                normalized_df, known_df.select(*join_keys), join_keys, "left_anti"
            )
        )
    )

    pairs_df = find_one_edit_pairs(
        unmatched_df.select(*join_keys).distinct(), known_df.select(*join_keys)
    )
    pairs_df = materialize(
        pairs_df.join(known_df.toDF("known", "name"), "known").withColumnRenamed(
            "typed", *join_keys
        )
    )
    candidates_df = pairs_df.groupBy(*join_keys).agg(
        count("*").alias("candidates"), F.min("known").alias("any")
    )
    holder_candidates_df = (
        pairs_df.dropna().groupBy(*join_keys, "name").agg(F.min("known").alias("held"))
    )
    suggestions_df = skew_safe_join(
        skew_safe_join(unmatched_df, candidates_df, join_keys),
        holder_candidates_df,
        [*join_keys, "name"],
    )
    return suggestions_df.select(
        "submission_id",
        *join_keys,
        fill_null("candidates", 0).alias("candidates"),
        coalesce("held", "any").alias("suggestion"),
        col("held").isNotNull().alias("holder_matches"),
    )
