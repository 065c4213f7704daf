"""Reports over strict verdicts, computed by `reconcile.adjudicate_claims` or read from the Gold table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    grouping_id,
    lead,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    try_divide,
    when,
)

from claimledger.functions.text import (
    all_matching_labels,
    empty_to_null,
    format_template,
    fill_null,
    strip,
)
from claimledger.functions.times import iso_or_slash_date, to_utc_date, utc_month
from claimledger.operators.reconcile import build_policy_lookup
from claimledger.profiles import APPROVED, COVERAGE_EXCEEDED, FLAGGED, REJECTED
from claimledger.scale.ordered import number_rows
from claimledger.session import materialize

AUDIT_COLUMNS = (
    "surrogate_key",
    "reference_no",
    "claimant_name",
    "policyholder_db",
    "claim_amount",
    "coverage_limit_db",
    "claim_status",
    "rejection_reason",
    "is_duplicate",
    "path",
)


def _policy_type() -> Column:
    return fill_null("policy_type_db", "Unknown").alias("policy_type")


def _month() -> Column:
    return utc_month("ingested_time").alias("month")


def status_counts(verdicts: DataFrame) -> DataFrame:
    """Return the `count` of claims for each `claim_status`."""
    return verdicts.groupBy("claim_status").count()


def build_audit_listing(verdicts: DataFrame) -> DataFrame:
    """List every claim with its policy and verdict, numbered by `position` from newest to oldest."""
    sort_columns = ("ingested_time", "path", "submission_id")
    audit_rows = verdicts.select(*dict.fromkeys(AUDIT_COLUMNS + sort_columns))
    numbered = number_rows(
        audit_rows, [desc(name) for name in sort_columns], "position"
    )
    return numbered.select("position", *AUDIT_COLUMNS)


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing date in a table with one row per `day`.

    The row count depends only on the date range, so an unpartitioned window is safe.
    """
    day = col("day")
    span_end = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    expanded = daily.withColumn("_until", span_end).withColumn(
        "_day", explode(sequence(day, "_until"))
    )
    metrics = [
        when(col("_day") == day, col(c)).alias(c) for c in daily.columns if c != "day"
    ]
    return expanded.select(col("_day").alias("day"), *metrics)


def rollup(verdicts: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by policy type, month and status, labelling subtotals 'ALL'."""
    dimensions = ("policy_type", "month", "claim_status")
    reference_no = empty_to_null("reference_no").alias("reference_no")
    # Pre-aggregate per policy so the cube expands aggregated rows rather than individual claims.
    per_policy = verdicts.groupBy(
        _policy_type(), _month(), "claim_status", reference_no
    ).agg(
        count("*").alias("claims"),
        count("claim_amount").alias("amounts"),
        F.sum("claim_amount").alias("amount"),
    )
    cube = per_policy.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("claims").alias("claims"),
        count_distinct("reference_no").alias("policies"),
        F.sum("amount").alias("total_amount"),
        try_divide(F.sum("amount"), F.sum("amounts")).alias("mean_amount"),
    )
    return cube.fillna("ALL", dimensions).select("level", *cube.drop("level").columns)


def daily_trend(verdicts: DataFrame) -> DataFrame:
    """Return daily claim counts by outcome, with a rolling 7-day approval rate and a running total."""
    status = col("claim_status")
    daily = verdicts.groupBy(to_utc_date("ingested_time").alias("day")).agg(
        count("*").alias("claims"),
        count_if(status == APPROVED).alias("approved"),
        count_if(status.startswith(REJECTED)).alias("rejected"),
        count_if(status == FLAGGED).alias("duplicates"),
    )
    cumulative_window = Window.orderBy("day")
    window_7d = cumulative_window.rowsBetween(-6, 0)
    approval_rate = try_divide(
        F.sum("approved").over(window_7d), F.sum("claims").over(window_7d)
    )
    all_days = fill_missing_days(daily).fillna(0)
    return all_days.withColumns(
        {
            "approval_rate_7d": approval_rate,
            "claims_to_date": F.sum("claims").over(cumulative_window),
        }
    )


def compute_exposure(current_verdicts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return approved and quarantined amounts per policy. Expects verdicts with overrides applied."""
    is_approved = col("claim_status") == APPROVED
    amount = col("claim_amount")
    aggregations = {
        "claims": count("*"),
        "approved_claims": count_if(is_approved),
        "approved_amount": F.sum(when(is_approved, amount)),
        "held_amount": F.sum(when(col("is_quarantined"), amount)),
    }
    per_policy = current_verdicts.groupBy("reference_no").agg(
        *[expr.alias(name) for name, expr in aggregations.items()],
        F.max("ingested_time").alias("last_claim_time"),
    )
    limit = col("coverage_limit_db")
    joined = build_policy_lookup(policies).join(per_policy, "reference_no", "left")
    return joined.fillna(0, list(aggregations)).select(
        "reference_no",
        col("policyholder_db").alias("policyholder"),
        limit.alias("coverage_limit"),
        *aggregations,
        when(limit > 0, col("approved_amount") / limit).alias("limit_ratio"),
        "last_claim_time",
    )


def largest_overruns(verdicts: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` claims by amount over the coverage limit, per policy type and month.

    Spark applies the rank filter within each task first, so at most `places` rows per task and
    group are shuffled.
    """
    overruns = verdicts.filter(col("claim_status") == COVERAGE_EXCEEDED)
    rank_window = Window.partitionBy("policy_type", "month")
    rank = row_number().over(
        rank_window.orderBy(desc("amount_difference"), "submission_id")
    )
    ranked = overruns.select("*", _policy_type(), _month()).select(
        "policy_type",
        "month",
        rank.alias("place"),
        "submission_id",
        "reference_no",
        "claim_amount",
        col("coverage_limit_db").alias("coverage_limit"),
        "amount_difference",
    )
    return ranked.filter(col("place") <= places)


def find_approval_warnings(verdicts: DataFrame) -> DataFrame:
    """Return approved claims that have a missing value or an implausible date of loss."""
    loss_date = col("loss_date")
    warning_conditions = {
        "NO_AMOUNT": fill_null("claim_amount", 0.0) == 0,
        "NO_LIMIT": col("coverage_limit_db").isNull(),
        "NO_STATUS": col("policy_status_db").isNull(),
        "NO_DATE": loss_date.isNull(),
        "FUTURE_DATE": loss_date > to_utc_date("ingested_time"),
        "BEFORE_COVER": loss_date < col("effective_date_db"),
    }
    return (
        verdicts.filter(col("claim_status") == APPROVED)
        .withColumn("loss_date", iso_or_slash_date(strip("claim_date")))
        .select(
            "submission_id",
            "reference_no",
            loss_date,
            all_matching_labels(warning_conditions).alias("warnings"),
        )
        .filter(size("warnings") > 0)
    )


def stratified_sample(
    verdicts: DataFrame, one_in: int = 50, seed: str = "audit"
) -> DataFrame:
    """Sample exactly one in `one_in` claims, rounded up, from each status and month.

    The claims with the smallest hashes are selected, so the sample is deterministic. Row counts
    per hash prefix identify the buckets that contribute to the sample. Only those buckets are
    ranked, each in its own window partition.
    """
    stratum_keys = ["claim_status", "month"]
    bucket_keys = ["claim_status", "month", "bucket"]
    id_hash = sha2(
        format_template(
            "{seed}:{id}", seed=lit(seed), id=col("submission_id").cast("string")
        ),
        256,
    )
    hashed = materialize(
        verdicts.select(
            "submission_id",
            "claim_status",
            _month(),
            id_hash.substr(1, 4).alias("bucket"),
        )
    )

    stratum_window = Window.partitionBy(*stratum_keys)
    bucket_offset = F.sum("count").over(stratum_window.orderBy("bucket")) - col("count")
    sampled_buckets = (
        hashed.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            bucket_offset.alias("ahead"),
            F.sum("count").over(stratum_window).alias("stratum_size"),
        )
        .withColumn("quota", ceil(col("stratum_size") / one_in))
        .filter(col("ahead") < col("quota"))
    )
    rank = col("ahead") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(id_hash)
    )
    weight = col("stratum_size") / col("quota")
    return (
        hashed.join(sampled_buckets, bucket_keys)
        .withColumn("rank", rank)
        .filter(col("rank") <= col("quota"))
        .select("submission_id", *stratum_keys, "stratum_size", weight.alias("weight"))
    )
