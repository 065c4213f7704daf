"""Reports on auditor turnaround time, decision quality and review backlog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    size,
    when,
)

from claimledger.functions.text import all_matching_labels, is_blank, fill_null
from claimledger.functions.times import hours_between, to_utc_date
from claimledger.operators.overrides import (
    DEFAULT_AUDITOR,
    decided_status,
    get_latest_decisions,
)
from claimledger.profiles import APPROVED, REJECTED
from claimledger.reports.verdicts import fill_missing_days
from claimledger.scale.keyed import deduplicate_by_id, skew_safe_join
from claimledger.scale.quantiles import compute_exact_quantiles
from claimledger.schemas import ARRIVAL_ORDER
from claimledger.session import materialize


def compute_turnaround(decisions: DataFrame, claims: DataFrame) -> DataFrame:
    """Count each auditor's decisions on `claims` by outcome, with median and p90 turnaround.

    Turnaround is measured in hours from ingestion to decision.
    """
    latest_decisions = get_latest_decisions(
        decisions.select("submission_id", "audited_time", "decision_id")
    )
    latest_decisions = latest_decisions.select(
        "submission_id", col("decision_id").alias("final_id")
    )
    cases = (
        claims.select(*ARRIVAL_ORDER).distinct().join(latest_decisions, "submission_id")
    )
    case_decisions = materialize(
        skew_safe_join(
            deduplicate_by_id(decisions, "decision_id"),
            cases,
            ["submission_id"],
            "inner",
        ).select(
            fill_null("audited_by", DEFAULT_AUDITOR).alias("audited_by"),
            decided_status().alias("status"),
            (col("decision_id") != col("final_id")).alias("is_superseded"),
            greatest(hours_between("ingested_time", "audited_time"), lit(0.0)).alias(
                "wait"
            ),
        )
    )
    counts = case_decisions.groupBy("audited_by").agg(
        count("*").alias("decisions"),
        count_if(col("status") == APPROVED).alias("approved"),
        count_if(col("status") == REJECTED).alias("dismissed"),
        count_if("is_superseded").alias("superseded"),
    )
    quantiles = compute_exact_quantiles(
        case_decisions, ["audited_by"], col("wait"), median_hours=0.5, p90_hours=0.9
    )
    return counts.join(quantiles, "audited_by")


def find_suspect_decisions(
    decisions: DataFrame, flagged: DataFrame, stored_verdicts: DataFrame
) -> DataFrame:
    """Return decisions that fail a validation check, listing every failed check in `findings`.

    A decision references a submission in `flagged` or a surrogate key in `stored_verdicts`.
    """
    stored_keys = stored_verdicts.select(
        "surrogate_key", lit(True).alias("is_stored")
    ).distinct()
    latest_decisions = get_latest_decisions(decisions).select(
        "submission_id", decided_status().alias("final_status")
    )
    cases = flagged.select(*ARRIVAL_ORDER, "is_duplicate").join(
        latest_decisions, "submission_id"
    )
    has_submission_id = col("submission_id").isNotNull()
    finding_conditions = {
        "NO_TARGET": ~has_submission_id & col("surrogate_key").isNull(),
        "UNKNOWN_SUBMISSION": has_submission_id & col("ingested_time").isNull(),
        "UNKNOWN_KEY": col("surrogate_key").isNotNull() & col("is_stored").isNull(),
        "NOT_A_DUPLICATE": ~col("is_duplicate"),
        "BEFORE_ARRIVAL": col("audited_time") < col("ingested_time"),
        "ODD_STATUS": ~decided_status().isin(APPROVED, REJECTED),
        "UNSIGNED": is_blank("audited_by"),
        "OVERTURNED": decided_status() != col("final_status"),
    }
    case_decisions = skew_safe_join(
        deduplicate_by_id(decisions, "decision_id"), cases, ["submission_id"]
    )
    return (
        skew_safe_join(case_decisions, stored_keys, ["surrogate_key"])
        .withColumn("findings", all_matching_labels(finding_conditions))
        .filter(size("findings") > 0)
        .select(
            "decision_id", "submission_id", "audited_by", "audited_time", "findings"
        )
    )


def compute_daily_backlog(flagged: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return daily counts of duplicates that entered review, were first decided, or remained pending."""
    first_decisions = decisions.groupBy("submission_id").agg(
        F.min("audited_time").alias("decided")
    )
    cases = flagged.filter("is_duplicate").join(
        first_decisions, "submission_id", "left"
    )
    closed_at = when(col("decided").isNotNull(), greatest("decided", "ingested_time"))
    event_days = array(to_utc_date("ingested_time"), to_utc_date(closed_at))
    events = cases.select(
        "ingested_time", "decided", posexplode(event_days).alias("event", "day")
    )
    is_close_event = col("event") == 1
    opened_at = col("ingested_time")
    daily = (
        events.dropna(subset="day")
        .groupBy("day")
        .agg(
            count_if(~is_close_event).alias("opened"),
            count_if(is_close_event).alias("closed"),
            F.min(when(is_close_event, opened_at)).alias("oldest_closed"),
            F.min(when(col("decided").isNull(), opened_at)).alias("oldest_undecided"),
        )
    )

    # On any day with a backlog, the oldest case that closes later or never must already be open.
    # This gives the oldest pending case without exploding each case into one row per day.
    cumulative_window = Window.orderBy("day")
    future_window = Window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    backlog_size = F.sum(col("opened") - col("closed")).over(cumulative_window)
    oldest = least(
        F.min("oldest_closed").over(future_window),
        F.min("oldest_undecided").over(cumulative_window),
    )
    all_days = fill_missing_days(daily).fillna(0)
    return all_days.select(
        "day",
        "opened",
        "closed",
        backlog_size.alias("waiting"),
        when(backlog_size > 0, oldest).alias("oldest_waiting"),
    )
