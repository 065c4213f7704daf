"""Live monitoring tables that stay correct with out-of-order and arbitrarily late data.

Each monitor stores its checkpoint and output table under a single `folder`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from claimledger.functions.text import fill_null
from claimledger.functions.times import MICROS_PER_MINUTE, floor_timestamp, add_micros
from claimledger.operators.duplicates import summarize_duplicates
from claimledger.operators.fields import with_content_key
from claimledger.operators.policies import policy_key
from claimledger.operators.record_store import records
from claimledger.reports.dashboard import count_by_type
from claimledger.reports.quality import summarize_hourly_intake
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.session import materialize
from claimledger.streaming.batch_table import BatchTable, LiveTable
from claimledger.streaming.running import start_batches, start_writes


def _start_live_table(
    totals: DataFrame, keys: list[str], folder: str, every: str | None
) -> LiveTable:
    table = BatchTable(totals.sparkSession, f"{folder}/table", keys)
    return LiveTable(
        start_writes(totals, table.commit, f"{folder}/checkpoint", every), table
    )


def watch_dashboard_counts(
    files: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain counts by policy type and status from a stream of the claims desk's JSON files."""
    fields = (
        "policy_type_db",
        "claim_status",
        "is_override",
        "claim_amount",
        "processed_time",
    )
    totals = count_by_type(records(files, "gold", *fields))
    return _start_live_table(totals, ["policy_type", "claim_status"], folder, every)


def watch_hourly_intake(
    bronze: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain document, byte and failure counts by hour and channel. Late rows update their original hour."""
    return _start_live_table(
        summarize_hourly_intake(bronze), ["hour_start", "channel"], folder, every
    )


def watch_duplicate_groups(
    claims: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain groups of duplicate claims. The earliest submission is the original even if it arrives last."""
    submissions = with_content_key(
        deduplicate_by_id(claims.drop("path", "claim_reason"))
    )
    return _start_live_table(
        summarize_duplicates(submissions), ["surrogate_key"], folder, every
    )


def watch_bursts(
    claims: DataFrame,
    folder: str,
    every: str | None = None,
    gap_minutes: int = 30,
    least_submissions: int = 3,
) -> LiveTable:
    """Detect bursts: per-policy sessions of submissions with no gap longer than `gap_minutes`.

    Spark's session windows require a watermark and shuffle all of a policy's rows to one task. Instead,
    each batch is pre-aggregated into gap-sized time buckets, which cannot span two sessions. The buckets
    are then merged with the stored sessions of the same policies, so a late row can bridge two sessions.
    """
    spark = claims.sparkSession
    keys = ["reference_no"]
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    sessions_table = BatchTable(spark, f"{folder}/runs", keys)
    bursts_table = BatchTable(spark, f"{folder}/table", keys)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = _aggregate_sessions(
            batch_df.withColumn("run", floor_timestamp("first_time", gap_micros))
        )
        if (
            stored_sessions := sessions_table.read(batch_id, keys_of=batch_df)
        ) is not None:
            partial_sessions = partial_sessions.unionByName(stored_sessions)
        merged_sessions = materialize(_merge_sessions(partial_sessions, gap_micros))
        sessions_table.commit(merged_sessions, batch_id)
        bursts_table.commit(
            merged_sessions.filter(col("submissions") >= least_submissions), batch_id
        )

    events = claims.select(
        "submission_id",
        policy_key().alias("reference_no"),
        col("ingested_time").alias("first_time"),
        col("ingested_time").alias("last_time"),
        lit(1).alias("submissions"),
        fill_null("claim_amount", 0.0).alias("total_amount"),
    ).filter(col("reference_no") != "")
    query = start_batches(
        deduplicate_by_id(events).drop("submission_id"),
        upsert_sessions,
        f"{folder}/checkpoint",
        every,
    )
    return LiveTable(query, bursts_table)


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    totals = partial_sessions.groupBy("reference_no", "run").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("submissions").alias("submissions"),
        F.sum("total_amount").alias("total_amount"),
    )
    return totals.drop("run")


def _merge_sessions(partial_sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge partial sessions at most `gap_micros` apart. A policy has at most two per time bucket."""
    window = Window.partitionBy("reference_no").orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions.withColumn(
        "starts_run", col("first_time") > add_micros(max_previous_end, gap_micros)
    )
    return _aggregate_sessions(
        flagged_df.withColumn("run", count_if("starts_run").over(window))
    )
