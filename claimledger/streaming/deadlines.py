"""Track whether each flagged duplicate is decided by its deadline, using claim and decision streams.

A watermarked join would drop late data and never emit open cases. Instead, cases and decisions
are logged, and each batch recomputes outcomes for the time range that it can affect.
The log is append-only Parquet partitioned by batch and day, so Spark prunes partitions outside that range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from claimledger.functions.text import first_matching_label
from claimledger.functions.times import MICROS_PER_HOUR
from claimledger.scale.keyed import get_first_per_key, skew_safe_join
from claimledger.schemas import ARRIVAL_ORDER
from claimledger.sources import storage
from claimledger.streaming.batch_table import BatchTable, LiveTable
from claimledger.streaming.memory import resolve_duplicate_flags, add_first_seen_markers
from claimledger.streaming.running import start_batches


def watch_deadlines(
    claims: DataFrame,
    decisions: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    sla_hours: int = 72,
) -> LiveTable:
    """Keep each duplicate's `outcome` up to date: PENDING, then IN_TIME or OVERDUE.

    `claims` is a stream of keyed claims in arrival order; `decisions` may arrive out of order, and
    either stream may run ahead. The clock is the maximum event time seen across both streams.
    """
    spark = claims.sparkSession
    sla_micros = sla_hours * MICROS_PER_HOUR
    log_path = f"{folder}/log"
    clock_path = f"{folder}/clock"
    outcomes_table = BatchTable(spark, f"{folder}/table", ["submission_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = _build_log_entries(batch_df).withColumn("day", _day(col("time")))
        log_writer = entries_df.hint("rebalance", "day").write.partitionBy("day")
        storage.write_if_absent(
            spark, f"{log_path}/batch_id={batch_id}", log_writer.parquet
        )

        stored_clock = (
            spark.read.parquet(f"{clock_path}/batch_id={batch_id - 1}").first().clock
            if batch_id
            else None
        )
        last_clock = lit(stored_clock).cast("long")
        latest = greatest(last_clock, F.max(_event_time_micros()))
        earliest = least(last_clock, F.min(_event_time_micros()))
        bounds_df = batch_df.agg(latest.alias("clock"), earliest)
        storage.write_if_absent(
            spark,
            f"{clock_path}/batch_id={batch_id}",
            bounds_df.select("clock").write.parquet,
        )
        clock, cutoff_micros = bounds_df.first()

        # Cases due before both the previous clock and this batch's earliest event cannot change.
        range_start = lit((cutoff_micros or 0) - sla_micros)
        log_df = spark.read.schema(
            f"{entries_df.schema.toDDL()}, batch_id long"
        ).parquet(log_path)
        recent_df = log_df.filter(
            (log_df.batch_id <= batch_id)
            & (log_df.day >= _day(range_start))
            & (log_df.time >= range_start)
        )
        outcomes_table.commit(
            _compute_outcomes(recent_df, clock or 0, sla_micros), batch_id
        )

    events_df = add_first_seen_markers(
        claims.select(*ARRIVAL_ORDER, "surrogate_key", "has_key")
    ).unionByName(
        decisions.select("submission_id", "decision_id", "audited_time"),
        allowMissingColumns=True,
    )
    query = start_batches(
        events_df.drop("surrogate_key"),
        process_batch,
        f"{folder}/checkpoint",
        trigger_interval,
    )
    return LiveTable(query, outcomes_table)


def _event_time_micros() -> Column:
    return unix_micros(coalesce("ingested_time", "audited_time"))


def _day(micros: Column) -> Column:
    return floor(micros / (24 * MICROS_PER_HOUR))


def _build_log_entries(batch_df: DataFrame) -> DataFrame:
    """Build log entries for a batch's new cases and decisions."""
    cases_df = resolve_duplicate_flags(
        batch_df.filter(col("decision_id").isNull())
    ).filter("is_duplicate")
    decisions_df = batch_df.dropna(subset=["decision_id", "submission_id"])
    events_df = cases_df.unionByName(decisions_df, allowMissingColumns=True)
    return events_df.select(
        "submission_id", "decision_id", _event_time_micros().alias("time")
    )


def _compute_outcomes(entries_df: DataFrame, clock: int, sla_micros: int) -> DataFrame:
    entries_df = entries_df.dropna(subset="submission_id")
    is_case = col("decision_id").isNull()
    cases_df = entries_df.filter(is_case).select(
        "submission_id", col("time").alias("opened")
    )
    decisions_df = entries_df.filter(~is_case).select(
        "submission_id", "decision_id", "time"
    )
    deadline = col("opened") + sla_micros
    matched_df = skew_safe_join(decisions_df, cases_df, ["submission_id"], "inner")
    on_time_df = matched_df.filter(col("time").between(col("opened"), deadline)).drop(
        "opened"
    )
    first_decisions_df = get_first_per_key(
        on_time_df, ["submission_id"], ["time", "decision_id"]
    )
    outcome_conditions = {
        "IN_TIME": col("decision_id").isNotNull(),
        "OVERDUE": deadline < clock,
    }
    return cases_df.join(first_decisions_df, "submission_id", "left").select(
        "submission_id",
        timestamp_micros(deadline).alias("deadline"),
        "decision_id",
        timestamp_micros("time").alias("audited_time"),
        first_matching_label(outcome_conditions, otherwise="PENDING").alias("outcome"),
    )
