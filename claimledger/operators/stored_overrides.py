"""Apply audit decisions, matched by content key, to Gold records in the legacy record store.

Updated records are appended to a `revisions` table, keyed by their original path. The store's
files are never rewritten, so the original verdict is preserved. Dashboards read the current
state through `apply_revisions`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from claimledger.operators.overrides import override_fields
from claimledger.operators.record_store import (
    is_pending_review,
    extract_gold_stamp,
    filter_layer_files,
    upsert_files,
    records,
    review_path,
)
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.scale.ordered import with_window_measures, position
from claimledger.session import materialize
from claimledger.sources import storage
from claimledger.sources.json_records import update_json_object
from claimledger.sources.tables import read_or_empty

_REVISION_SCHEMA = "path string, content string, decision_id bigint"


def _get_keyed_decisions(decisions: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        decisions.filter(col("surrogate_key").isNotNull()), "decision_id"
    )


def match_decisions_to_records(files: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the `path` and `review_path` of the record matched to each `decision_id`.

    Duplicates share a content key, so the n-th decision for a key is matched to its n-th duplicate
    pending review, never to the original.
    """
    fields = ("surrogate_key", "claim_status", "processed_time", "original_pdf_source")
    pending_records = records(files, "gold", *fields).filter(is_pending_review())
    pending_records = pending_records.select(
        "surrogate_key",
        col("processed_time").alias("time"),
        "path",
        review_path(extract_gold_stamp()).alias("review_path"),
    )
    keyed_decisions = _get_keyed_decisions(decisions).select(
        "surrogate_key", col("audited_time").alias("time"), "decision_id"
    )
    combined = pending_records.unionByName(keyed_decisions, allowMissingColumns=True)
    ranked = with_window_measures(
        combined.withColumn("is_decision", col("decision_id").isNotNull()),
        ["surrogate_key", "is_decision"],
        [asc_nulls_last("time"), "path", "decision_id"],
        turn=position(),
    )
    output_cols = ["path", "review_path", "decision_id"]
    matched = ranked.groupBy("surrogate_key", "turn").agg(
        *[F.max(name).alias(name) for name in output_cols]
    )
    return materialize(matched.select(*output_cols).dropna())


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, f"{folder}/revisions", _REVISION_SCHEMA)


def apply_revisions(files: DataFrame, folder: str) -> DataFrame:
    """Return `files` with the revisions in `folder` upserted."""
    return upsert_files(files, read_revisions(files.sparkSession, folder))


def apply_decisions(files: DataFrame, decisions: DataFrame, folder: str) -> None:
    """Append a revision for each decision that matches a record, and write the rest to `unmatched`.

    Each revision stores its `decision_id`, so reruns are idempotent.
    """
    spark = files.sparkSession
    applied = read_revisions(spark, folder)
    unrevised = filter_layer_files(files, "gold").join(applied, "path", "left_anti")
    pending = _get_keyed_decisions(decisions).join(applied, "decision_id", "left_anti")

    matched = (
        match_decisions_to_records(unrevised, pending)
        .join(pending, "decision_id")
        .join(unrevised, "path")
    )
    revised = matched.withColumn(
        "content", update_json_object("content", override_fields())
    )
    revised.select(*applied.columns).write.mode("append").parquet(f"{folder}/revisions")

    unmatched = _get_keyed_decisions(decisions).join(
        read_revisions(spark, folder), "decision_id", "left_anti"
    )
    storage.replace(spark, f"{folder}/unmatched", unmatched.write.parquet)
