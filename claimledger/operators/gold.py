"""The append-only Gold table, with one row per submission.

Stored rows are always treated as earlier than incoming rows, regardless of their timestamps.
Concurrent writes to the same table are not supported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from claimledger.operators.duplicates import flag_known
from claimledger.operators.extraction import (
    Decoder,
    extract_text,
    file_submission_columns,
)
from claimledger.operators.fields import build_silver_records
from claimledger.operators.reconcile import adjudicate_claims
from claimledger.profiles import STRICT, Profile
from claimledger.scale.keyed import skew_safe_join
from claimledger.schemas import (
    CLAIM_FIELDS_SCHEMA,
    GOLD_TABLE_SCHEMA,
    SUBMISSION_SCHEMA,
)
from claimledger.session import materialize, pin_as_table
from claimledger.sources import pdf

# Columns of a keyed claim that are required to build a Gold row.
CLAIM_COLUMNS = (*SUBMISSION_SCHEMA, *CLAIM_FIELDS_SCHEMA, "surrogate_key", "has_key")


def read_gold(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read the Gold table, including rows appended by other sessions."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def insert_verdicts(verdicts: DataFrame, table: str, writer: str, run_no: int) -> None:
    """Append `verdicts` without deduplication, adding the `writer` and `run_no` audit columns."""
    with_audit_cols = verdicts.withColumns(
        {"writer": lit(writer), "run_no": lit(run_no)}
    )
    with_audit_cols.select(*GOLD_TABLE_SCHEMA).write.insertInto(table)


def filter_new_submissions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `incoming` rows whose `submission_id` is not in `stored`.

    `stored` is first filtered to the incoming IDs, so for a small batch it is scanned without
    being shuffled.
    """
    keyed = incoming.withColumn("_id", _cast_id_to_stored_type(stored))
    existing_ids = _find_existing_ids(keyed.select("_id").distinct(), stored)
    return skew_safe_join(keyed, existing_ids, ["_id"], "left_anti").drop("_id")


def _cast_id_to_stored_type(stored: DataFrame) -> Column:
    return (
        col("submission_id").cast(stored.schema["submission_id"].dataType).alias("_id")
    )


def _find_existing_ids(incoming_ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `_id` of each `stored` row that matches `incoming_ids`."""
    return stored.select(col("submission_id").alias("_id")).join(
        incoming_ids, "_id", "left_semi"
    )


def _count_new_and_stored(incoming: DataFrame, stored: DataFrame) -> tuple[int, int]:
    """Count the new and the already stored submissions in `incoming`. Only IDs are shuffled."""
    incoming_ids = incoming.select(_cast_id_to_stored_type(stored)).distinct()
    existing_ids = (
        _find_existing_ids(incoming_ids, stored)
        .distinct()
        .withColumn("_stored", lit(True))
    )
    total, stored_count = (
        incoming_ids.join(existing_ids, "_id", "left")
        .agg(count("*"), count("_stored"))
        .first()
    )
    return total - stored_count, stored_count


def _get_original_keys(stored: DataFrame) -> DataFrame:
    """Return stored keys, excluding duplicate rows, which could flag their own original after a partial commit."""
    return stored.filter(~col("reason_code").eqNullSafe("DUPLICATE")).select(
        "surrogate_key"
    )


def append_claims(
    claims: DataFrame,
    policies: DataFrame,
    table: str,
    run_no: int,
    profile: Profile = STRICT,
) -> None:
    """Adjudicate the keyed `claims` that are not yet in Gold and append their verdicts.

    Idempotent: a run can be retried after a crash at any point, even mid-commit. `claims` is
    read several times, so materialize it first if it is expensive to compute.
    """
    stored = read_gold(claims.sparkSession, table)
    history = None
    if not stored.isEmpty():
        claims = claims.select(*CLAIM_COLUMNS)
        history = _get_original_keys(stored)
        new_count, stored_count = _count_new_and_stored(claims, stored)
        if not new_count:
            return
        if stored_count:
            claims = pin_as_table(filter_new_submissions(claims, stored))
    insert_verdicts(
        adjudicate_claims(claims, policies, profile, history), table, "batch", run_no
    )


def append_files(
    files: DataFrame,
    policies: DataFrame,
    table: str,
    run_no: int,
    decode: Decoder = pdf.page_texts,
    profile: Profile = STRICT,
) -> None:
    """Batch-load claim PDFs directly into Gold, producing the same verdicts as the streaming job."""
    extracted = extract_text(files, decode).withColumns(file_submission_columns())
    append_claims(
        pin_as_table(build_silver_records(extracted, profile)),
        policies,
        table,
        run_no,
        profile,
    )


def reconcile_with_stored(flagged: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile independently flagged submissions with the `stored` verdicts.

    Drops submissions that are already stored, and marks those whose key is stored as duplicates.
    """
    checked = flag_known(
        materialize(filter_new_submissions(flagged, stored)), _get_original_keys(stored)
    )
    return checked.withColumn("is_duplicate", col("is_duplicate") | col("seen_before"))
