"""Maintain the policy master from a stream of changes that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimledger.functions.text import fill_null
from claimledger.operators.policies import (
    deduplicate_policies,
    policy_key,
    validate_changes,
    get_latest_changes,
)
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.schemas import POLICY_SCHEMA
from claimledger.streaming.batch_table import INITIAL_BATCH_ID, BatchTable, LiveTable
from claimledger.streaming.running import start_batches


def watch_policy_changes(
    changes: DataFrame,
    initial_policies: DataFrame,
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Upsert changes that pass validation into the policy master in `folder`.

    The master is seeded from `initial_policies`. Each row stores its last applied `change_seq`, so a late
    or duplicate change never overwrites a newer one. Rejected changes and their errors are written to
    the `refused` table.
    """
    spark = changes.sparkSession
    master_table = BatchTable(spark, f"{folder}/table", ["reference_no"])
    rejected_table = BatchTable(spark, f"{folder}/refused", ["change_seq"])
    if master_table.read(before=0) is None:
        null_seq = lit(None).cast("bigint").alias("change_seq")
        master_table.commit(
            deduplicate_policies(initial_policies).select(*POLICY_SCHEMA, null_seq),
            INITIAL_BATCH_ID,
        )

    def upsert_changes(batch_df: DataFrame, batch_id: int) -> None:
        rejected_table.commit(
            deduplicate_by_id(batch_df.filter(~col("accepted")), "change_seq"), batch_id
        )
        applied_df = master_table.read(
            batch_id, keys_of=batch_df.withColumn("reference_no", policy_key())
        )
        applied_df = applied_df.select(
            "reference_no", col("change_seq").alias("applied")
        )
        latest_changes = get_latest_changes(batch_df.filter("accepted")).join(
            applied_df, "reference_no", "left"
        )
        newer_changes = latest_changes.filter(
            fill_null(col("change_seq") > col("applied"), True)
        )
        master_table.commit(newer_changes.drop("applied"), batch_id)

    query = start_batches(
        validate_changes(changes), upsert_changes, f"{folder}/checkpoint", every
    )
    return LiveTable(query, master_table)
