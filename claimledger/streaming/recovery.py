"""Recovery drill: deliberately interrupt the Silver and Gold streams, then reconcile row counts per claim."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from claimledger.streaming.backfill import Backfill
from claimledger.streaming.layers import start_gold, start_silver
from claimledger.workspace import Workspace


class PlannedStop(Exception):
    """Raised to fail the Gold stream after a batch is written but before it is committed to the checkpoint."""


def _stop(batch_id: int) -> None:
    raise PlannedStop(f"recovery drill, batch {batch_id}")


def run_recovery_drill(
    backfill: Backfill, policies: DataFrame, workspace: Workspace
) -> None:
    """Stream a Bronze backfill into Gold with clean restarts and one simulated crash.

    The streams stop cleanly after each delivery, and the next arrives while they are down. On the second
    delivery, Gold fails before its checkpoint commit and must replay a batch it has already written.
    """
    spark = policies.sparkSession

    def run_streams(after_batch: Callable[[int], None] | None = None) -> None:
        start_silver(backfill.stream, workspace).awaitTermination()
        silver = spark.readStream.table(workspace.silver_table)
        start_gold(
            silver, lambda: policies, workspace, after_batch=after_batch
        ).awaitTermination()

    run_streams()
    backfill.deliver()
    try:
        run_streams(after_batch=_stop)
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
        run_streams()
    while backfill.deliver():
        run_streams()


def reconcile_layer_counts(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return the per-layer row counts and the verdict for each Bronze submission."""

    def count_by_submission(
        layer_df: DataFrame, layer_name: str, *extra_columns: str
    ) -> DataFrame:
        extra_aggs = [F.max(column).alias(column) for column in extra_columns]
        return layer_df.groupBy("submission_id").agg(
            count("*").alias(f"{layer_name}_rows"), *extra_aggs
        )

    return (
        count_by_submission(bronze, "bronze")
        .join(count_by_submission(silver, "silver"), "submission_id", "left")
        .join(
            count_by_submission(gold, "gold", "is_duplicate", "claim_status"),
            "submission_id",
            "left",
        )
        .fillna(0, ["silver_rows", "gold_rows"])
    )
