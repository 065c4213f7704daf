"""Helpers for starting streaming queries: triggers, checkpoints and state store configuration."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimledger.session import (
    is_local,
    overriding,
    shuffle_partitions,
    task_slots,
    temporary_table,
)

BatchHandler = Callable[[DataFrame, int], None]

# Trigger interval (`every`) for processing new input as soon as it is available.
IMMEDIATE_TRIGGER = "0 seconds"

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a writer with trigger interval `every` (e.g. '1 minute'), or an `availableNow` trigger if unset.

    The query is named after its checkpoint, which uniquely identifies it in logs and metrics.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.queryName(checkpoint).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger)


def start_writes(
    stream: DataFrame, write: BatchHandler, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Pass each micro-batch's new and updated rows to `write`, which must read them exactly once.

    State never expires in these jobs because claims can arrive arbitrarily late. It is therefore stored
    in RocksDB rather than on the executor heap, unless the session is configured otherwise.
    """
    spark = stream.sparkSession
    session_conf = stream.sparkSession.conf.getAll
    overrides = {
        key: value
        for key, value in _ROCKSDB_STATE_CONFIG.items()
        if key not in session_conf
    }
    if is_local(spark):
        # Each partition has its own state store, and local mode gains nothing from more partitions than cores.
        overrides["spark.sql.shuffle.partitions"] = str(
            min(shuffle_partitions(spark), task_slots(spark))
        )
    # A query copies the session config on start, so the original values can be restored immediately.
    with overriding(spark, overrides):
        return (
            create_stream_writer(stream, checkpoint, every)
            .outputMode("update")
            .foreachBatch(write)
            .start()
        )


def start_batches(
    stream: DataFrame, job: BatchHandler, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Run a regular batch `job` on each micro-batch's new and updated rows.

    Spark disables adaptive query execution, including skew handling, inside a stateful query. Each batch
    is therefore staged in the shared folder and read back by the session that started the query. This
    also lets the job read it multiple times and gives the planner size statistics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(stream.sparkSession, batch_df) as staged_df:
            job(staged_df, batch_id)

    return start_writes(stream, process_batch, checkpoint, every)
