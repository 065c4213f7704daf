"""A Parquet table with exactly-once appends or upserts for each streaming micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.streaming import StreamingQuery

from claimledger.session import temporary_table
from claimledger.sources import storage

# Batch ID reserved for seeding a table with initial rows.
INITIAL_BATCH_ID = -1


@dataclass(frozen=True)
class BatchTable:
    """A table with one atomically committed partition per batch. Replayed batches are not rewritten.

    With `keys`, a batch's rows replace all earlier rows with the same key; each key should have few rows.
    A batch writes only its changes, but every `merge_every`-th batch compacts those since the previous
    compaction, every `merge_every`-th compaction does the same one level up, and so on. Both the number
    of partitions to read and the write amplification grow logarithmically with the number of batches.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    merge_every: int | None = 32

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch, evaluating `df` exactly once. Batch IDs must not be skipped."""

        def write_batch(folder: str) -> None:
            ids_to_compact = self._holders(
                batch_id + 1 - self._span(batch_id), batch_id
            )
            if (existing_df := self.read_batches(ids_to_compact)) is None:
                df.write.parquet(folder)
                return
            with temporary_table(self.spark, df) as updates_df:
                unchanged_df = (
                    existing_df.join(updates_df, list(self.keys), "left_anti")
                    if self.keys
                    else existing_df
                )
                updates_df.unionByName(unchanged_df).write.parquet(folder)

        if not storage.write_if_absent(self.spark, self._path(batch_id), write_batch):
            # Stateful operators commit their state only once their output has been consumed.
            df.write.format("noop").mode("append").save()

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the latest snapshot, or the one preceding batch `before`; None if no batch has been committed.

        If `keys_of` is given, return only rows whose keys appear in it.
        """
        if before is None:
            partition_names = [
                name
                for name in storage.list_children(self.spark, self.folder)
                if "=" in name
            ]
            before = max(
                (int(name.partition("=")[2]) + 1 for name in partition_names), default=0
            )
        initial_ids = (
            [INITIAL_BATCH_ID]
            if storage.exists(self.spark, self._path(INITIAL_BATCH_ID))
            else []
        )
        return self.read_batches(self._holders(0, before) + initial_ids, keys_of)

    def read_batches(
        self, batch_ids: Sequence[int], keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Like `read`, but read only the partitions for `batch_ids`."""
        if not batch_ids:
            return None
        df = self.spark.read.option("basePath", self.folder).parquet(
            *map(self._path, batch_ids)
        )
        if keys_of is not None:
            df = df.join(
                keys_of.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        if self.keys and len(batch_ids) > 1:
            recency_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
            )
            df = df.withColumn("_age", recency_rank).filter(col("_age") == 1)
        return df.drop("batch_id", "_age")

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by this batch's partition."""
        span = 1
        while (
            self.merge_every
            and batch_id > INITIAL_BATCH_ID
            and (batch_id + 1) % (span * self.merge_every) == 0
        ):
            span *= self.merge_every
        return span

    def _holders(self, start: int, before: int) -> list[int]:
        """Return the IDs of the batches whose partitions together cover the range [`start`, `before`)."""
        batch_ids = []
        while before > start:
            batch_ids.append(before - 1)
            before -= self._span(before - 1)
        return batch_ids

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: BatchTable

    def result(self) -> DataFrame | None:
        """Await query termination and read the table. A query without a trigger interval stops on its own."""
        self.query.awaitTermination()
        return self.table.read()
