"""Replay a stored table into a stream whose results depend on arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    percentile_approx,
    pmod,
    size,
    spark_partition_id,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from claimledger.session import shuffle_partitions, task_slots
from claimledger.sources import storage

# Maximum number of deliveries. Beyond this, larger tables produce larger deliveries.
MOST_DELIVERIES = 256


class Backfill:
    """Partitions a table into consecutive time ranges (deliveries) and moves them to an inbox one at a time.

    A file stream reads files in write order, regardless of the event times they contain.
    `stream` reads the `inbox` folder, which initially holds the earliest range of `time`.
    Range boundaries are quantiles, so no sort is needed and rows with equal timestamps stay together.
    """

    def __init__(self, rows: DataFrame, time: str, folder: str, num_deliveries: int):
        self._spark = rows.sparkSession
        self._folder = folder
        self.inbox = f"{folder}/inbox"
        num_deliveries = min(num_deliveries, MOST_DELIVERIES)
        num_partitions = shuffle_partitions(self._spark)
        files_per_delivery = max(
            num_partitions // num_deliveries, task_slots(self._spark)
        )
        # Salt the hash with the input partition ID so that heavily duplicated rows do not cause skew.
        file_bucket = pmod(
            xxhash64(*rows.columns, spark_partition_id()), lit(files_per_delivery)
        )
        with_delivery_df = rows.withColumn(
            "delivery", _delivery_name(rows, time, num_deliveries)
        )
        repartitioned_df = with_delivery_df.repartition(
            num_partitions, "delivery", file_bucket
        )
        repartitioned_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")

        names = storage.list_children(self._spark, f"{folder}/waiting")
        self._waiting = [name for name in names if name.startswith("delivery=")]
        if not self.deliver():
            # An empty table still needs one batch so that the job's output tables are created.
            rows.write.parquet(f"{self.inbox}/empty")
        reader = self._spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self.inbox)

    def deliver(self) -> bool:
        """Move the next delivery into the inbox. Return False if there was none left."""
        if not self._waiting:
            return False
        name = self._waiting.pop(0)
        storage.rename(
            self._spark, f"{self._folder}/waiting/{name}", f"{self.inbox}/{name}"
        )
        return True

    def feed(self, query: StreamingQuery) -> None:
        """Feed deliveries to a running query, waiting for each to be processed, then stop the query."""
        try:
            query.processAllAvailable()
            while self.deliver():
                query.processAllAvailable()
        finally:
            query.stop()


def _delivery_name(rows: DataFrame, time: str, num_deliveries: int) -> Column:
    micros = unix_micros(time)
    fractions = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    (upper_bounds,) = rows.agg(percentile_approx(micros, fractions)).first()
    exceeded_bounds = F.filter(lit(upper_bounds or [0]), lambda bound: bound < micros)
    return format_string("%09d", size(exceeded_bounds))
