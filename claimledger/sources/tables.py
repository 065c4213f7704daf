"""Readers for the input tables in a data folder and for append-only Parquet folders."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimledger.schemas import INPUT_TABLES, to_ddl
from claimledger.session import task_slots
from claimledger.sources import storage

# On-disk input bytes that one micro-batch reads per cluster core.
BATCH_BYTES_PER_CORE = 256 << 20


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * task_slots(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `schemas.INPUT_TABLES` from a Parquet file or folder."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but repartition a table of a few small files across all cores for expensive work.

    Larger tables already have enough input splits and are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    summary = storage.get_content_summary(spark, _path(data_dir, name))
    cores = spark.sparkContext.defaultParallelism
    if summary.files >= cores or summary.bytes >= _batch_bytes(spark):
        return df
    return df.repartition(cores, df.columns[0])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table in size-limited micro-batches, with no ordering guarantee."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.option("maxBytesPerTrigger", _batch_bytes(spark)).parquet(
        f"{data_dir}/{name}[.]parquet"
    )


def count_batches(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the number of micro-batches needed for an input table, based on its size."""
    return math.ceil(
        storage.get_content_summary(spark, _path(data_dir, name)).bytes
        / _batch_bytes(spark)
    )


def read_or_empty(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the rows currently in `folder`, creating the folder if it is missing.

    A query plan must not rely on differences between two reads of the same folder: Spark
    treats identical scans as equivalent and may reuse one for both.
    """
    storage.make_folders(spark, folder)
    df = spark.read.load(folder, file_format, schema, **options)
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
    return df.limit(0) if storage.is_empty(spark, folder) else df
