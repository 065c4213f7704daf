"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimledger.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Beyond 2,000 partitions Spark only records the average size of shuffle blocks, unless this is set.
_SKEWED_BLOCKS_SETTING = "spark.shuffle.accurateBlockSkewedFactor"
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

type Pin = Callable[[DataFrame], DataFrame]

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _SKEWED_BLOCKS_SETTING: "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("claimledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    original_settings = spark.conf.getAll
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            if key in original_settings:
                spark.conf.set(key, original_settings[key])
            else:
                spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost Spark cannot estimate from data size."""
    cores = spark.sparkContext.defaultParallelism
    # With dynamic allocation, a cluster reports few cores until enough tasks are submitted.
    return cores if is_local(spark) else max(4 * cores, 200)


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether the session's settings let adaptive query execution detect join skew."""
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(spark.conf.get(flag).lower() != "true" for flag in required_flags):
        return False
    if shuffle_partitions(spark) <= 2000:
        return True
    return float(spark.sparkContext.getConf().get(_SKEWED_BLOCKS_SETTING, "-1")) > 0


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder for intermediate results, which all executors must share.

    It must be configured on a cluster; local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="claimledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new folder under the shared folder."""
    return storage.qualify_path(
        spark, f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so that executor loss cannot change the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, enabling column pruning and accurate planner size estimates."""
    spark = rows.sparkSession
    return _write_and_reload(spark, rows, scratch_folder(spark, "table"))


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `pin_as_table`, and delete the table on exit.

    The table is read back with `spark`, regardless of which session created `rows`.
    """
    with storage.temporary_folder(spark, shared_folder(spark)) as folder:
        yield _write_and_reload(spark, rows, f"{folder}/rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Pin]:
    """Yield a function like `pin_as_table` for a job's intermediate tables, which are deleted on exit.

    Shuffle files are cleaned up as soon as each table is written, since it no longer needs them.
    """
    with storage.temporary_folder(spark, shared_folder(spark)) as folder:

        def materialize_table(rows: DataFrame) -> DataFrame:
            with overriding(spark, _SHUFFLE_CLEANUP_CONFIG):
                return _write_and_reload(spark, rows, f"{folder}/{uuid.uuid4().hex}")

        yield materialize_table


def _write_and_reload(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
