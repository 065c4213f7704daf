"""Streaming source for a folder of claim PDFs.

The executors list the folder, and new files are recorded in a Parquet file log. Spark streams that log,
so it tracks one file per folder scan rather than one per claim. Each PDF is then read by the task that
decodes it, so only paths are shuffled.
"""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimledger.schemas import BINARY_FILE_SCHEMA, to_ddl
from claimledger.session import working_tables
from claimledger.sources import storage
from claimledger.sources.documents import apply_manifest_metadata, fetch_content, taken
from claimledger.sources.listing import LISTING_SCHEMA, list_folder
from claimledger.sources.tables import read_or_empty
from claimledger.streaming.running import create_stream_writer


@dataclass(frozen=True)
class FolderWatcher:
    """Discovers PDFs under `folder` and records each path once in the file log at `notices`.

    If `files_per_batch` is set, files are streamed in batches of that size, oldest first. For `manifest`,
    see `documents.apply_manifest_metadata`.
    """

    spark: SparkSession
    folder: str
    notices: str
    files_per_batch: int | None = None
    manifest: DataFrame | None = None

    def look(self) -> None:
        """Scan the folder and atomically record the PDFs added since the last scan."""
        known_files = read_or_empty(
            self.spark, self.notices, LISTING_SCHEMA, recursiveFileLookup="true"
        )
        with working_tables(self.spark) as persist:
            new_files = taken(list_folder(self.spark, self.folder, keep=persist)).join(
                known_files, "path", "left_anti"
            )
            if not new_files.isEmpty():
                log_entry_path = f"{self.notices}/{time.time_ns()}"
                storage.write_if_absent(
                    self.spark,
                    log_entry_path,
                    lambda folder: self._write(new_files, folder),
                )

    def keep_looking(self, checkpoint: str, every: str) -> StreamingQuery:
        """Poll the folder at interval `every`, using a query that can be stopped and monitored like any other."""
        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return (
            create_stream_writer(rate_stream, checkpoint, every)
            .foreachBatch(lambda batch_df, batch_id: self.look())
            .start()
        )

    def stream(self) -> DataFrame:
        """Return a stream of the recorded files with their `content`."""
        storage.make_folders(self.spark, self.notices)
        reader = self.spark.readStream.schema(LISTING_SCHEMA).options(
            **_file_stream_options(self.files_per_batch and 1)
        )
        return fetch_content(reader.parquet(self.notices), self.folder)

    def _write(self, new_files: DataFrame, folder: str) -> None:
        new_files = apply_manifest_metadata(new_files, self.manifest)
        if not self.files_per_batch:
            new_files.write.parquet(folder)
            return
        sorted_writer = new_files.orderBy("modification_time", "path").write
        sorted_writer.option("maxRecordsPerFile", self.files_per_batch).parquet(folder)
        storage.set_sequential_mtimes(self.spark, folder)


def stream_packed_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream PDFs packed into Parquet files in `folder`, processing each file once, oldest first."""
    return (
        spark.readStream.schema(to_ddl(BINARY_FILE_SCHEMA))
        .options(**_file_stream_options(files_per_batch))
        .parquet(folder)
    )


def _file_stream_options(files_per_batch: int | None) -> dict:
    # By default Spark ignores files over a week older than the newest, but claims can arrive arbitrarily late.
    options = {
        "pathGlobFilter": "*.parquet",
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return (
        {**options, "maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else options
    )
