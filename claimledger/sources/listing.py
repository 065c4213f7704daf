"""Distributed file listing on the executors.

Claim files can have arbitrary names, so Spark's built-in listing is unsuitable: it runs through a single
process, skips empty files and everything under names starting with '_' or '.', and cannot open names with ':'.
"""

import posixpath
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from claimledger.scale.tasks import repartition_across_slots
from claimledger.session import Pin, pin_as_table
from claimledger.sources import storage
from claimledger.sources.files import Folder

# After listing this many entries, a task defers its unvisited subfolders to the next pass.
ENTRIES_PER_TASK = 20_000

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modification_time": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
LISTING_SCHEMA = from_arrow_schema(_LISTING_ARROW_SCHEMA)


def list_folder(
    spark: SparkSession,
    folder: str,
    only: Sequence[str] | None = None,
    keep: Pin = pin_as_table,
) -> DataFrame:
    """List the `path`, `modification_time` and `length` of every file under `folder`, or its paths in `only`.

    No files are opened, and a missing path raises `FileNotFoundError`. `keep` materializes the listing.
    """
    root = storage.qualify_path(spark, folder).rstrip("/") + "/"
    start_paths = [folder] if only is None else only
    if missing_paths := [
        path for path in start_paths if not storage.exists(spark, path)
    ]:
        raise FileNotFoundError(missing_paths[0])
    relative_paths = sorted(
        {storage.qualify_path(spark, path)[len(root) :] for path in start_paths}
    )
    pending_df = spark.createDataFrame(
        pa.table({"path": pa.array(relative_paths, pa.string())})
    )
    walk = partial(_walk, root=root, budget=ENTRIES_PER_TASK)
    file_dfs = []
    while True:
        entries_df = keep(pending_df.mapInArrow(walk, LISTING_SCHEMA))
        file_dfs.append(entries_df.where("length IS NOT NULL"))
        unvisited_df = entries_df.where("length IS NULL").select("path")
        if unvisited_df.isEmpty():
            return reduce(DataFrame.union, file_dfs)
        pending_df = repartition_across_slots(unvisited_df, "path")


def _walk(
    batches: Iterator[pa.RecordBatch], root: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield the files at or under the input paths, then any unvisited subfolders with a null length."""
    folder = Folder(root)
    prefix_len = len(posixpath.join(folder.root, ""))
    input_paths = deque(path for batch in batches for path in batch["path"].to_pylist())
    subfolders: deque[str] = deque()
    while input_paths or (subfolders and budget > 0):
        entries = folder.entries((input_paths or subfolders).popleft())
        budget -= len(entries)
        subfolders += (
            entry.path[prefix_len:]
            for entry in entries
            if entry.type == fs.FileType.Directory
        )
        files = [entry for entry in entries if entry.is_file]
        paths = [_decode_path(file)[prefix_len:] for file in files]
        micros = [file.mtime_ns // 1000 for file in files]
        yield pa.record_batch(
            [paths, micros, [file.size for file in files]], _LISTING_ARROW_SCHEMA
        )
    yield pa.RecordBatch.from_pylist(
        [{"path": path} for path in subfolders], _LISTING_ARROW_SCHEMA
    )


def _decode_path(file: fs.FileInfo) -> str:
    """Replace invalid UTF-8 in the path with U+FFFD, so the file is reported missing without blocking others."""
    try:
        return file.path
    except UnicodeDecodeError as error:
        return error.object.decode(errors="replace")
