"""Read folders of files into DataFrames, and write file tables back out as folders.

Both forms have the columns `path`, `modification_time`, `length` and `content`, with `path`
relative to the folder, so every operator accepts either. At scale, pack the files into Parquet to
avoid the small files problem.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    make_valid_utf8,
    struct,
    unix_micros,
)

from claimledger.functions.text import base_name, first_matching_label
from claimledger.scale.tasks import repartition_across_slots, map_rows
from claimledger.sources import storage
from claimledger.sources.files import Folder
from claimledger.sources.listing import list_folder


def _is_hidden() -> Column:
    return base_name("path").startswith("_") | base_name("path").startswith(".")


def skip_reason(files: DataFrame) -> Column:
    """Return the reason ingestion skips a file, or null if accepted. The `content` column is optional."""
    size = length("content") if "content" in files.columns else col("length")
    return first_matching_label(
        {
            "HIDDEN": _is_hidden(),
            "OTHER_ENDING": ~col("path").endswith(".pdf"),
            "EMPTY": size == 0,
        }
    )


def taken(files: DataFrame) -> DataFrame:
    """Return the files accepted for ingestion as claim PDFs."""
    return files.filter(skip_reason(files).isNull())


def read_folder(
    spark: SparkSession, folder: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read all files under `folder`, or only the given `paths`, without filtering by name or size."""
    return fetch_content(list_folder(spark, folder, paths), folder)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV or JSON files, skipping hidden files and decoding `content` as UTF-8."""
    content = make_valid_utf8(col("content").cast("string"))
    files = fetch_content(list_folder(spark, folder).filter(~_is_hidden()), folder)
    return files.select("path", "modification_time", content.alias("content"))


def find_common_folder(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the deepest common parent folder of `paths`."""
    parent_segments = [
        storage.qualify_path(spark, path).split("/")[:-1] for path in paths
    ]
    return "/".join(posixpath.commonprefix(parent_segments)) + "/"


def apply_manifest_metadata(files: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Override columns of `files` with non-null values from a delivery `manifest`, joined on `path`.

    `modification_time` determines which of two duplicates is the original, but object stores set
    it to the upload time and Hadoop truncates it to milliseconds. An upload may also be stored
    under a different name from the sender's original `filename`.
    """
    if manifest is None:
        return files
    override_columns = [
        name for name in manifest.columns if name != "path" and name in files.columns
    ]
    joined = files.join(
        manifest.select("path", struct(*override_columns).alias("_sent")),
        "path",
        "left",
    )
    overrides = {name: coalesce(f"_sent.{name}", name) for name in override_columns}
    return joined.withColumns(overrides).select(*files.columns)


def fetch_content(listing: DataFrame, folder: str) -> DataFrame:
    """Add `content` to a listing of `folder`, with null for files that no longer exist.

    Listing first lets a job filter out already processed files without opening them.
    """
    uri = storage.qualify_path(listing.sparkSession, folder)

    def make_reader():
        source = Folder(uri)
        return lambda path: (source.read(path) if source.has(path) else None,)

    return map_rows(
        repartition_across_slots(listing, "path"),
        make_reader,
        ["path"],
        "content binary",
        batch_rows=32,
    )


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each row of a packed file table to a file under `folder`. Writes run on the executors."""
    uri = storage.qualify_path(files.sparkSession, folder)
    storage.make_folders(files.sparkSession, uri)

    def make_writer():
        target = Folder(uri)

        def write_file(path: str, content: bytes, mtime_micros: int) -> tuple[int]:
            target.write(path, content, mtime_micros)
            return (len(content),)

        return write_file

    rows = files.select(
        "path",
        col("content").cast("binary"),
        unix_micros("modification_time").alias("micros"),
    )
    bytes_written = map_rows(
        rows, make_writer, rows.columns, "bytes bigint", drop=rows.columns
    )
    bytes_written.write.format("noop").mode("append").save()
