"""A narrow, incremental Parquet index of the claims desk's JSON layers, so each run parses only new files.

The JSON remains the source of truth. Each entry records its source file's name, size and modification time,
so the index self-heals after a crash or after files are modified or lost, and is safe to delete at any time.
"""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, substring_index, unix_millis, when

from claimledger.operators.record_store import FILE_PREFIXES
from claimledger.scale.keyed import skew_safe_join
from claimledger.schemas import to_ddl
from claimledger.sources import storage
from claimledger.sources.json_records import PART_FILE_GLOB, parse_records
from claimledger.sources.tables import read_or_empty

# Fields needed to identify a submission, detect its duplicates and rebuild its receipt.
INDEXED_FIELDS = {
    "submission_id": "string",
    "stamp": "string",
    "surrogate_key": "string",
    "is_duplicate": "boolean",
    "is_quarantined": "boolean",
    "claim_status": "string",
    "rejection_reason": "string",
    "original_pdf_source": "string",
}

_ENTRY_SCHEMA = to_ddl({"file": "string", "is_complete": "boolean", **INDEXED_FIELDS})
_LEGACY_SILVER_GLOB = f"{FILE_PREFIXES['silver']}*.json"


def refresh_layer_index(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """Refresh the index of `store` and return the `INDEXED_FIELDS` of each layer's records.

    Silver includes legacy single-record files, since their keys are part of the deduplication history.
    """
    folders = [f"{store}/{layer}" for layer in FILE_PREFIXES]
    index_path = f"{store}/index"
    storage.make_folders(spark, *folders)

    def read_index() -> DataFrame:
        return read_or_empty(
            spark, index_path, _ENTRY_SCHEMA, recursiveFileLookup="true"
        )

    entries = read_index().limit(0)
    if not all(storage.is_empty(spark, folder) for folder in folders):
        file_glob = f"{{{PART_FILE_GLOB},{_LEGACY_SILVER_GLOB}}}"
        files = spark.read.load(folders, "binaryFile", pathGlobFilter=file_glob).select(
            _file(), "path"
        )
        new_files = files.join(
            read_index().select("file").distinct(), "file", "left_anti"
        )
        for raw_records in _read_record_contents(new_files, store):
            new_entries = parse_records(raw_records, INDEXED_FIELDS)
            storage.write_if_absent(
                spark, f"{index_path}/{uuid.uuid4().hex}", new_entries.write.parquet
            )
        entries = skew_safe_join(
            read_index().filter("is_complete"),
            files.select("file"),
            ["file"],
            "left_semi",
        )
    return {
        layer: entries.filter(col("file").startswith(layer)).select(*INDEXED_FIELDS)
        for layer in FILE_PREFIXES
    }


def _file() -> Column:
    """Return a fingerprint of the row's source file: its layer, name, size and modification time."""
    path = substring_index("_metadata.file_path", "/", -2)
    mtime_col = "_metadata.file_modification_time"
    return concat_ws(" ", path, "_metadata.file_size", unix_millis(mtime_col)).alias(
        "file"
    )


def _read_record_contents(files: DataFrame, store: str) -> Iterator[DataFrame]:
    """Yield a DataFrame of records (`file`, `content`) for each file format present in `files`."""
    reader = files.sparkSession.read
    columns = (_file(), col("value").alias("content"))
    # The collect stays small: each task writes one JSON Lines file, and all legacy files collapse to one null.
    is_jsonl = ~col("file").startswith(f"silver/{FILE_PREFIXES['silver']}")
    paths = {
        path
        for (path,) in files.select(when(is_jsonl, col("path"))).distinct().collect()
    }
    if paths - {None}:
        yield reader.text(sorted(paths - {None})).select(*columns)
    if None in paths:
        legacy_records = reader.text(
            f"{store}/silver", wholetext=True, pathGlobFilter=_LEGACY_SILVER_GLOB
        )
        yield legacy_records.select(*columns).join(files, "file", "left_semi")
