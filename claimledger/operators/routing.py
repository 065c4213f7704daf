"""Move claim PDFs between the raw, review and archive folders.

Spark builds a manifest, the executors transfer the files, and every outcome is appended to a journal.
The journal lets a scheduled run skip completed transfers without querying the file system.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    lit,
    replace,
    sha2,
    struct,
)

from claimledger.functions.text import base_name, format_template
from claimledger.operators.gold import read_gold
from claimledger.profiles import FLAGGED
from claimledger.scale.keyed import get_first_per_key
from claimledger.scale.tasks import repartition_across_slots, map_rows
from claimledger.sources import files, storage
from claimledger.sources.documents import find_common_folder, read_folder
from claimledger.sources.tables import read_or_empty
from claimledger.workspace import Workspace

# File name prefixes for the review and archive folders.
REVIEW_PREFIX = "DUPLICATE_"
ARCHIVE_PREFIX = "OVERRIDE_"

_RESULT_SCHEMA = "outcome string, content_sha256 string, error string"
_JOURNAL_SCHEMA = (
    f"src string, dst string, {_RESULT_SCHEMA}, run_id string, run_time timestamp"
)
_OUTPUT_COLUMNS = ("src", "dst", "outcome", "content_sha256", "error")


def transfer_files(
    manifest: DataFrame,
    source_folder: str,
    target_folder: str,
    journal_path: str,
    order: Sequence[str] = (),
    keep_source: bool = False,
) -> DataFrame:
    """Move or copy each `src` in `manifest` to its `dst`, and return one outcome per pair.

    Files are never overwritten: if several share a `dst`, only the first by `order`, then `src`, is transferred.
    Outcomes are `moved` or `copied`, `already_moved` or `already_copied` (completed by a previous run),
    `name_taken`, `missing` and `failed`. `content_sha256` is the checksum of the file at its final location.
    """
    spark = manifest.sparkSession
    key_cols = ["src", "dst"]
    source_uri, target_uri = (
        storage.qualify_path(spark, f) for f in (source_folder, target_folder)
    )
    storage.make_folders(spark, target_uri)
    transfer_fn, success_outcome = (
        (files.copy, "copied") if keep_source else (files.move, "moved")
    )

    def init_task():
        source = files.Folder(source_uri)
        target = files.Folder(target_uri)

        def transfer(src: str, dst: str, is_first: bool | None) -> tuple:
            try:
                if is_first:
                    outcome = transfer_fn(source, src, target, dst)
                else:
                    outcome = "name_taken" if source.has(src) else "missing"
                if outcome == "missing":
                    return outcome, None, None
                return (
                    outcome,
                    (
                        target.sha256(dst)
                        if outcome == success_outcome
                        else source.sha256(src)
                    ),
                    None,
                )
            except (OSError, ValueError) as error:
                return "failed", None, str(error)

        return transfer

    run_id = uuid.uuid4().hex
    is_prior_success = (col("outcome") == success_outcome) & (col("run_id") != run_id)
    completed = read_or_empty(spark, journal_path, _JOURNAL_SCHEMA).filter(
        is_prior_success
    )
    requested = manifest.groupBy(*key_cols).agg(
        F.min(struct(*order, "src")).alias("turn")
    )
    pending = requested.join(completed, key_cols, "left_anti")
    first_per_dst = get_first_per_key(pending, ["dst"], ["turn"]).join(
        completed, "dst", "left_anti"
    )
    transfers = pending.join(
        first_per_dst.select(*key_cols, lit(True).alias("is_first")), key_cols, "left"
    )
    transfers = repartition_across_slots(transfers.select(*key_cols, "is_first"), "src")

    outcomes = map_rows(
        transfers, init_task, transfers.columns, _RESULT_SCHEMA, drop=["is_first"]
    )
    journal_entries = outcomes.withColumns(
        {"run_id": lit(run_id), "run_time": current_timestamp()}
    )
    journal_entries.write.mode("append").parquet(journal_path)

    current = read_or_empty(spark, journal_path, _JOURNAL_SCHEMA).filter(
        col("run_id") == run_id
    )
    prior = completed.join(requested, key_cols, "left_semi").withColumn(
        "outcome", lit(f"already_{success_outcome}")
    )
    return current.select(*_OUTPUT_COLUMNS).unionByName(prior.select(*_OUTPUT_COLUMNS))


def get_duplicate_paths(gold: DataFrame) -> DataFrame:
    """Return the distinct source paths of flagged duplicates, each with its earliest ingestion time."""
    flagged = gold.filter(col("claim_status") == FLAGGED)
    return flagged.groupBy("path").agg(F.min("ingested_time").alias("ingested_time"))


def quarantine(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Move the PDFs of flagged, unreviewed claims from the raw folder to the review folder."""
    gold = read_gold(spark, workspace.gold_table)
    manifest = get_duplicate_paths(
        gold.join(_read_reviewed_ids(spark, workspace), "submission_id", "left_anti")
    ).select(
        col("path").alias("src"),
        concat(lit(REVIEW_PREFIX), base_name("path")).alias("dst"),
        "ingested_time",
    )
    journal_path = _quarantine_journal_path(workspace)
    return transfer_files(
        manifest, workspace.raw, workspace.review, journal_path, ["ingested_time"]
    )


def archive_reviewed_duplicates(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Move the PDFs of reviewed duplicates to the archive from review, or from raw if never quarantined.

    Files are resolved through the quarantine journal, so an unrelated file with the same name is not moved.
    If archive names collide, only the earliest ingested file is moved.
    """
    manifest = _build_archive_manifest(spark, workspace)
    journal_path = _archive_journal_path(workspace)
    common_root = find_common_folder(spark, [workspace.raw, workspace.review])
    return transfer_files(
        manifest,
        common_root,
        workspace.archive,
        journal_path,
        ["ingested_time", "path"],
    )


def locate_files(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """List every file in the raw, review and archive folders, including empty and hidden files.

    Returns each file's current `folder`, `name`, `length` and `content_sha256`, and its original `path`.
    `path` is null for review and archive files with no matching journal entry.
    """

    def list_files(
        label: str, folder: str, source_paths: DataFrame | None = None
    ) -> DataFrame:
        storage.make_folders(spark, folder)
        listing = read_folder(spark, folder).select(
            lit(label).alias("folder"),
            col("path").alias("name"),
            "length",
            sha2("content", 256).alias("content_sha256"),
        )
        if source_paths is None:
            return listing.withColumn("path", col("name"))
        return listing.join(source_paths.toDF("path", "name"), "name", "left")

    quarantined = _read_completed_moves(spark, _quarantine_journal_path(workspace))
    archived = _build_archive_manifest(spark, workspace).join(
        _read_completed_moves(spark, _archive_journal_path(workspace)), ["src", "dst"]
    )
    return (
        list_files("raw", workspace.raw)
        .unionByName(list_files("review", workspace.review, quarantined))
        .unionByName(
            list_files("archive", workspace.archive, archived.select("path", "dst"))
        )
    )


def summarize_folders(inventory: DataFrame) -> DataFrame:
    """Count the files, bytes and files of unknown origin per non-empty folder in the `locate_files` output."""
    untracked_count = count_if(col("path").isNull()).alias("unexplained")
    return inventory.groupBy("folder").agg(
        count("*").alias("files"), F.sum("length").alias("bytes"), untracked_count
    )


def _build_archive_manifest(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Build the manifest of reviewed duplicates, with `src` relative to the common root of raw and review."""
    folders = [workspace.raw, workspace.review]
    common_root = find_common_folder(spark, folders)
    raw, review = (
        lit(f"{storage.qualify_path(spark, folder).removeprefix(common_root)}/")
        for folder in folders
    )
    duplicates = read_gold(spark, workspace.gold_table).filter("is_duplicate")
    reviewed = duplicates.join(
        _read_reviewed_ids(spark, workspace), "submission_id", "left_semi"
    )
    quarantined = _read_completed_moves(
        spark, _quarantine_journal_path(workspace)
    ).toDF("path", "in_review")
    return reviewed.join(quarantined, "path", "left").select(
        "path",
        "ingested_time",
        coalesce(concat(review, "in_review"), concat(raw, "path")).alias("src"),
        concat(lit(ARCHIVE_PREFIX), _archived_name("path")).alias("dst"),
    )


def _read_completed_moves(spark: SparkSession, journal_path: str) -> DataFrame:
    return (
        read_or_empty(spark, journal_path, _JOURNAL_SCHEMA)
        .filter(col("outcome") == "moved")
        .select("src", "dst")
    )


def _read_reviewed_ids(spark: SparkSession, workspace: Workspace) -> DataFrame:
    return read_or_empty(
        spark, workspace.decisions, f"submission_id {workspace.id_type}"
    ).distinct()


def _quarantine_journal_path(workspace: Workspace) -> str:
    return f"{workspace.journals}/quarantine"


def _archive_journal_path(workspace: Workspace) -> str:
    return f"{workspace.journals}/archive"


def _archived_name(path_col: str) -> Column:
    return replace(base_name(path_col), lit(REVIEW_PREFIX), lit(ARCHIVE_PREFIX))


def archive(reviewed: DataFrame, store: str) -> DataFrame:
    """Move the files named by `review_path`, relative to `store`, into the store's archive."""
    storage.make_folders(reviewed.sparkSession, f"{store}/archive")
    archive_name = _archived_name("review_path")
    manifest = reviewed.select(
        col("review_path").alias("src"),
        format_template("archive/{name}", name=archive_name).alias("dst"),
    )
    return transfer_files(manifest, store, store, f"{store}/journals/archive")
