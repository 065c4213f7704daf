"""Streaming claims pipeline: three queries that load the raw folder into Bronze, Silver and Gold.

Each layer is a table that the next reads as a stream, and each query has its own checkpoint, so
they can be stopped, scaled and restarted independently. See `running.create_stream_writer` for `every`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from claimledger.operators.extraction import (
    Decoder,
    extract_text,
    file_submission_columns,
)
from claimledger.operators.fields import build_silver_records
from claimledger.operators.gold import (
    CLAIM_COLUMNS,
    reconcile_with_stored,
    insert_verdicts,
    read_gold,
)
from claimledger.operators.reconcile import adjudicate_flagged_claims
from claimledger.sources import pdf
from claimledger.sources.documents import apply_manifest_metadata
from claimledger.sources.policy_csv import make_policy_reader
from claimledger.streaming.memory import resolve_duplicate_flags, add_first_seen_markers
from claimledger.streaming.running import start_batches, create_stream_writer
from claimledger.streaming.watching import FolderWatcher, stream_packed_files
from claimledger.workspace import Workspace

BRONZE_COLUMNS = ("path", "modification_time", "length", "raw_text", "parse_error")


def create_raw_folder_watcher(
    spark: SparkSession,
    workspace: Workspace,
    files_per_batch: int | None = None,
    manifest: DataFrame | None = None,
) -> FolderWatcher:
    """Create a watcher for the workspace's raw folder. Its file log is stored with the checkpoints."""
    return FolderWatcher(
        spark,
        workspace.raw,
        f"{workspace.checkpoints}/notices",
        files_per_batch,
        manifest,
    )


def start_bronze(
    files: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    manifest: DataFrame | None = None,
    decode: Decoder = pdf.page_texts,
) -> StreamingQuery:
    """Append the text and metadata of each PDF in a stream of files to the Bronze table."""
    bronze = apply_manifest_metadata(
        extract_text(files, decode).select(*BRONZE_COLUMNS), manifest
    )
    writer = create_stream_writer(bronze, f"{workspace.checkpoints}/bronze", every)
    return writer.toTable(
        workspace.bronze_table, format=workspace.table_format, path=workspace.bronze
    )


def start_silver(
    bronze: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Append the parsed fields and content key of each readable row in a Bronze stream to Silver."""
    writer = create_stream_writer(
        build_silver_records(bronze, workspace.profile),
        workspace.checkpoint_of("silver"),
        every,
    )
    return writer.toTable(
        workspace.silver_table, format=workspace.table_format, path=workspace.silver
    )


def start_gold(
    silver: DataFrame,
    get_policies: Callable[[], DataFrame],
    workspace: Workspace,
    every: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Adjudicate each micro-batch of keyed claims against the current policies and append it to Gold.

    The state store covers this query's own batches. Gold is only read for rows that other jobs wrote
    before the query started, or that a failed attempt at its first batch left behind. If there are none,
    Gold is not read again.
    `after_batch` is called after a batch is written to Gold and before it is committed to the checkpoint.
    """
    must_read_gold = True

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal must_read_gold
        spark, flagged_df = batch_df.sparkSession, resolve_duplicate_flags(batch_df)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if must_read_gold:
            is_tracked_in_state = (col("writer") == query_id) & (
                col("run_no") < batch_id
            )
            untracked_df = read_gold(spark, workspace.gold_table).filter(
                ~is_tracked_in_state
            )
            if must_read_gold := not untracked_df.isEmpty():
                flagged_df = reconcile_with_stored(flagged_df, untracked_df)
        verdicts = adjudicate_flagged_claims(
            flagged_df, get_policies(), workspace.profile
        )
        insert_verdicts(verdicts, workspace.gold_table, query_id, batch_id)
        if after_batch:
            after_batch(batch_id)

    claims = add_first_seen_markers(silver.select(*CLAIM_COLUMNS))
    return start_batches(claims, append_batch, workspace.checkpoint_of("gold"), every)


def follow_bronze(
    spark: SparkSession, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Stream the Bronze table into Silver, deriving `submission_id` from file metadata if the column is missing."""
    bronze = spark.readStream.table(workspace.bronze_table)
    if "submission_id" not in bronze.columns:
        bronze = bronze.withColumns(file_submission_columns())
    return start_silver(bronze, workspace, every)


def follow_silver(
    spark: SparkSession, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Stream the Silver table into Gold, using the workspace's policy CSV."""
    claims = spark.readStream.table(workspace.silver_table)
    return start_gold(
        claims, make_policy_reader(spark, workspace.policies), workspace, every
    )


def catch_up(spark: SparkSession, workspace: Workspace) -> None:
    """Process the Bronze backlog into Silver and Gold as a single batch, adjudicated in arrival order."""
    follow_bronze(spark, workspace).awaitTermination()
    follow_silver(spark, workspace).awaitTermination()


def run_claims_stream(
    spark: SparkSession,
    workspace: Workspace,
    every: str | None = None,
    files_per_batch: int | None = None,
    manifest: DataFrame | None = None,
    decode: Decoder = pdf.page_texts,
    packed: bool = False,
) -> list[StreamingQuery]:
    """Set up the workspace and run all three layers, using its policy CSV.

    If `every` is set, return the running queries, including one that polls the raw folder. Otherwise,
    each query processes the available data in turn and all have terminated on return, which suits
    scheduled runs. If `packed`, the raw folder receives Parquet tables that each contain many PDFs.
    """
    workspace = workspace.set_up(spark)
    queries = []

    def launch_bronze() -> StreamingQuery:
        if packed:
            packed_files = stream_packed_files(spark, workspace.raw, files_per_batch)
            return start_bronze(packed_files, workspace, every, manifest, decode)
        watcher = create_raw_folder_watcher(spark, workspace, files_per_batch, manifest)
        if every:
            queries.append(
                watcher.keep_looking(f"{workspace.checkpoints}/listing", every)
            )
        else:
            watcher.look()
        return start_bronze(watcher.stream(), workspace, every, decode=decode)

    launch_silver, launch_gold = (
        partial(fn, spark, workspace, every) for fn in (follow_bronze, follow_silver)
    )
    for launch in (launch_bronze, launch_silver, launch_gold):
        queries.append(launch())
        if every is None:
            queries[-1].awaitTermination()
    return queries
