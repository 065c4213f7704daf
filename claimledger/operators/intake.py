"""On-demand ingestion for the claims desk: process PDFs through all three layers and return a receipt for each.

New records are stored as JSON Lines, because one file per record does not scale. Each record still has
a logical file name, and legacy single-record files can coexist in the same store. `read_record_files`
provides a unified view of both formats for dashboards, lineage, overrides and archiving.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    regexp_extract,
)

from claimledger.functions.text import base_name, format_template
from claimledger.functions.times import add_micros, utc_stamp
from claimledger.operators.extraction import (
    Decoder,
    extract_text,
    file_submission_columns,
)
from claimledger.operators.fields import parse_claims, readable
from claimledger.operators.gold import filter_new_submissions
from claimledger.operators.layer_index import refresh_layer_index
from claimledger.operators.reconcile import adjudicate_claims
from claimledger.operators.record_store import FILE_PREFIXES, review_path
from claimledger.operators.routing import transfer_files
from claimledger.profiles import LENIENT
from claimledger.scale.keyed import skew_safe_join
from claimledger.scale.ordered import number_rows
from claimledger.schemas import (
    ARRIVAL_ORDER,
    BRONZE_RECORD_SCHEMA,
    GOLD_RECORD_SCHEMA,
    SILVER_RECORD_SCHEMA,
)
from claimledger.session import materialize, pin_as_table
from claimledger.sources import documents, pdf, storage
from claimledger.sources.json_records import PART_FILE_GLOB, append_json
from claimledger.sources.listing import list_folder
from claimledger.sources.tables import read_or_empty

FAILURE_PREFIX = "Bronze layer extraction failed: "

_IDENTITY_SCHEMA = {"stamp": "string", "submission_id": "string", "path": "string"}
LAYER_SCHEMAS = {
    "bronze": {**_IDENTITY_SCHEMA, **BRONZE_RECORD_SCHEMA},
    "silver": {**_IDENTITY_SCHEMA, **SILVER_RECORD_SCHEMA, "is_duplicate": "boolean"},
    "gold": {**_IDENTITY_SCHEMA, **GOLD_RECORD_SCHEMA, "reason_code": "string"},
}


def record_name(layer: str) -> Column:
    """Return a record's logical file name in `layer`, derived from its `stamp`."""
    return format_template(FILE_PREFIXES[layer] + "{stamp}.json")


def record_path(layer: str) -> Column:
    """Return `record_name` prefixed with the layer's folder."""
    return concat(lit(f"{layer}/"), record_name(layer)).alias("path")


def with_sources(verdicts: DataFrame) -> DataFrame:
    """Add lineage columns and the quarantine flag to `verdicts`, which must have `stamp` and `filename`."""
    return verdicts.withColumns(
        {
            "bronze_source_file": record_name("bronze"),
            "silver_source_file": record_name("silver"),
            "original_pdf_source": col("filename"),
            "is_quarantined": col("is_duplicate"),
        }
    )


def read_record_files(spark: SparkSession, store: str) -> DataFrame:
    """Read all records in `store` as the (`path`, `content`) DataFrame that `record_store` expects."""
    parts = [
        read(spark, store, layer)
        for layer in LAYER_SCHEMAS
        for read in (_read_jsonl_records, _read_single_record_files)
    ]
    return reduce(lambda acc, df: acc.unionByName(df), parts)


def _read_jsonl_records(spark: SparkSession, store: str, layer: str) -> DataFrame:
    lines = read_or_empty(
        spark,
        f"{store}/{layer}",
        "content string",
        "text",
        pathGlobFilter=PART_FILE_GLOB,
    )
    timestamped = lines.withColumn(
        "stamp", regexp_extract("content", r'\A\{"stamp":"([\d_]+)"', 1)
    )
    return timestamped.select(record_path(layer), "content")


def _read_single_record_files(spark: SparkSession, store: str, layer: str) -> DataFrame:
    options = {"wholetext": "true", "pathGlobFilter": f"{FILE_PREFIXES[layer]}*.json"}
    files = read_or_empty(
        spark, f"{store}/{layer}", "content string", "text", **options
    )
    return files.select(
        concat(lit(f"{layer}/"), "_metadata.file_name").alias("path"), "content"
    )


def process_claims(
    spark: SparkSession,
    source: str | Sequence[str],
    policies: DataFrame,
    store: str,
    manifest: DataFrame | None = None,
    decode: Decoder = pdf.page_texts,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Adjudicate a folder or list of claim PDFs with the lenient profile and return the receipts.

    Records are appended to the JSON layers under `store`, and duplicates are copied to its review
    folder. Files already in Gold are not reopened but still get a receipt, so an interrupted run
    can be completed by rerunning it. State from earlier runs is read only via `refresh_layer_index`.

    A `source` list may contain glob patterns. For `manifest`, see `documents.apply_manifest_metadata`. To skip
    listing the folder, pass an `inventory` of `path`, `modification_time` and `length`, as object stores provide.
    """
    if storage.exists(spark, f"{store}/bronze/_spark_metadata"):
        raise ValueError(
            f"{store} belongs to the streaming job; give the desk a folder of its own"
        )
    paths = (
        None
        if isinstance(source, str)
        else [p for pattern in source for p in storage.expand_glob(spark, pattern)]
    )
    folder = source if paths is None else documents.find_common_folder(spark, paths)
    if inventory is None:
        inventory = list_folder(spark, folder, paths)
    claim_files = documents.taken(inventory).withColumn("filename", base_name("path"))
    submission_cols = file_submission_columns(
        storage.qualify_path(spark, folder).rstrip("/") + "/"
    )
    listing = pin_as_table(
        documents.apply_manifest_metadata(claim_files, manifest).withColumns(
            submission_cols
        )
    )

    def join_listing(entries: DataFrame) -> DataFrame:
        return entries.join(listing.select("submission_id", "path"), "submission_id")

    stored = refresh_layer_index(spark, store)
    unprocessed = listing.join(
        join_listing(stored["gold"]), "submission_id", "left_anti"
    )
    timestamped = _assign_timestamps(unprocessed, join_listing(stored["bronze"]))
    extracted = pin_as_table(
        extract_text(documents.fetch_content(timestamped, folder), decode)
    )
    storage.make_folders(spark, f"{store}/review")
    if not readable(extracted).isEmpty():
        _append_records(readable(extracted), policies, store, stored)
        stored = refresh_layer_index(spark, store)

    gold = materialize(join_listing(stored["gold"]))
    transfers = gold.filter("is_quarantined").select(
        col("path").alias("src"), review_path(col("stamp")).alias("dst")
    )
    transfer_files(
        transfers, folder, store, f"{store}/journals/review", keep_source=True
    )
    return _build_receipts(gold, extracted)


def _assign_timestamps(listing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Assign each file a unique microsecond `stamp` starting from now, reusing any assigned by a failed run."""
    numbered = number_rows(listing, ARRIVAL_ORDER, "turn")
    new_stamp = utc_stamp(add_micros(current_timestamp(), col("turn")))
    joined = numbered.join(
        bronze.select("submission_id", "stamp"), "submission_id", "left"
    )
    return joined.withColumn("stamp", coalesce("stamp", new_stamp)).drop("turn")


def _append_records(
    bronze: DataFrame, policies: DataFrame, store: str, stored: dict[str, DataFrame]
) -> None:
    # After a crash between layer writes, Silver may already contain these claims or their duplicates.
    # Exclude both from history, or a claim would be flagged as its own duplicate.
    other_claims = skew_safe_join(
        stored["silver"], bronze.select("submission_id"), ["submission_id"], "left_anti"
    )
    history = other_claims.filter(~col("is_duplicate").eqNullSafe(True)).select(
        "surrogate_key"
    )

    claims = materialize(parse_claims(bronze, LENIENT).drop("raw_text"))
    verdicts = materialize(
        with_sources(adjudicate_claims(claims, policies, LENIENT, history))
    )
    for layer, rows in {"bronze": bronze, "silver": verdicts, "gold": verdicts}.items():
        append_json(
            filter_new_submissions(rows.select(*LAYER_SCHEMAS[layer]), stored[layer]),
            f"{store}/{layer}",
        )


def _build_receipts(gold: DataFrame, extracted: DataFrame) -> DataFrame:
    successes = gold.select(
        "path",
        lit(True).alias("success"),
        lit(None).cast("string").alias("error"),
        *[record_name(layer).alias(f"{layer}_file") for layer in LAYER_SCHEMAS],
        "claim_status",
        "rejection_reason",
        col("is_quarantined").alias("is_duplicate"),
        "surrogate_key",
    )
    failures = extracted.filter(col("parse_error").isNotNull()).select(
        "path",
        lit(False).alias("success"),
        format_template(FAILURE_PREFIX + "{parse_error}").alias("error"),
    )
    return successes.unionByName(failures, allowMissingColumns=True)
