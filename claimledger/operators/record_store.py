"""The claims desk's legacy record store, with one JSON file per submission per layer.

Functions take the store as a DataFrame of `path` and `content`, either packed or loaded with
`documents.read_text_folder`. Layers are filtered by path before any JSON is parsed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

from claimledger.functions.text import (
    base_name,
    format_template,
    first_matching_label,
    fill_null,
)
from claimledger.operators.fields import with_content_key
from claimledger.operators.gold import (
    insert_verdicts,
    filter_new_submissions,
    read_gold,
)
from claimledger.operators.reconcile import get_rejection_conditions
from claimledger.operators.routing import REVIEW_PREFIX
from claimledger.profiles import REJECTED, STRICT
from claimledger.scale.keyed import skew_safe_join
from claimledger.schemas import (
    BRONZE_RECORD_SCHEMA,
    GOLD_RECORD_SCHEMA,
    OVERRIDE_SCHEMA,
    SILVER_RECORD_SCHEMA,
)
from claimledger.session import pin_as_table
from claimledger.sources import storage
from claimledger.sources.json_records import parse_records

# File name prefix per layer. A submission's three files share the stamp that follows the prefix.
FILE_PREFIXES = {
    "bronze": "claim_raw_",
    "silver": "claim_clean_",
    "gold": "claim_report_",
}

FIELDS = {
    "bronze": BRONZE_RECORD_SCHEMA,
    "silver": SILVER_RECORD_SCHEMA,
    "gold": {**GOLD_RECORD_SCHEMA, **OVERRIDE_SCHEMA},
}
_MINIMAL_FIELDS: Mapping[str, str] = {"surrogate_key": "string"}


def filter_layer_files(files: DataFrame, layer: str) -> DataFrame:
    path = col("path")
    return files.filter(path.startswith(f"{layer}/") & path.endswith(".json")).select(
        path, "content"
    )


def records(files: DataFrame, layer: str, *fields: str) -> DataFrame:
    """Return a layer's readable records with `path` and the given fields (default: all schema fields)."""
    return _parse_json_objects(filter_layer_files(files, layer), layer, *fields)


def _parse_json_objects(files: DataFrame, layer: str, *fields: str) -> DataFrame:
    """Parse a layer like `records`, without filtering on file extension."""
    schema = {name: FIELDS[layer][name] for name in fields or FIELDS[layer]}
    layer_files = files.filter(col("path").startswith(f"{layer}/")).select(
        "path", "content"
    )
    return parse_records(layer_files, schema).filter("is_complete").drop("is_complete")


def find_unreadable_files(files: DataFrame, layer: str) -> DataFrame:
    """Return the paths in a layer that `records` skips as unparseable."""
    parsed = parse_records(filter_layer_files(files, layer), _MINIMAL_FIELDS)
    return parsed.filter(~col("is_complete")).select("path")


def upsert_files(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `files` with `updates` upserted by path."""
    unchanged = files.join(updates, "path", "left_anti")
    return unchanged.select("path", "content").union(updates.select("path", "content"))


def extract_file_stamp() -> Column:
    """Extract the stamp from `path`, or return '' if it matches no layer's naming convention."""
    prefix_pattern = "|".join(
        f"{layer}/{prefix}" for layer, prefix in FILE_PREFIXES.items()
    )
    return regexp_extract("path", rf"\A(?:{prefix_pattern})([0-9_]+)\.json\z", 1)


def is_pending_review() -> Column:
    """Return whether a stored verdict is a duplicate awaiting an auditor decision. Never null."""
    return fill_null(col("claim_status").contains("DUPLICATE"), False)


def latest_first_order() -> list[Column]:
    """Return the sort order for listing processed claims, most recent first."""
    return [desc_nulls_last("processed_time"), desc("path")]


def extract_gold_stamp(path_column: str = "path") -> Column:
    """Extract the stamp from a Gold record's path."""
    return regexp_replace(
        base_name(path_column), rf"\A{FILE_PREFIXES['gold']}|\.json\z", ""
    )


def review_path(stamp: Column) -> Column:
    """Build the review folder path for a flagged Gold record's PDF."""
    source = fill_null("original_pdf_source", "")
    return format_template(
        "review/" + REVIEW_PREFIX + "{stamp}_{source}", stamp=stamp, source=source
    )


def _get_lineage_paths(files: DataFrame) -> DataFrame:
    """Return each Gold record with its expected Silver, Bronze and source file paths."""
    bronze_name = replace(
        "silver_source_file", lit(FILE_PREFIXES["silver"]), lit(FILE_PREFIXES["bronze"])
    )
    gold_columns = ("surrogate_key", "claim_status")
    return records(
        files, "gold", *gold_columns, "silver_source_file", "original_pdf_source"
    ).select(
        col("path").alias("gold_path"),
        *gold_columns,
        format_template("silver/{silver_source_file}").alias("silver_path"),
        format_template("bronze/{name}", name=bronze_name).alias("bronze_path"),
        format_template("raw/{original_pdf_source}").alias("source_path"),
    )


def trace_lineage(files: DataFrame) -> DataFrame:
    """Return each Gold record with its Silver record, Bronze text and source file path."""
    gold = _get_lineage_paths(files)
    silver = _parse_json_objects(
        files, "silver", "surrogate_key", "ingested_time"
    ).selectExpr(
        "path AS silver_path",
        "true AS has_silver",
        "surrogate_key AS silver_key",
        "ingested_time",
    )
    bronze = _parse_json_objects(files, "bronze", "raw_text").selectExpr(
        "path AS bronze_path", "true AS has_bronze", "raw_text"
    )
    lineage = skew_safe_join(
        skew_safe_join(gold, silver, ["silver_path"]), bronze, ["bronze_path"]
    )
    flag_columns = ["has_silver", "has_bronze"]
    return lineage.fillna(False, flag_columns).select(
        *gold.columns, *flag_columns, "silver_key", "ingested_time", "raw_text"
    )


def trace_claim(files: DataFrame, stamp_or_key: str) -> DataFrame:
    """Run `trace_lineage` for one stamp or content key, adding the raw record from each layer.

    Only files that could belong to the claim are parsed or joined.
    """
    is_candidate = col("path").contains(stamp_or_key) | col("content").contains(
        stamp_or_key
    )
    candidates = pin_as_table(filter_layer_files(files, "gold").filter(is_candidate))
    is_match = (col("surrogate_key") == stamp_or_key) | (
        extract_gold_stamp("gold_path") == stamp_or_key
    )
    paths = explode(array(*[f"{layer}_path" for layer in FILE_PREFIXES])).alias("path")
    claim_paths = pin_as_table(
        _get_lineage_paths(candidates).filter(is_match).select(paths)
    )
    claim_files = pin_as_table(
        files.join(claim_paths, "path", "left_semi").select("path", "content")
    )
    lineage = trace_lineage(claim_files)
    for layer in FILE_PREFIXES:
        lineage = skew_safe_join(
            lineage,
            claim_files.toDF(f"{layer}_path", f"{layer}_record"),
            [f"{layer}_path"],
        )
    return lineage


def dossier(files: DataFrame, gold_path: str | None = None) -> DataFrame:
    """Return one row per layer for the claim at `gold_path` (default: the latest Gold record).

    `state` is ok, corrupt or missing, and `record` holds the file content when it is ok. The result is empty
    if there is no readable Gold record. Files are selected by exact path, with the filter pushed down to the scan.
    """
    if gold_path is None:
        latest = (
            records(files, "gold", "processed_time")
            .orderBy(*latest_first_order())
            .first()
        )
        gold_path = latest.path if latest else ""
    claim = _get_lineage_paths(files.filter(col("path") == gold_path))
    layers = [
        struct(lit(layer).alias("layer"), col(f"{layer}_path").alias("path"))
        for layer in FILE_PREFIXES
    ]
    claim_paths = claim.select(inline(array(*layers)), "surrogate_key", "source_path")
    claim_files = files.filter(
        col("path").isin(
            [row.path for row in claim_paths.take(len(layers)) if row.path]
        )
    )
    parsed = parse_records(
        claim_files.select("path", "content", col("content").alias("record")),
        _MINIMAL_FIELDS,
    )
    is_complete = col("is_complete")
    return claim_paths.join(parsed.drop("surrogate_key"), "path", "left").select(
        "layer",
        "path",
        first_matching_label(
            {"ok": is_complete, "corrupt": ~is_complete}, otherwise="missing"
        ).alias("state"),
        when(is_complete, col("record")).alias("record"),
        "surrogate_key",
        "source_path",
    )


def audit_layers(files: DataFrame) -> DataFrame:
    """Return submissions with a missing or corrupt file, and the layer to rebuild each from."""
    layer_column = substring_index("path", "/", 1).alias("layer")
    stamped_files = files.select(
        extract_file_stamp().alias("stamp"), layer_column, "content"
    ).filter(col("stamp") != "")

    def aggregate_state(layer: str) -> Column:
        is_complete = F.max(when(col("layer") == layer, col("is_complete")))
        return first_matching_label(
            {"ok": is_complete, "corrupt": ~is_complete}, "missing"
        ).alias(f"{layer}_state")

    states = (
        parse_records(stamped_files, _MINIMAL_FIELDS)
        .groupBy("stamp")
        .agg(*map(aggregate_state, FILE_PREFIXES))
    )
    rebuild_conditions = {
        upstream: col(f"{layer}_state") != "ok"
        for upstream, layer in zip(("source", "bronze", "silver"), FILE_PREFIXES)
    }
    return states.withColumn(
        "rebuild_from", first_matching_label(rebuild_conditions)
    ).dropna(subset="rebuild_from")


def reconcile_review_folder(files: DataFrame, review_files: DataFrame) -> DataFrame:
    """Reconcile records pending review with the review folder, returning a `finding` per record or file."""
    gold_files = files.filter(col("path").startswith(f"gold/{FILE_PREFIXES['gold']}"))
    expected = records(
        gold_files, "gold", "claim_status", "original_pdf_source"
    ).select(
        review_path(extract_gold_stamp()).alias("review_path"),
        col("path").alias("gold_path"),
        is_pending_review().alias("is_open"),
    )
    actual = review_files.select(
        col("path").alias("review_path"), lit(True).alias("has_file")
    )
    is_open = col("is_open")
    has_file = col("has_file")
    findings = {
        "NO_RECORD": col("gold_path").isNull(),
        "OK": is_open & has_file,
        "FILE_MISSING": is_open,
        "FILE_LEFT_BEHIND": has_file,
    }
    return (
        expected.join(actual, "review_path", "full")
        .select(
            "review_path", "gold_path", first_matching_label(findings).alias("finding")
        )
        .dropna(subset="finding")
    )


def to_strict_verdicts(gold_records: DataFrame) -> DataFrame:
    """Convert Gold records to strict Gold rows with new keys and detailed statuses, without re-adjudicating."""
    is_override = fill_null("is_override", False)
    status_conditions = {
        STRICT.outcomes[code].status: condition
        for code, condition in get_rejection_conditions().items()
    }
    detailed_status = when(
        (col("claim_status") == REJECTED) & ~is_override,
        first_matching_label(status_conditions),
    )
    return with_content_key(
        gold_records.withColumnRenamed("surrogate_key", "old_key")
    ).withColumns(
        {
            "submission_id": col("path"),
            "ingested_time": col("processed_time"),
            "claim_status": coalesce(detailed_status, "claim_status"),
            "reason_code": lit(None).cast("string"),
            "is_duplicate": is_override | fill_null("is_quarantined", False),
            "is_override": is_override,
        }
    )


def migrate(files: DataFrame, gold_table: str, report_folder: str) -> DataFrame:
    """Append Gold records not yet in `gold_table` and return all of its migrated rows.

    Two tables are written to `report_folder`: `unreadable` lists files that could not be migrated,
    and `crosswalk` preserves the legacy key and override fields, which Gold has no columns for.
    """
    spark = files.sparkSession
    verdicts = pin_as_table(to_strict_verdicts(records(files, "gold")))
    crosswalk = verdicts.select("submission_id", "old_key", *OVERRIDE_SCHEMA)
    storage.replace(spark, f"{report_folder}/crosswalk", crosswalk.write.parquet)
    storage.replace(
        spark,
        f"{report_folder}/unreadable",
        find_unreadable_files(files, "gold").write.parquet,
    )

    insert_verdicts(
        filter_new_submissions(verdicts, read_gold(spark, gold_table)),
        gold_table,
        "migration",
        run_no=0,
    )
    return read_gold(spark, gold_table).join(crosswalk, "submission_id")
