"""Rebuild missing and corrupt records in the legacy record store from their upstream layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from claimledger.operators.fields import parse_claims, with_content_key
from claimledger.operators.intake import record_name, record_path, with_sources
from claimledger.operators.reconcile import adjudicate_claims
from claimledger.operators.record_store import extract_file_stamp, records
from claimledger.profiles import LENIENT
from claimledger.schemas import (
    CLAIM_FIELDS_SCHEMA,
    GOLD_RECORD_SCHEMA,
    SILVER_RECORD_SCHEMA,
)
from claimledger.session import pin_as_table
from claimledger.sources import storage
from claimledger.sources.json_records import to_json_object

_CLAIM_COLUMNS = (
    "stamp",
    "ingested_time",
    *CLAIM_FIELDS_SCHEMA,
    "surrogate_key",
    "has_key",
)


def rebuild_records(files: DataFrame, policies: DataFrame, folder: str) -> DataFrame:
    """Rebuild all recoverable records and write them to `folder` as a table of `path` and `content`.

    Silver is reparsed from Bronze. Gold is re-adjudicated in stamp order against the current
    `policies`; any override lost with a Gold record must be reapplied. Each new record is flagged
    `is_rebuilt`. Merge the result into the store with `record_store.upsert_files`.
    """
    intact_silver = pin_as_table(
        with_content_key(_parse_stamped_records(files, "silver"), LENIENT).select(
            *_CLAIM_COLUMNS
        )
    )
    unmatched_bronze = _parse_stamped_records(files, "bronze").join(
        intact_silver, "stamp", "left_anti"
    )
    reparsed = pin_as_table(
        parse_claims(unmatched_bronze, LENIENT).select(*_CLAIM_COLUMNS)
    )

    # Claims that exist only in Gold are not rebuilt, but are included so later copies are flagged as duplicates.
    claims = intact_silver.unionByName(reparsed)
    gold_keys = pin_as_table(_get_intact_gold_keys(files))
    claims = claims.unionByName(
        gold_keys.join(claims, "stamp", "left_anti"), allowMissingColumns=True
    )

    stamp_order_columns = {
        "submission_id": col("stamp"),
        "ingested_time": lit(None).cast("timestamp"),
    }
    rebuilt_verdicts = (
        adjudicate_claims(claims.withColumns(stamp_order_columns), policies, LENIENT)
        .join(gold_keys.select("stamp"), "stamp", "left_anti")
        .join(_parse_stamped_records(files, "bronze", "filename"), "stamp", "left")
    )
    silver = reparsed.withColumn("bronze_source_file", record_name("bronze"))
    rebuilt = _serialize_records(silver, "silver", *SILVER_RECORD_SCHEMA).union(
        _serialize_records(with_sources(rebuilt_verdicts), "gold", *GOLD_RECORD_SCHEMA)
    )
    storage.replace(files.sparkSession, folder, rebuilt.write.parquet)
    return files.sparkSession.read.schema(rebuilt.schema).parquet(folder)


def _get_intact_gold_keys(files: DataFrame) -> DataFrame:
    """Return each intact Gold record's key, derived from its fields or falling back to the stored key."""
    gold = _parse_stamped_records(files, "gold", "surrogate_key", *CLAIM_FIELDS_SCHEMA)
    keyed = with_content_key(
        gold.withColumnRenamed("surrogate_key", "stated_key"), LENIENT
    )
    key = when(col("has_key"), col("surrogate_key")).otherwise(col("stated_key"))
    return keyed.select("stamp", key.alias("surrogate_key"))


def _parse_stamped_records(files: DataFrame, layer: str, *fields: str) -> DataFrame:
    stamped_records = records(files, layer, *fields).withColumn(
        "stamp", extract_file_stamp()
    )
    return stamped_records.filter(col("stamp") != "").drop("path")


def _serialize_records(df: DataFrame, layer: str, *fields: str) -> DataFrame:
    content = to_json_object(*fields, lit(True).alias("is_rebuilt"))
    return df.select(record_path(layer), content.alias("content"))
