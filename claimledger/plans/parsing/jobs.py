"""Jobs that build keyed claims from `claim_texts` and `claim_fields`, or monitor parsing quality."""

from pyspark.sql import DataFrame, SparkSession

from claimledger.operators import rejudge
from claimledger.operators.fields import build_silver_records, with_content_key
from claimledger.plans.inputs import claim_fields, claim_texts, read_policy_master
from claimledger.profiles import LENIENT, STRICT
from claimledger.reports import quality
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.schemas import CLAIM_FIELDS_SCHEMA, SUBMISSION_SCHEMA
from claimledger.session import scratch_folder
from claimledger.sources.json_records import append_json, read_json

_CONTENT_KEY_COLUMNS = (
    "submission_id",
    *CLAIM_FIELDS_SCHEMA,
    "key_text",
    "surrogate_key",
)


def content_keys_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content key that the strict profile uses to detect duplicate claims.

    One row per submission, with its normalised fields, the hash input, the hash, and any missing
    fields.
    """
    return with_content_key(
        deduplicate_by_id(claim_fields(spark, data_dir)), STRICT
    ).select(*_CONTENT_KEY_COLUMNS, "missing_fields")


def content_keys_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content key that the lenient profile uses to detect duplicate claims.

    One row per submission, with its normalised fields, the hash input, and the hash.
    """
    return with_content_key(
        deduplicate_by_id(claim_fields(spark, data_dir)), LENIENT
    ).select(*_CONTENT_KEY_COLUMNS)


def silver_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse claim fields from Bronze text with the lenient profile, accepting bare labels and slash-separated dates.

    Appends one record per readable submission to a JSON layer, and returns that layer.
    """
    schema = {**SUBMISSION_SCHEMA, **CLAIM_FIELDS_SCHEMA, "surrogate_key": "string"}
    folder = scratch_folder(spark, "silver")
    append_json(
        deduplicate_by_id(
            build_silver_records(claim_texts(spark, data_dir), LENIENT).select(*schema)
        ),
        folder,
        compressed=True,
    )
    return read_json(spark, folder, schema)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure field completeness for each profile.

    One row per month and field, with the document count, how many each profile extracted the field
    from, and how many yielded different values.
    """
    return quality.compute_field_completeness(claim_texts(spark, data_dir))


def form_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise field labels to detect new form layouts.

    One row per label that starts a line, with its frequency, when it was first seen, and how many
    of its documents the strict profile parsed incompletely.
    """
    return quality.summarize_labels(claim_texts(spark, data_dir))


def profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjudicate the same documents with both profiles to assess the impact of switching.

    One row per pair of strict and lenient reason codes, with its count and a sample submission.
    """
    return rejudge.compare_profiles(
        claim_texts(spark, data_dir), read_policy_master(spark, data_dir)
    )
