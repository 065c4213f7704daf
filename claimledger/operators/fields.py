"""Silver layer: parse text into five cleaned fields and a content key. Stateless, so it supports streaming."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    sha2,
)

from claimledger.functions.text import all_matching_labels, empty_to_null, fill_null
from claimledger.profiles import STRICT, Profile
from claimledger.schemas import CLAIM_FIELDS_SCHEMA, SUBMISSION_SCHEMA

# Prefix of `raw_text` that marks a failed extraction in Bronze tables without a `parse_error` column.
FAILED_TEXT_PREFIX = "Parsing Error:"
KEY_SEPARATOR = "||"

SILVER_COLUMNS = (
    *SUBMISSION_SCHEMA,
    *CLAIM_FIELDS_SCHEMA,
    "surrogate_key",
    "missing_fields",
    "has_key",
)


def extraction_failed(bronze: DataFrame) -> Column:
    """Return a predicate that is true for Bronze rows whose file could not be read. Never null."""
    if "parse_error" in bronze.columns:
        return col("parse_error").isNotNull()
    return fill_null(col("raw_text").startswith(FAILED_TEXT_PREFIX), False)


def readable(bronze: DataFrame) -> DataFrame:
    return bronze.filter(~extraction_failed(bronze))


def extract_fields(text: Column, profile: Profile) -> dict[str, Column]:
    """Extract the five raw claim fields from `text`. A field is null if no pattern matches."""
    fields = {
        name: coalesce(
            *[empty_to_null(regexp_extract(text, f"(?i){p}", 1)) for p in patterns]
        )
        for name, patterns in profile.patterns.items()
    }
    fields["claim_amount"] = replace(fields["claim_amount"], lit(",")).try_cast(
        "double"
    )
    return fields


def _key_text(profile: Profile) -> Column:
    return concat_ws(KEY_SEPARATOR, *profile.key_parts())


def _hash_key(key_text: Column | str) -> Column:
    return sha2(key_text, 256)


def content_key(profile: Profile = STRICT) -> Column:
    """Return the `surrogate_key` expression for a claim whose fields are already cleaned."""
    return _hash_key(_key_text(profile))


def with_content_key(claims: DataFrame, profile: Profile = STRICT) -> DataFrame:
    """Clean the five fields and add `key_text`, `surrogate_key`, `has_key` and `missing_fields`.

    Submissions with the same `surrogate_key` are the same claim. `has_key` is false when all four
    key parts are empty, so blank forms are not treated as duplicates. `claim_reason` is not part of
    the key, so jobs that do not need that column may omit it.
    """
    if "claim_reason" not in claims.columns:
        claims = claims.withColumn("claim_reason", lit(None).cast("string"))
    key_parts = profile.key_parts()
    is_missing = {
        name: col(name).isNull() if data_type == "double" else fill_null(name, "") == ""
        for name, data_type in CLAIM_FIELDS_SCHEMA.items()
    }
    keyed = claims.withColumns(profile.cleaned_fields()).withColumns(
        {
            "key_text": _key_text(profile),
            "has_key": reduce(or_, [part != "" for part in key_parts]),
            "missing_fields": all_matching_labels(is_missing),
        }
    )
    return keyed.withColumn("surrogate_key", _hash_key("key_text"))


def parse_claims(bronze: DataFrame, profile: Profile = STRICT) -> DataFrame:
    """Add the claim fields and content key to Bronze rows, filtering out failed extractions."""
    parsed = readable(bronze).withColumns(extract_fields(col("raw_text"), profile))
    return with_content_key(parsed, profile)


def build_silver_records(bronze: DataFrame, profile: Profile = STRICT) -> DataFrame:
    """Build one Silver row for each readable Bronze row."""
    return parse_claims(bronze, profile).select(*SILVER_COLUMNS)
