"""Policy master validation, upserts, data quality checks and version history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, size, struct, when

from claimledger.functions.text import (
    all_matching_labels,
    normalize_text,
    first_matching_label,
    is_blank,
    fill_null,
    strip,
)
from claimledger.scale.keyed import (
    get_first_per_key,
    get_last_per_key,
    deduplicate_by_id,
    skew_safe_join,
)
from claimledger.scale.ordered import (
    lead_value,
    with_window_measures,
    position,
    previous,
)
from claimledger.schemas import POLICY_SCHEMA, POLICY_VALUES_SCHEMA
from claimledger.sources import storage

# The entry form's allowed values and prefilled reference prefix.
POLICY_TYPES = (
    "Auto Insurance",
    "Home Insurance",
    "Health Insurance",
    "Commercial Liability",
)
POLICY_STATUSES = ("Active", "Expired", "Suspended")
REFERENCE_PREFIX = "POL-"

# Default values for fields omitted from a change.
DEFAULTS = {
    "policyholder": "Unknown",
    "policy_type": "General",
    "policy_status": "Active",
    "coverage_limit": 0.0,
    "effective_date": date(2026, 1, 1),
}


def policy_key() -> Column:
    """Return `reference_no` trimmed and case-normalized, or '' if it is missing."""
    return fill_null(normalize_text("reference_no"), "")


def _is_not_in(column: str, allowed_values: tuple[str, ...]) -> Column:
    return ~fill_null(column, "").isin(*allowed_values)


def deduplicate_policies(policies: DataFrame) -> DataFrame:
    """Keep the first row per non-empty policy key, normalizing only `reference_no`."""
    keyed = policies.withColumn("reference_no", policy_key()).filter(
        col("reference_no") != ""
    )
    return get_first_per_key(keyed, ["reference_no"], ["row_no"])


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add each change's first validation `error` and an `accepted` flag."""
    error_conditions = {
        "BAD_REFERENCE": policy_key().isin("", REFERENCE_PREFIX),
        "NO_HOLDER": is_blank("policyholder"),
        "BAD_LIMIT": fill_null(col("coverage_limit") < 0, True),
        "BAD_TYPE": _is_not_in("policy_type", POLICY_TYPES),
        "BAD_STATUS": _is_not_in("policy_status", POLICY_STATUSES),
    }
    validated = changes.withColumn("error", first_matching_label(error_conditions))
    return validated.withColumn("accepted", col("error").isNull())


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return changes that cannot be merged because their policy key is empty."""
    return deduplicate_by_id(changes.filter(policy_key() == ""), "change_seq")


def prepare_changes(changes: DataFrame) -> DataFrame:
    """Convert changes to full, trimmed policy rows. Omitted fields get defaults, never previous values."""
    values = {
        name: fill_null(
            strip(name) if POLICY_SCHEMA[name] == "string" else name, default
        )
        for name, default in DEFAULTS.items()
    }
    return changes.filter(policy_key() != "").withColumns(
        {"reference_no": policy_key(), **values}
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest prepared change per policy key, by `change_seq`."""
    prepared = prepare_changes(changes).select(*POLICY_SCHEMA, "change_seq")
    return get_last_per_key(prepared, ["reference_no"], ["change_seq"])


def upsert(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into the master, adding each row's `action` and source `change_seq`.

    A change replaces the first row with its key, or is appended with a null `row_no`.
    """
    first_rows = master.groupBy(policy_key().alias("reference_no")).agg(
        F.min("row_no").alias("row_no")
    )
    action = when(col("row_no").isNull(), "inserted").otherwise("replaced")
    updates = get_latest_changes(changes).join(first_rows, "reference_no", "left")
    unchanged = master.select("row_no", *POLICY_SCHEMA).join(
        updates, "row_no", "left_anti"
    )
    return (
        unchanged.withColumn("action", lit("kept"))
        .unionByName(updates.withColumn("action", action), allowMissingColumns=True)
        .select("row_no", *POLICY_SCHEMA, "action", "change_seq")
    )


def upsert_stored_master(
    initial_master: DataFrame, changes: DataFrame, folder: str
) -> DataFrame:
    """Upsert `changes` into the master stored in `folder`, seeded from `initial_master`, and return it.

    The new master replaces the old one only after it is fully written. Changes rejected by this
    call are written to the `refused` subfolder.
    """
    spark = changes.sparkSession
    target_path = f"{folder}/master"
    master = initial_master
    current_path = storage.current_version(spark, target_path)
    if storage.exists(spark, current_path):
        master = _number_appended_rows(spark.read.parquet(current_path))
    merged = upsert(master, changes)
    storage.replace(
        spark, f"{folder}/refused", get_rejected_changes(changes).write.parquet
    )
    storage.replace(spark, target_path, merged.write.parquet)
    return spark.read.schema(merged.schema).parquet(target_path)


def _number_appended_rows(master: DataFrame) -> DataFrame:
    """Assign rows inserted by the last upsert a `row_no` above the current maximum, in `change_seq` order."""
    max_row_no, min_change_seq = master.agg(
        F.max("row_no"), F.min("change_seq")
    ).first()
    new_row_no = col("change_seq") - (min_change_seq or 0) + (max_row_no or 0) + 1
    return master.withColumn("row_no", coalesce("row_no", new_row_no))


def audit_master(policies: DataFrame) -> DataFrame:
    """Return master rows that could cause an incorrect verdict, with all their data quality `problems`."""
    key = col("policy_key")
    values = struct(*POLICY_VALUES_SCHEMA)
    keyed = policies.withColumn("policy_key", policy_key())
    first_rows = (
        keyed.filter(key != "")
        .groupBy("policy_key")
        .agg(
            F.min("row_no").alias("first_row_no"),
            min_by(values, "row_no").alias("first_values"),
        )
    )
    is_duplicate = col("row_no") > col("first_row_no")
    problems = {
        "BLANK_KEY": key == "",
        "UNCLEAN_KEY": (key != "") & (key != col("reference_no")),
        "REPEATED_KEY": is_duplicate,
        "CONFLICT": is_duplicate & (values != col("first_values")),
        "NO_HOLDER": is_blank("policyholder"),
        "ODD_STATUS": _is_not_in("policy_status", POLICY_STATUSES),
        "NO_LIMIT": fill_null("coverage_limit", 0.0) <= 0,
    }
    return (
        skew_safe_join(keyed, first_rows, ["policy_key"])
        .select(
            "row_no",
            "policy_key",
            "first_row_no",
            all_matching_labels(problems).alias("problems"),
        )
        .filter(size("problems") > 0)
    )


def build_version_history(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each policy's SCD Type 2 history. A version is valid until the next change; no-ops are dropped."""
    key = ["reference_no"]
    values = struct(*POLICY_VALUES_SCHEMA).alias("values")
    updates = prepare_changes(changes).select(
        *key, col("changed_time").alias("valid_from"), "change_seq", values
    )
    states = get_last_per_key(updates, [*key, "valid_from"], ["change_seq"]).drop(
        "change_seq"
    )
    states = states.unionByName(
        deduplicate_policies(master).select(*key, values), allowMissingColumns=True
    )

    with_previous = with_window_measures(
        states, key, ["valid_from"], before=previous("values")
    )
    version_starts = with_previous.filter(
        ~col("values").eqNullSafe(col("before"))
    ).drop("before")
    versions = with_window_measures(
        version_starts,
        key,
        ["valid_from"],
        version=position(),
        valid_to=lead_value("valid_from"),
    )
    return versions.select(
        *key,
        col("version").cast("int"),
        "values.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
