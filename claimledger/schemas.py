"""Explicit schemas for every table. No schema is inferred from data."""

from collections.abc import Mapping

CLAIM_FIELDS_SCHEMA = {
    "reference_no": "string",
    "claimant_name": "string",
    "claim_date": "string",
    "claim_amount": "double",
    "claim_reason": "string",
}
POLICY_VALUES_SCHEMA = {
    "policyholder": "string",
    "policy_type": "string",
    "policy_status": "string",
    "coverage_limit": "double",
    "effective_date": "date",
}
POLICY_SCHEMA = {"reference_no": "string", **POLICY_VALUES_SCHEMA}
POLICY_CHECKS_SCHEMA = {
    "policyholder_db": "string",
    "policy_type_db": "string",
    "policy_status_db": "string",
    "coverage_limit_db": "double",
    "is_policy_found": "boolean",
    "is_name_matched": "boolean",
    "is_policy_active": "boolean",
    "is_limit_exceeded": "boolean",
    "amount_difference": "double",
}
VERDICT_SCHEMA = {
    "surrogate_key": "string",
    "reference_no": "string",
    "claimant_name": "string",
    "claim_amount": "double",
    "claim_date": "string",
    "claim_reason": "string",
    **POLICY_CHECKS_SCHEMA,
    "claim_status": "string",
    "rejection_reason": "string",
    "processed_time": "timestamp",
}

SUBMISSION_SCHEMA = {
    "submission_id": "bigint",
    "path": "string",
    "ingested_time": "timestamp",
}
ARRIVAL_ORDER = ("ingested_time", "submission_id")

FILE_SCHEMA = {"path": "string", "modification_time": "timestamp"}
BINARY_FILE_SCHEMA = {**FILE_SCHEMA, "length": "bigint", "content": "binary"}
TEXT_FILE_SCHEMA = {**FILE_SCHEMA, "content": "string"}

# The Gold table of the strict profile. `writer` and `run_no` identify the job and run that wrote a row.
GOLD_TABLE_SCHEMA = {
    **SUBMISSION_SCHEMA,
    **VERDICT_SCHEMA,
    "is_duplicate": "boolean",
    "reason_code": "string",
    "writer": "string",
    "run_no": "int",
}

# The claims desk's JSON records, one schema per layer.
BRONZE_RECORD_SCHEMA = {
    "filename": "string",
    "ingested_time": "timestamp",
    "raw_text": "string",
}
SILVER_RECORD_SCHEMA = {
    "surrogate_key": "string",
    **CLAIM_FIELDS_SCHEMA,
    "ingested_time": "timestamp",
    "bronze_source_file": "string",
}
GOLD_RECORD_SCHEMA = {
    **VERDICT_SCHEMA,
    "silver_source_file": "string",
    "original_pdf_source": "string",
    "is_quarantined": "boolean",
}
OVERRIDE_SCHEMA = {
    "is_override": "boolean",
    "audited_by": "string",
    "audited_time": "timestamp",
}

# The input tables in a data folder, each stored as `<name>.parquet`.
INPUT_TABLES = {
    "claim_files": BINARY_FILE_SCHEMA,
    "claim_texts": {**SUBMISSION_SCHEMA, "length": "bigint", "raw_text": "string"},
    "claim_fields": {**SUBMISSION_SCHEMA, **CLAIM_FIELDS_SCHEMA},
    "reference_policies": {"row_no": "bigint", **POLICY_SCHEMA},
    "default_policies": POLICY_SCHEMA,
    "policy_files": TEXT_FILE_SCHEMA,
    "branch_files": TEXT_FILE_SCHEMA,
    "policy_changes": {
        "change_seq": "bigint",
        "changed_time": "timestamp",
        **POLICY_SCHEMA,
    },
    "audit_decisions": {
        "decision_id": "bigint",
        "submission_id": "bigint",
        "surrogate_key": "string",
        "new_status": "string",
        "auditor_comment": "string",
        "audited_by": "string",
        "audited_time": "timestamp",
    },
    "record_files": TEXT_FILE_SCHEMA,
    "review_files": BINARY_FILE_SCHEMA,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format `schema` as a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
