-- The typed fields of the readable Gold files.
-- uses: stored_objects
WITH typed AS (
    SELECT path, unnest(json_transform(record, '{
        "surrogate_key": "VARCHAR", "reference_no": "VARCHAR", "claimant_name": "VARCHAR",
        "claim_amount": "DOUBLE", "claim_date": "VARCHAR", "claim_reason": "VARCHAR",
        "policyholder_db": "VARCHAR", "policy_type_db": "VARCHAR", "policy_status_db": "VARCHAR",
        "coverage_limit_db": "DOUBLE", "is_policy_found": "BOOLEAN", "is_name_matched": "BOOLEAN",
        "is_policy_active": "BOOLEAN", "is_limit_exceeded": "BOOLEAN", "amount_difference": "DOUBLE",
        "claim_status": "VARCHAR", "rejection_reason": "VARCHAR", "processed_time": "TIMESTAMP",
        "silver_source_file": "VARCHAR", "original_pdf_source": "VARCHAR", "is_quarantined": "BOOLEAN",
        "is_override": "BOOLEAN", "audited_by": "VARCHAR", "audited_time": "TIMESTAMP"}'))
    FROM stored_objects
    WHERE path LIKE 'gold/%.json'
)
SELECT * REPLACE (processed_time AT TIME ZONE 'UTC' AS processed_time,
                  audited_time AT TIME ZONE 'UTC' AS audited_time)
FROM typed
