WITH checked AS (
    SELECT DISTINCT change_seq, coalesce(upper(trim(reference_no, E' \t\n\x0B\f\r')), '') AS policy_key,
           CASE WHEN policy_key IN ('', 'POL-') THEN 'BAD_REFERENCE'
                WHEN coalesce(trim(policyholder, E' \t\n\x0B\f\r'), '') = '' THEN 'NO_HOLDER'
                WHEN coverage_limit IS NULL OR coverage_limit < 0 THEN 'BAD_LIMIT'
                WHEN coalesce(policy_type, '') NOT IN (
                    'Auto Insurance', 'Home Insurance', 'Health Insurance', 'Commercial Liability'
                ) THEN 'BAD_TYPE'
                WHEN coalesce(policy_status, '') NOT IN ('Active', 'Expired', 'Suspended') THEN 'BAD_STATUS'
           END AS error
    FROM policy_changes
)
SELECT change_seq, policy_key AS reference_no, error IS NULL AS accepted, error
FROM checked
