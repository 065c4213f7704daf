-- Lenient checks and reason codes of both origins, each from an empty history.
-- uses: lenient_silver, policies_by_key
WITH filled AS (
    SELECT reference_no, coalesce(policyholder, '') AS policyholder_db,
           coalesce(policy_type, '') AS policy_type_db, coalesce(policy_status, '') AS policy_status_db,
           coalesce(coverage_limit, 0) AS coverage_limit_db
    FROM policies_by_key
), checked AS (
    SELECT *,
           filled.reference_no IS NOT NULL AS is_policy_found,
           coalesce(lower(claimant_name) = lower(trim(policyholder_db, E' \t\n\x0B\f\r')), false) AS is_name_matched,
           coalesce(lower(trim(policy_status_db, E' \t\n\x0B\f\r')) = 'active', false) AS is_policy_active,
           coalesce(coalesce(claim_amount, 0) > coverage_limit_db, false) AS is_limit_exceeded,
           coalesce(coalesce(claim_amount, 0) - coverage_limit_db, 0) AS amount_difference,
           key_text <> '||||||' AND row_number() OVER (
               PARTITION BY origin, key_text ORDER BY ingested_time, submission_id) > 1 AS is_quarantined
    FROM lenient_silver
    LEFT JOIN filled USING (reference_no)
)
SELECT *, CASE WHEN is_quarantined THEN 'DUPLICATE'
               WHEN NOT is_policy_found THEN 'POLICY_NOT_FOUND'
               WHEN NOT is_policy_active THEN 'POLICY_INACTIVE'
               WHEN NOT is_name_matched THEN 'NAME_MISMATCH'
               WHEN is_limit_exceeded THEN 'OVER_LIMIT'
               ELSE 'OK' END AS reason_code
FROM checked
