-- uses: gold_records, policies_by_key
WITH settled AS (
    SELECT * REPLACE (upper(trim(reference_no, E' \t\n\x0B\f\r')) AS reference_no)
    FROM gold_records
    WHERE claim_status IN ('APPROVED', 'REJECTED') AND is_override IS NOT TRUE
), today AS (
    SELECT reference_no, coalesce(policyholder, '') AS holder, coalesce(policy_status, '') AS status,
           coalesce(coverage_limit, 0) AS cover
    FROM policies_by_key
), judged AS (
    SELECT *, CASE WHEN holder IS NULL THEN 'POLICY_NOT_FOUND'
                   WHEN lower(trim(status, E' \t\n\x0B\f\r')) <> 'active' THEN 'POLICY_INACTIVE'
                   WHEN lower(trim(claimant_name, E' \t\n\x0B\f\r'))
                        IS DISTINCT FROM lower(trim(holder, E' \t\n\x0B\f\r')) THEN 'NAME_MISMATCH'
                   WHEN coalesce(claim_amount, 0) > cover THEN 'OVER_LIMIT'
                   ELSE 'OK' END AS reason_code
    FROM settled
    LEFT JOIN today USING (reference_no)
)
SELECT path, reference_no, claim_amount, claim_status AS stored_status,
       if(reason_code = 'OK', 'APPROVED', 'REJECTED') AS current_status, reason_code,
       [label FOR label IN [if(policyholder_db IS DISTINCT FROM holder, 'HOLDER', NULL),
                            if(policy_status_db IS DISTINCT FROM status, 'STATUS', NULL),
                            if(coverage_limit_db IS DISTINCT FROM cover, 'LIMIT', NULL)]
        IF label IS NOT NULL] AS policy_differences
FROM judged
WHERE stored_status <> current_status
