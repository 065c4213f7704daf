-- uses: gold_records, strict_silver
SELECT path, g.surrogate_key AS old_key, s.surrogate_key, s.reference_no, s.claimant_name,
       s.claim_date, s.claim_amount, s.claim_reason,
       CASE WHEN claim_status IS DISTINCT FROM 'REJECTED' OR is_override THEN claim_status
            WHEN NOT is_policy_found THEN 'REJECTED - POLICY NOT FOUND'
            WHEN NOT is_policy_active THEN 'REJECTED - POLICY EXPIRED'
            WHEN NOT is_name_matched THEN 'REJECTED - CLAIMANT MISMATCH'
            WHEN is_limit_exceeded THEN 'REJECTED - COVERAGE EXCEEDED'
            ELSE claim_status END AS claim_status,
       coalesce(is_override OR is_quarantined, false) AS is_duplicate,
       coalesce(is_override, false) AS is_override, processed_time
FROM gold_records g
JOIN strict_silver s USING (path)
WHERE origin = 'records'
