-- uses: judged_claims, prepared_changes
WITH edits AS (
    SELECT * FROM prepared_changes
    QUALIFY row_number() OVER (PARTITION BY reference_no, changed_time ORDER BY change_seq DESC) = 1
), as_of AS (
    SELECT submission_id, c.reference_no, change_seq, is_duplicate, claimant_name, claim_amount,
           if(change_seq IS NULL, policyholder_db, nullif(policyholder, '')) AS holder,
           if(change_seq IS NULL, policy_status_db, nullif(policy_status, '')) AS status,
           if(change_seq IS NULL, coverage_limit_db, coverage_limit) AS cover
    FROM judged_claims c
    ASOF LEFT JOIN edits e ON e.reference_no = c.reference_no AND c.ingested_time >= e.changed_time
)
SELECT submission_id, reference_no, change_seq, status AS policy_status_db, cover AS coverage_limit_db,
       CASE WHEN is_duplicate THEN 'FLAGGED - DUPLICATE (UNDER REVIEW)'
            WHEN holder IS NULL THEN 'REJECTED - POLICY NOT FOUND'
            WHEN status <> 'Active' THEN 'REJECTED - POLICY EXPIRED'
            WHEN lower(claimant_name) <> lower(trim(holder, ' ')) THEN 'REJECTED - CLAIMANT MISMATCH'
            WHEN claim_amount > cover THEN 'REJECTED - COVERAGE EXCEEDED'
            ELSE 'APPROVED' END AS claim_status
FROM as_of
