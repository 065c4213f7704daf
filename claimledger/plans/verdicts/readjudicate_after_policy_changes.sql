-- uses: judged_claims, policy_upsert
WITH merged AS (
    SELECT * FROM policy_upsert
    WHERE reference_no <> ''
    QUALIFY row_number() OVER (PARTITION BY reference_no ORDER BY row_no NULLS LAST) = 1
)
SELECT submission_id, c.reference_no, claim_amount, claim_status AS old_status,
       CASE WHEN is_duplicate THEN claim_status
            WHEN coalesce(p.policyholder, '') = '' THEN 'REJECTED - POLICY NOT FOUND'
            WHEN p.policy_status NOT IN ('Active', '') THEN 'REJECTED - POLICY EXPIRED'
            WHEN lower(claimant_name) <> lower(trim(p.policyholder, ' ')) THEN 'REJECTED - CLAIMANT MISMATCH'
            WHEN claim_amount > p.coverage_limit THEN 'REJECTED - COVERAGE EXCEEDED'
            ELSE 'APPROVED' END AS new_status,
       edit.change_seq
FROM judged_claims c
LEFT JOIN merged p ON p.reference_no = c.reference_no
LEFT JOIN merged edit ON edit.reference_no = trim(c.reference_no, E' \t\n\x0B\f\r')
WHERE old_status <> new_status
