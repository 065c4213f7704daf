-- Strict verdicts of every origin, each from an empty history.
-- uses: strict_silver, exact_policies
WITH checked AS (
    SELECT *,
           policyholder_db IS NOT NULL AS is_policy_found,
           lower(claimant_name) = lower(trim(policyholder_db, ' ')) AS is_name_matched,
           policy_status_db = 'Active' AS is_policy_active,
           claim_amount > coverage_limit_db AS is_limit_exceeded,
           claim_amount - coverage_limit_db AS amount_difference,
           key_text <> '||||||' AND row_number() OVER (
               PARTITION BY origin, key_text ORDER BY ingested_time, submission_id) > 1 AS is_duplicate
    FROM (SELECT DISTINCT * FROM strict_silver)
    LEFT JOIN exact_policies USING (reference_no)
), wording(reason_code, claim_status, rejection_reason) AS (VALUES
    ('DUPLICATE', 'FLAGGED - DUPLICATE (UNDER REVIEW)', 'Duplicate claim with identical details detected.'),
    ('POLICY_NOT_FOUND', 'REJECTED - POLICY NOT FOUND', 'Reference policy number not found in reference database.'),
    ('POLICY_INACTIVE', 'REJECTED - POLICY EXPIRED', 'Target policy is inactive or expired.'),
    ('NAME_MISMATCH', 'REJECTED - CLAIMANT MISMATCH', 'Claimant name does not match policy owner.'),
    ('OVER_LIMIT', 'REJECTED - COVERAGE EXCEEDED', 'Claim amount exceeds the policy coverage limit.'),
    ('OK', 'APPROVED', 'All validations passed. Policy matches and coverage approved.')
)
SELECT *
FROM checked
JOIN wording ON reason_code = CASE WHEN is_duplicate THEN 'DUPLICATE'
                                   WHEN NOT is_policy_found THEN 'POLICY_NOT_FOUND'
                                   WHEN NOT is_policy_active THEN 'POLICY_INACTIVE'
                                   WHEN NOT is_name_matched THEN 'NAME_MISMATCH'
                                   WHEN is_limit_exceeded THEN 'OVER_LIMIT'
                                   ELSE 'OK' END
