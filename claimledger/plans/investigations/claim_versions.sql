-- The first submission of each distinct complete claim.
-- uses: captured_claims
SELECT *
FROM captured_claims
WHERE reference IS NOT NULL AND claimant IS NOT NULL AND claim_date <> '' AND claim_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reference, claimant, claim_date, claim_amount
                           ORDER BY ingested_time, submission_id) = 1
