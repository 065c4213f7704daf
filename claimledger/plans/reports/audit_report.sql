-- uses: judged_claims
SELECT row_number() OVER (ORDER BY ingested_time DESC, path DESC, submission_id DESC) AS position,
       surrogate_key, reference_no, claimant_name, policyholder_db, claim_amount, coverage_limit_db,
       claim_status, rejection_reason, is_duplicate, path
FROM judged_claims
