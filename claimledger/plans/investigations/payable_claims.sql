-- The approved claims with an amount and a limit, both in exact cents.
-- uses: judged_claims
SELECT submission_id, ingested_time, day, reference_no, coverage_limit_db AS coverage_limit,
       claim_amount::VARCHAR::DECIMAL(36, 2) AS amount,
       coverage_limit_db::VARCHAR::DECIMAL(36, 2) AS cover
FROM judged_claims
WHERE claim_status = 'APPROVED' AND claim_amount IS NOT NULL AND coverage_limit_db IS NOT NULL
