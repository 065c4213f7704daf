-- The result of stream_gold_reconcile but for processed_time, which is the clock.
-- uses: judged_claims
SELECT submission_id, surrogate_key, reference_no, claimant_name, claim_amount, claim_date,
       claim_reason, policyholder_db, policy_type_db, policy_status_db, coverage_limit_db,
       is_policy_found, is_name_matched, is_policy_active, is_limit_exceeded, amount_difference,
       claim_status, rejection_reason, path, is_duplicate
FROM judged_claims
