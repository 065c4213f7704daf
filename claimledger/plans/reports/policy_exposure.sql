-- uses: exact_policies, judged_claims, apply_overrides
WITH current_state AS (
    SELECT o.*, reference_no, claim_amount, ingested_time
    FROM apply_overrides o
    JOIN judged_claims USING (submission_id)
)
SELECT reference_no, policyholder_db AS policyholder, coverage_limit_db AS coverage_limit,
       count(submission_id) AS claims,
       count(*) FILTER (claim_status = 'APPROVED') AS approved_claims,
       coalesce(sum(claim_amount) FILTER (claim_status = 'APPROVED'), 0) AS approved_amount,
       coalesce(sum(claim_amount) FILTER (is_quarantined), 0) AS held_amount,
       if(coverage_limit_db > 0, approved_amount / coverage_limit_db, NULL) AS limit_ratio,
       max(ingested_time) AS last_claim_time
FROM exact_policies
LEFT JOIN current_state USING (reference_no)
GROUP BY reference_no, policyholder_db, coverage_limit_db
