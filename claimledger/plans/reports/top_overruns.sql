-- uses: judged_claims
SELECT coalesce(policy_type_db, 'Unknown') AS policy_type, month,
       (row_number() OVER (PARTITION BY policy_type, month
                           ORDER BY amount_difference DESC, submission_id))::INT AS place,
       submission_id, reference_no, claim_amount, coverage_limit_db AS coverage_limit, amount_difference
FROM judged_claims
WHERE claim_status = 'REJECTED - COVERAGE EXCEEDED'
QUALIFY place <= 10
