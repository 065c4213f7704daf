-- uses: judged_claims
WITH centred AS (
    SELECT submission_id, policy_type_db AS policy_type, claim_amount, ln(claim_amount) AS x,
           median(ln(claim_amount)) OVER (PARTITION BY policy_type_db) AS m
    FROM judged_claims
    WHERE NOT is_duplicate AND claim_amount > 0 AND policy_type_db IS NOT NULL
)
SELECT submission_id, policy_type, claim_amount, exp(m) AS typical_amount,
       0.6745 * (x - m) / nullif(median(abs(x - m)) OVER (PARTITION BY policy_type), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
