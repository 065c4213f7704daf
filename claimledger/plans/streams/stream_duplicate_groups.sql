-- uses: judged_claims
SELECT surrogate_key, reference_no, count(*) AS copies,
       min(submission_id) FILTER (NOT is_duplicate) AS original_id,
       min(ingested_time) AS first_time, max(ingested_time) AS last_time,
       claim_amount * (count(*) - 1) AS repeated_amount
FROM judged_claims
GROUP BY surrogate_key, reference_no, claim_amount
HAVING bool_or(is_duplicate)
