-- uses: judged_claims
WITH ranked AS (
    SELECT submission_id, claim_status, month,
           count(*) OVER (PARTITION BY claim_status, month) AS stratum_size,
           row_number() OVER (PARTITION BY claim_status, month ORDER BY sha256('audit:' || submission_id)) AS turn
    FROM judged_claims
)
SELECT * EXCLUDE (turn), stratum_size / ceil(stratum_size / 50) AS weight
FROM ranked
WHERE turn <= ceil(stratum_size / 50)
