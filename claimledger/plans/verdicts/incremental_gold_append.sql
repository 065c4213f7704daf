-- uses: strict_verdicts
WITH loaded AS (
    SELECT *, if(origin = 'fields', 1, 2) AS run_no
    FROM strict_verdicts
    WHERE origin IN ('fields', 'texts')
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY run_no) = 1
), flagged AS (
    SELECT *, key_text <> '||||||' AND row_number() OVER (
        PARTITION BY key_text ORDER BY run_no, ingested_time, submission_id) > 1 AS is_copy
    FROM loaded
)
SELECT submission_id, run_no, surrogate_key, is_copy AS is_duplicate,
       if(is_copy, 'FLAGGED - DUPLICATE (UNDER REVIEW)', claim_status) AS claim_status
FROM flagged
