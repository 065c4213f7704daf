-- uses: captured_claims
WITH compared AS (
    SELECT *, [upper(trim(coalesce(reference_no, ''), ' ')), upper(trim(coalesce(claimant_name, ''), ' ')),
               coalesce(claim_date, ''), coalesce(claim_amount::VARCHAR, '')] AS parts
    FROM captured_claims
)
SELECT submission_id, first_value(submission_id) OVER arrival AS original_id,
       row_number() OVER arrival AS copy_no, count(*) OVER arrival AS copies,
       row_number() OVER arrival > 1 AS is_duplicate
FROM compared
WINDOW arrival AS (PARTITION BY parts, if(parts = ['', '', '', ''], submission_id, NULL)
                   ORDER BY ingested_time, submission_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
