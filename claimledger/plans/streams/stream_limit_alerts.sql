-- uses: payable_claims
WITH running AS (
    SELECT *, year(day)::INT AS year, count(*) OVER so_far AS claims_so_far, sum(amount) OVER so_far AS total
    FROM payable_claims
    WINDOW so_far AS (PARTITION BY reference_no, year(day) ORDER BY ingested_time, submission_id)
)
SELECT reference_no, year, submission_id, ingested_time, claims_so_far,
       total::DOUBLE AS amount_so_far, coverage_limit
FROM running
WHERE total > cover
QUALIFY row_number() OVER (PARTITION BY reference_no, year ORDER BY claims_so_far) = 1
