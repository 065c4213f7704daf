-- uses: captured_claims
WITH paused AS (
    SELECT *, epoch_us(ingested_time) - lag(epoch_us(ingested_time)) OVER (
        PARTITION BY reference ORDER BY ingested_time) AS pause
    FROM captured_claims
    WHERE reference IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY reference ORDER BY ingested_time) AS run
    FROM paused
)
SELECT reference AS reference_no, min(ingested_time) AS first_time, max(ingested_time) AS last_time,
       count(*) AS submissions, coalesce(sum(claim_amount), 0) AS total_amount
FROM numbered
GROUP BY reference, run
HAVING count(*) >= 3
