-- uses: decision_overrides, captured_claims
WITH decided AS (
    SELECT *, greatest((epoch_us(audited_time) - epoch_us(ingested_time)) / 3.6e9, 0) AS wait,
           row_number() OVER (PARTITION BY submission_id ORDER BY audited_time DESC, decision_id DESC) AS age
    FROM decision_overrides
    JOIN captured_claims USING (submission_id)
)
SELECT audited_by, count(*) AS decisions,
       count(*) FILTER (claim_status = 'APPROVED') AS approved,
       count(*) FILTER (claim_status = 'REJECTED') AS dismissed,
       count(*) FILTER (age > 1) AS superseded,
       quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM decided
GROUP BY audited_by
