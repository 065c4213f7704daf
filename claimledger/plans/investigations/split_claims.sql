-- uses: payable_claims
SELECT submission_id, reference_no, count(*) OVER seven_days AS window_claims,
       (sum(amount) OVER seven_days)::DOUBLE AS window_amount, coverage_limit
FROM payable_claims
WINDOW seven_days AS (PARTITION BY reference_no ORDER BY epoch_us(ingested_time)
                      RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW)
QUALIFY window_claims > 1 AND sum(amount) OVER seven_days > cover
