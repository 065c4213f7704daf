-- uses: judged_claims
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM judged_claims
), daily AS (
    SELECT day, count(submission_id) AS claims,
           count(*) FILTER (claim_status = 'APPROVED') AS approved,
           count(*) FILTER (claim_status LIKE 'REJECTED%') AS rejected,
           count(*) FILTER (is_duplicate) AS duplicates
    FROM calendar
    LEFT JOIN judged_claims USING (day)
    GROUP BY day
)
SELECT *, sum(approved) OVER seven_days / nullif(sum(claims) OVER seven_days, 0) AS approval_rate_7d,
       (sum(claims) OVER (ORDER BY day))::BIGINT AS claims_to_date
FROM daily
WINDOW seven_days AS (ORDER BY day ROWS 6 PRECEDING)
