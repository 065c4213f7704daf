-- uses: judged_claims
WITH cases AS (
    SELECT ingested_time, day AS opened_on,
           (SELECT min(greatest(audited_time, ingested_time) AT TIME ZONE 'UTC')::DATE
            FROM audit_decisions d WHERE d.submission_id = c.submission_id) AS closed_on
    FROM judged_claims c
    WHERE is_duplicate
), calendar AS (
    SELECT unnest(generate_series(min(opened_on), max(coalesce(closed_on, opened_on)), INTERVAL 1 DAY))::DATE AS day
    FROM cases
)
SELECT day, count(*) FILTER (opened_on = day) AS opened, count(*) FILTER (closed_on = day) AS closed,
       count(opened_on) FILTER (closed_on IS DISTINCT FROM day) AS waiting,
       min(ingested_time) FILTER (closed_on IS DISTINCT FROM day) AS oldest_waiting
FROM calendar
LEFT JOIN cases ON opened_on <= day AND day <= coalesce(closed_on, DATE '9999-12-31')
GROUP BY day
