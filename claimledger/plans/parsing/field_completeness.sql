-- uses: strict_silver, lenient_silver
WITH pairs AS (
    SELECT strftime(s.ingested_time AT TIME ZONE 'UTC', '%Y-%m') AS month,
           unnest(['reference_no', 'claimant_name', 'claim_date', 'claim_amount', 'claim_reason']) AS field,
           unnest([s.reference_no, s.claimant_name, s.claim_date, s.claim_amount::VARCHAR, s.claim_reason]) AS one,
           unnest([l.reference_no, l.claimant_name, l.claim_date, l.claim_amount::VARCHAR, l.claim_reason]) AS other
    FROM (SELECT DISTINCT * FROM strict_silver) s
    JOIN lenient_silver l USING (origin, submission_id)
    WHERE origin = 'texts'
), found AS (
    SELECT month, field,
           nullif(lower(trim(one, E' \t\n\x0B\f\r')), '') AS one,
           nullif(lower(trim(other, E' \t\n\x0B\f\r')), '') AS other
    FROM pairs
)
SELECT month, field, count(*) AS documents, count(one) AS strict_found,
       count(other) AS lenient_found, count(*) FILTER (one <> other) AS conflicts
FROM found
GROUP BY ALL
