-- The strict verdicts of claim_fields, with the UTC day and month of arrival.
-- uses: strict_verdicts
SELECT *, (ingested_time AT TIME ZONE 'UTC')::DATE AS day, strftime(day, '%Y-%m') AS month
FROM strict_verdicts
WHERE origin = 'fields'
