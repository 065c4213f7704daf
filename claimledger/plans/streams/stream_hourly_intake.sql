SELECT date_trunc('hour', ingested_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       split_part(path, '/', 2) AS channel, count(*) AS documents, sum(length)::BIGINT AS total_bytes,
       count(*) FILTER (starts_with(raw_text, 'Parsing Error:')) AS failed,
       count(*) FILTER (coalesce(trim(raw_text, E' \t\n\x0B\f\r'), '') = '') AS without_text
FROM (SELECT DISTINCT * FROM claim_texts)
GROUP BY ALL
