-- uses: judged_claims
SELECT path, min(ingested_time) AS ingested_time
FROM judged_claims
WHERE is_duplicate
GROUP BY path
