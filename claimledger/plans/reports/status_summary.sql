-- uses: judged_claims
SELECT claim_status, count(*) AS count
FROM judged_claims
GROUP BY ALL
