-- uses: gold_records
SELECT coalesce(policy_type_db, 'Unknown') AS policy_type, coalesce(claim_status, 'Unknown') AS claim_status,
       count(*) AS claims, count(*) FILTER (is_override) AS overrides,
       coalesce(sum(claim_amount), 0) AS total_amount, max(processed_time) AS last_processed
FROM gold_records
GROUP BY 1, 2
