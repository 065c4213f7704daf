-- uses: judged_claims
SELECT grouping(line, period, status)::INT AS level, coalesce(line, 'ALL') AS policy_type,
       coalesce(period, 'ALL') AS month, coalesce(status, 'ALL') AS claim_status,
       count(*) AS claims, count(DISTINCT nullif(reference_no, '')) AS policies,
       sum(claim_amount) AS total_amount, avg(claim_amount) AS mean_amount
FROM (SELECT coalesce(policy_type_db, 'Unknown') AS line, month AS period, claim_status AS status,
             reference_no, claim_amount
      FROM judged_claims)
GROUP BY CUBE (line, period, status)
HAVING count(*) > 0
