-- uses: strict_verdicts
SELECT submission_id, count(*) AS bronze_rows, count(claim_status) AS silver_rows,
       count(DISTINCT claim_status) AS gold_rows, is_duplicate, claim_status
FROM claim_texts
LEFT JOIN (SELECT * FROM strict_verdicts WHERE origin = 'texts') USING (submission_id)
GROUP BY submission_id, is_duplicate, claim_status
