-- uses: gold_records
SELECT count(*) AS total,
       count(*) FILTER (claim_status = 'APPROVED') AS approved,
       count(*) FILTER (claim_status LIKE 'REJECTED%') AS rejected,
       count(*) FILTER (claim_status LIKE '%DUPLICATE%') AS duplicates,
       floor(approved / nullif(total, 0) * 100)::INT AS approval_percent,
       duplicates > 0 AS review_required
FROM gold_records
