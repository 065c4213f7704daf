-- uses: expected_review_files
SELECT coalesce(e.review_path, f.path) AS review_path, gold_path,
       CASE WHEN gold_path IS NULL THEN 'NO_RECORD'
            WHEN f.path IS NULL THEN 'FILE_MISSING'
            WHEN is_open THEN 'OK'
            ELSE 'FILE_LEFT_BEHIND' END AS finding
FROM (SELECT * FROM expected_review_files WHERE starts_with(gold_path, 'gold/claim_report_')) e
FULL JOIN review_files f ON f.path = e.review_path
WHERE is_open OR f.path IS NOT NULL
