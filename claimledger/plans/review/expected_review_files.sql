-- Where each Gold record's PDF lies while it is under review.
-- uses: gold_records
SELECT path AS gold_path, coalesce(claim_status LIKE '%DUPLICATE%', false) AS is_open,
       concat('review/DUPLICATE_', regexp_extract(path, '/(?:claim_report_)?([^/]*)\.json$', 1),
              '_', original_pdf_source) AS review_path
FROM gold_records
