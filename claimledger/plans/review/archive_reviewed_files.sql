-- uses: override_stored_claims, expected_review_files
SELECT gold_path, review_path AS src,
       'archive/' || replace(split_part(review_path, '/', -1), 'DUPLICATE_', 'OVERRIDE_') AS dst,
       if(f.path IS NULL, 'missing', 'moved') AS outcome,
       if(f.path IS NULL, 'missing', 'already_moved') AS rerun_outcome,
       sha256(f.content) AS content_sha256
FROM expected_review_files
JOIN override_stored_claims o ON o.path = gold_path AND decision_id IS NOT NULL
LEFT JOIN review_files f ON f.path = review_path
