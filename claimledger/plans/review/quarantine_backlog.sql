SELECT count(*) AS files, count(*) = 0 AS is_clean, coalesce(sum(length), 0)::BIGINT AS total_bytes,
       min(modification_time) AS oldest_flagged
FROM review_files
