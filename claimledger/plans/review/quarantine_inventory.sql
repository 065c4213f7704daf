SELECT path AS location, split_part(path, '/', -1) AS filename, length AS size_bytes,
       strftime(modification_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS flagged_date
FROM review_files
