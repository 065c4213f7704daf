WITH listed AS (
    SELECT path, split_part(path, '/', -1) AS file_name, modification_time, length,
           CASE WHEN file_name[1] IN ('_', '.') THEN 'HIDDEN'
                WHEN NOT ends_with(file_name, '.pdf') THEN 'OTHER_ENDING'
                WHEN octet_length(content) = 0 THEN 'EMPTY' END AS skip_reason,
           sha256(content) AS content_sha256
    FROM claim_files
)
SELECT *, if(skip_reason IS NULL, nullif(first_value(path) OVER copies, path), NULL) AS same_bytes_as
FROM listed
WINDOW copies AS (PARTITION BY skip_reason, content_sha256 ORDER BY modification_time, path)
